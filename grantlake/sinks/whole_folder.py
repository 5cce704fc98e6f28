"""Put a written folder in place as a whole, so that readers never see part of it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def write_whole(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Let ``write`` fill a new folder beside ``path``, then rename it to ``path``.

    If anything fails, ``path`` stays as it was and the new folder is removed.  A folder already at
    ``path`` is kept beside it under the name that is returned, for whoever wants to go back or
    clean up.  Both names start with an underscore, so Spark's readers pass over them.  A rename is
    one step on HDFS and local disks; object stores copy file by file.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    beside = f"{parent}/_{name}-{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, new, old = (hadoop.Path(p) for p in (path.rstrip("/"), f"{beside}-new", f"{beside}-before"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    replaces = False
    try:
        write(f"{beside}-new")
        if files.exists(target):
            replaces = _rename(files, target, old)
        _rename(files, new, target)
    except BaseException:
        if replaces and not files.exists(target):
            _rename(files, old, target)
        files.delete(new, True)
        raise
    return f"{beside}-before" if replaces else None


def _rename(files, source, target) -> bool:
    if not files.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")
    return True
