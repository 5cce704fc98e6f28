"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from grantlake.session import checkpoint_dir


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir``.

    Only a session in a single process may lack that setting; it gets a folder of its own.
    """
    root = checkpoint_dir(spark)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="grantlake-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def save(frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write the rows and read them back: what follows starts from the files, whatever executor is lost.

    With ``by``, a text column of few values, each value has a folder of its own, and a
    filter on it reads that folder alone.
    """
    path = shared_dir(frame.sparkSession, name)
    (frame.write.partitionBy(by) if by else frame.write).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
