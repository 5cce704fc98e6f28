"""Incremental loads: run an adapter over newly landed files only.

A landing folder receives new files over time (one per fetch run).  The
stream picks up files it has not seen, runs the same adapter the batch jobs
use on each micro-batch, and writes the result into its own partition of the
output table, ``_load_batch=<batch id>``, with dynamic partition overwrite.
Spark's checkpoint records which files each batch read, so a restarted or
replayed batch reads the same files and overwrites the same partition:
a replay changes nothing and no file is loaded twice or skipped.

Readers that want one row per grant take ``current_view``, which keeps the
latest crawl of each grant id across all batches.

An adapter sees one micro-batch at a time.  Adapters that read one landed
row (or one page) per award suit this directly; one that matches rows
across fetches (listing pages with detail pages, project pages with person
pages) only matches rows landed in the same batch, so such sources are
loaded with the batch job, or landed so that related fetches arrive together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grantlake.operators.dedupe import current_awards
from grantlake.session import checkpoint_dir

BATCH_COLUMN = "_load_batch"


def _checkpoint_location(spark: SparkSession, name: str, location: str | None) -> str:
    if location:
        return location
    shared = checkpoint_dir(spark)
    if not shared:
        raise ValueError("no checkpoint location given and spark.checkpoint.dir is not set")
    return f"{shared.rstrip('/')}/streams/{name}"


def incremental_load(spark: SparkSession, landing_dir: str, schema: T.StructType,
                     adapter: Callable[[DataFrame], DataFrame], out_dir: str, *, name: str = "awards",
                     fmt: str = "parquet", checkpoint_location: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a stream from ``landing_dir`` through ``adapter`` into ``out_dir``.

    ``adapter`` maps a DataFrame of landed rows to awards (any
    ``DataFrame -> DataFrame`` function).  With ``available_now`` the stream
    processes everything landed so far and stops, which suits scheduled
    runs; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.load(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = adapter(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(out_dir))

    writer = (landed.writeStream.queryName(name)
                    .foreachBatch(write_batch)
                    .option("checkpointLocation", _checkpoint_location(spark, name, checkpoint_location)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per grant id across every loaded batch: its latest crawl."""
    return current_awards(spark.read.parquet(out_dir).drop(BATCH_COLUMN))
