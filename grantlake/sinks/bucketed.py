"""Tables kept in buckets, of which a batch writes anew only those it touches.

Rows lie in ``_load_batch=<number>/_bucket=<bucket>``.  A log table lists the buckets that
each finished batch wrote, so readers see either all of a batch or none of it, and a batch
that runs again replaces its own files alone.  Earlier versions of a bucket stay on disk
until the storage's own rules remove them; ``newest`` never reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, BUCKET = "_load_batch", "_bucket"
PARTITIONS = f"{BATCH} bigint, {BUCKET} bigint"


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write the rows, which have a column ``_bucket``, as those of one batch."""
    (rows.withColumn(BATCH, F.lit(batch).cast("long")).hint("rebalance", BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, BUCKET).parquet(path))


def read_buckets(spark: SparkSession, path: str, schema: str, buckets: list[int], up_to: int) -> DataFrame:
    """What the batches up to ``up_to`` wrote to the given buckets; other files aren't opened."""
    rows = spark.read.schema(f"{schema}, {PARTITIONS}").parquet(path)
    return rows.where(F.col(BUCKET).isin(buckets) & (F.col(BATCH) <= up_to)).drop(BATCH, BUCKET)


def buckets_of(spark: SparkSession, path: str, batch: int) -> list[int]:
    """The buckets that a batch wrote, at most as many as the table has."""
    written = spark.read.schema(PARTITIONS).parquet(path).where(F.col(BATCH) == batch)
    return sorted(row[0] for row in written.select(BUCKET).distinct().collect())


def log_batch(spark: SparkSession, log: str, buckets: list[int], batch: int) -> None:
    """Make a written batch visible to ``newest``."""
    rows = spark.createDataFrame([(batch, bucket) for bucket in buckets], PARTITIONS).coalesce(1)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(log)


def newest(spark: SparkSession, path: str, log: str, schema: str) -> DataFrame:
    """The rows of every bucket as the last batch that touched it left them."""
    versions = spark.read.schema(PARTITIONS).parquet(log).groupBy(BUCKET).agg(F.max(BATCH).alias(BATCH))
    chosen: Column = F.lit(False)
    for batch, buckets in versions.groupBy(BATCH).agg(F.collect_list(BUCKET)).collect():
        chosen |= (F.col(BATCH) == batch) & F.col(BUCKET).isin(buckets)
    return spark.read.schema(f"{schema}, {PARTITIONS}").parquet(path).where(chosen).drop(BATCH, BUCKET)
