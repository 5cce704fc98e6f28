"""Current project records from search payloads that keep arriving.

A stream reads the payload files it hasn't seen and adds what they say about each project
to a table in buckets of neighbouring project numbers.  Only the current records of the
buckets that a batch touches are derived again, from the rows of these buckets alone; the
projects of one day have neighbouring numbers, so a day's payloads touch few.  Neither the
order of arrival nor the split into batches matters, and a payload that is loaded twice
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedupe import keep_first
from grantlake.sinks import bucketed
from grantlake.sources.payloads import explode_payloads, parsed

SIGHTINGS = "appl_id bigint, payload_id bigint, fetched_at timestamp, project_title string, award_amount double"
CURRENT = ("appl_id bigint, payload_id bigint, fetched_at timestamp, first_fetched_at timestamp, n_payloads bigint, "
           "project_title string, award_amount double")
# Project numbers in one bucket.
BUCKET_WIDTH = 5000


def sightings(payloads: DataFrame) -> DataFrame:
    """One row per payload and project in it; the last record counts if there are several."""
    records = explode_payloads(payloads).select(
        "payload_id", "fetched_at", "pos",
        F.try_variant_get("rec", "$.appl_id", "bigint").alias("appl_id"),
        F.try_variant_get("rec", "$.project_title", "string").alias("project_title"),
        F.try_variant_get("rec", "$.award_amount", "double").alias("award_amount"))
    return keep_first(records.where("appl_id is not null"), ["payload_id", "appl_id"], [F.col("pos").desc()]).drop("pos")


def current_records(seen: DataFrame) -> DataFrame:
    """One row per project: its record in the latest payload, and how often it was fetched."""
    once = keep_first(seen, ["appl_id", "payload_id"], [F.col("fetched_at").desc_nulls_last()])
    latest = F.max(F.struct("fetched_at", "payload_id", "project_title", "award_amount"))
    return (once.groupBy("appl_id")
                .agg(latest.alias("r"), F.min("fetched_at").alias("first_fetched_at"), F.count("*").alias("n_payloads"))
                .select("appl_id", "r.payload_id", "r.fetched_at", "first_fetched_at", "n_payloads",
                        "r.project_title", "r.award_amount"))


def load_new_payloads(spark: SparkSession, landing: str, out_dir: str, source: str = "nih",
                      bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Load payload files that ``out_dir`` doesn't hold yet; return the current records.

    ``out_dir`` gets the tables ``sightings`` (what each payload says about each project),
    ``current`` (one version of a bucket per batch that touched it), ``batches`` (which buckets
    each batch touched) and ``quarantine`` (``payload_id`` and ``reason`` of bodies that can't
    be parsed).  ``bucket_width`` must stay the same for one ``out_dir``.
    """
    tables = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("sightings", "quarantine", "current", "batches", "progress")}
    bucket = F.floor(F.col("appl_id") / bucket_width).cast("long")

    def load(batch: DataFrame, number: int) -> None:
        payloads = batch.where(F.col("source") == source)
        broken = parsed(payloads).where("v is null").select("payload_id", F.lit("unparsable").alias("reason"))
        bucketed.write_batch(broken.withColumn(bucketed.BUCKET, F.lit(0)), tables["quarantine"], number)
        bucketed.write_batch(sightings(payloads).withColumn(bucketed.BUCKET, bucket), tables["sightings"], number)
        touched = bucketed.buckets_of(spark, tables["sightings"], number)
        seen = bucketed.read_buckets(spark, tables["sightings"], SIGHTINGS, touched, number)
        bucketed.write_batch(current_records(seen).withColumn(bucketed.BUCKET, bucket), tables["current"], number)
        bucketed.log_batch(spark, tables["batches"], touched, number)

    # A stream takes a single file only by a glob, here one that matches the path alone.
    path = landing.rstrip("/")
    landed = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    landed.writeStream.foreachBatch(load).option("checkpointLocation", tables["progress"]) \
        .trigger(availableNow=True).start().awaitTermination()
    return bucketed.newest(spark, tables["current"], tables["batches"], CURRENT)
