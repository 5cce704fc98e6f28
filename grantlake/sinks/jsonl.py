"""Award exports: JSON Lines with nulls kept, split into byte-capped shards.

``plan_shards`` gives every line a shard so that no shard file exceeds
``max_bytes`` counting each line's newline.  Offsets are computed without a
global window: lines are spread over hash buckets per source, bucket sizes
(a table of at most sources x buckets rows) give each bucket its starting
offset, and a running sum inside each bucket gives each line its own.  Lines
over half the cap get a shard each, the first ones.  With ``L`` the longest of a
source's other lines, a shard spans ``max_bytes - L + 1`` bytes of start offsets,
so its last line still ends within the cap.  That is more than ``L``, so every
span holds a line's start and the numbers have no gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.schema import AWARD_COLUMNS
from grantlake.sinks.whole_folder import write_whole

DEFAULT_MAX_BYTES = 80_000_000
DEFAULT_BUCKETS = 1024

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def award_line(cols: list[str] | None = None) -> Column:
    """One award as a JSON object: nulls kept, ISO dates and timestamps."""
    return F.to_json(F.struct(*(cols or AWARD_COLUMNS)), JSON_OPTIONS)


def plan_shards(awards: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES, key: str = "source",
                order: list[str] | None = None, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, quarantined): lines carry key, shard, line and n_bytes;
    quarantined lists the lines longer than ``max_bytes``.

    ``buckets`` defaults to four per shuffle partition (at least
    ``DEFAULT_BUCKETS``), so a source holding a large share of all rows is
    still spread over many tasks at cluster scale.
    """
    if max_bytes < 2:
        raise ValueError("max_bytes must allow at least one character and a newline")
    if buckets is None:
        parts = int(awards.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(DEFAULT_BUCKETS, 4 * parts)
    order = order or ["grant_id", "_crawled_at"]
    # The hash stands for the line until it is written, so a report on the shards alone moves no text.
    lines = awards.select(F.col(key), *order, award_line().alias("line")).withColumns(
        {"n_bytes": (F.octet_length("line") + 1).cast("bigint"), "_hash": F.xxhash64("line")})
    too_long = F.col("n_bytes") > max_bytes
    quarantined = lines.filter(too_long).select(key, *order, "n_bytes")
    alone = F.col("n_bytes") * 2 > max_bytes
    kept = lines.filter(~too_long).withColumns({
        "_bucket": F.pmod(F.xxhash64(*order, "_hash"), F.lit(buckets)).cast("int"),
        "_alone": alone.cast("int"), "_shared": F.when(alone, 0).otherwise(F.col("n_bytes"))})
    sizes = kept.groupBy(key, "_bucket").agg(F.sum("_shared").alias("_bytes"), F.max("_shared").alias("_longest"),
                                             F.sum("_alone").alias("_n_alone"))
    by_key = Window.partitionBy(key)
    before = by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        key, "_bucket",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_n_alone").over(before), F.lit(0)).alias("_alone_before"),
        F.sum("_n_alone").over(by_key).alias("_all_alone"),
        F.max("_longest").over(by_key).alias("_longest"))
    # Rows frame, so that identical lines still get distinct offsets.
    within = (Window.partitionBy(key, "_bucket").orderBy(*order, "_hash", "n_bytes")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A shuffle join on (key, bucket): the running sums below need that same
    # distribution, so the join adds no exchange of its own.
    placed = kept.join(offsets, [key, "_bucket"], "inner").withColumns({
        "_start": F.col("_bytes_before") + F.sum("_shared").over(within) - F.col("_shared"),
        "_place": F.col("_alone_before") + F.sum("_alone").over(within) - 1})
    span = F.lit(max_bytes) - F.col("_longest") + 1
    planned = placed.withColumn("shard", F.when(F.col("_alone") == 1, F.col("_place")).otherwise(
        F.col("_all_alone") + F.floor(F.col("_start") / span)).cast("int"))
    return planned.select(key, "shard", "line", "n_bytes"), quarantined


def shard_summary(planned: DataFrame, key: str = "source") -> DataFrame:
    return planned.groupBy(key, "shard").agg(F.count(F.lit(1)).alias("n_lines"),
                                             F.sum("n_bytes").cast("bigint").alias("n_bytes"))


def written_summary(spark, out_dir: str, key: str = "source") -> DataFrame:
    """(key, shard, n_lines, n_bytes) of shards written by ``write_shards``,
    counted from the files themselves (each line plus its newline)."""
    lines = spark.read.text(out_dir)
    return (lines.groupBy(key, "shard")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum(F.octet_length("value") + 1).cast("bigint").alias("n_bytes"))
                 .select(key, F.col("shard").cast("int").alias("shard"), "n_lines", "n_bytes"))


def write_shards(planned: DataFrame, out_dir: str, key: str = "source") -> None:
    """Write one folder per key value with one text file per shard: all of them, or none.

    Shards of an earlier run stay readable until the new ones are complete (see ``write_whole``).
    """
    shards = planned.repartition(key, "shard").sortWithinPartitions(key, "shard").select(key, "shard", "line")
    write_whole(planned.sparkSession, out_dir, lambda folder: shards.write.partitionBy(key, "shard").text(folder))


def write_awards(awards: DataFrame, path: str, fmt: str = "jsonl", max_bytes: int = DEFAULT_MAX_BYTES) -> None:
    """Write awards with nulls kept, as JSON Lines (``jsonl``/``jsonlines``)
    or as JSON arrays (``json``).

    Arrays are cut like JSON Lines shards: one array per shard of at most
    ``max_bytes`` of records, so no file gathers the whole table.  Records
    longer than that are written as JSON Lines under ``<path>/_too_long``.
    """
    if fmt not in ("jsonl", "jsonlines", "json"):
        raise ValueError(f"unknown format {fmt!r}")
    if fmt != "json":
        awards.select(award_line().alias("value")).write.mode("overwrite").text(path)
        return
    planned, _ = plan_shards(awards.withColumn("_all", F.lit("all")), max_bytes, key="_all")
    arrays = (planned.groupBy("shard")
                     .agg(F.concat(F.lit("["), F.array_join(F.collect_list("line"), ",\n"), F.lit("]")).alias("value")))
    arrays.repartition("shard").write.mode("overwrite").partitionBy("shard").text(path)
    too_long = awards.select(award_line().alias("value")).filter(F.octet_length("value") + 1 > max_bytes)
    too_long.write.mode("overwrite").text(f"{path.rstrip('/')}/_too_long")
