"""The award lake: every funder adapter stacked into one canonical table,
and its validated, byte-capped export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.adapters import bulk_funders as bulk
from grantlake.adapters import pages_funders as web
from grantlake.adapters import payload_funders as api
from grantlake.adapters import site_pages as site
from grantlake.operators import validate
from grantlake.operators.joins import MAX_BROADCAST_ROWS, count_upto, join_dimension
from grantlake.operators.dedupe import current_awards
from grantlake.schema import AWARD_COLUMNS
from grantlake.plans.pages import parse_latest
from grantlake.sinks import intermediate, jsonl
from grantlake.sources.tables import read_table

# Crawl time stamped on bulk exports whose landing carries none.
DEFAULT_CRAWLED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def kress_payloads(spark: SparkSession, base_dir: str, payloads: DataFrame | None = None) -> DataFrame:
    """Catalogue responses, which land in two tables; ``payloads`` is the first one, if it was read already."""
    if payloads is None:
        payloads = read_table(spark, base_dir, "payloads")
    return payloads.where("source = 'kress'").unionByName(
        read_table(spark, base_dir, "kress_payloads"))


def save(pages: DataFrame, name: str) -> DataFrame:
    """Save parsed pages, one folder per source."""
    return intermediate.save(pages, name, by="source")


def adapter_outputs(spark: SparkSession, base_dir: str,
                    crawled_at: dt.datetime = DEFAULT_CRAWLED_AT) -> list[DataFrame]:
    """Every adapter's canonical awards from the landed tables."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    rates, giving = t("fx_rates"), t("giving_rows")
    # Every page is picked and parsed once for all page adapters, and each adapter reads its own source alone.
    pages, sites = (save(parse_latest(t(name)), name) for name in ("grant_pages", "site_pages"))
    payloads = intermediate.save(t("payloads"), "payloads", by="source")
    # Counted once for every adapter that converts at the as-of rate.
    rate_rows = count_upto(rates, MAX_BROADCAST_ROWS)
    return [
        bulk.awards_gates(t("gates_rows"), crawled_at),
        bulk.awards_neh(t("neh_rows"), crawled_at),
        bulk.awards_arcadia(giving, rates, crawled_at, rate_rows),
        bulk.awards_wellcome(giving, rates, crawled_at, rate_rows),
        api.awards_nih(payloads, t("agencies")),
        api.awards_rwjf(payloads),
        api.awards_czi(payloads),
        api.awards_knight(payloads),
        api.awards_nasa(payloads),
        api.awards_mellon(payloads),
        api.awards_kress(kress_payloads(spark, base_dir, payloads)),
        web.awards_dfg(pages),
        web.awards_helmsley(pages),
        web.awards_templeton(pages),
        web.awards_macarthur(pages),
        web.awards_moore(pages),
        web.awards_sshrc(pages, rates),
        web.awards_moore(sites),
        site.awards_doris_duke(sites),
        site.awards_hewlett(sites),
        site.awards_imls(sites),
        site.awards_jsmf(sites),
        site.awards_simons(sites),
        site.awards_sloan(sites),
        site.awards_sloan_fellows(sites),
    ]


def with_record_ids(awards: DataFrame) -> DataFrame:
    """A stable landing id per row: a 64-bit hash of source, grant id, crawl
    time and raw record."""
    return awards.withColumn(
        "record_id", F.xxhash64("source", "grant_id", "_crawled_at", "raw_source_data")).select(
        "record_id", *AWARD_COLUMNS)


def current_lake(spark: SparkSession, base_dir: str, crawled_at: dt.datetime = DEFAULT_CRAWLED_AT) -> DataFrame:
    """One current award per grant id across every adapter, with its source.

    Awards without a grant id can't be joined to and are left out.
    """
    stacked = with_record_ids(union_batches(adapter_outputs(spark, base_dir, crawled_at)))
    return current_awards(stacked.where("grant_id is not null"))


def build_award_lake(spark: SparkSession, base_dir: str, as_of_year: int = 2025,
                     crawled_at: dt.datetime = DEFAULT_CRAWLED_AT) -> DataFrame:
    """Stacked adapter outputs, one current row per grant id, with ``good``
    and the validation ``rules`` each row breaks."""
    stacked = with_record_ids(union_batches(adapter_outputs(spark, base_dir, crawled_at)))
    current = current_awards(stacked)
    return validate.flag_rows(current, as_of_year)


def write_award_lake(lake: DataFrame, path: str) -> None:
    """Write the lake as Parquet, one folder per source.

    The rebalance hint groups rows by source for few files per folder, and
    adaptive execution splits a source that holds a large share of the rows
    over several tasks instead of one.
    """
    lake.hint("rebalance", "source").write.mode("overwrite").partitionBy("source").parquet(path)


def write_if_valid(awards: DataFrame, path: str, as_of_year: int, additional_required: Sequence[str] = (),
                   fmt: str = "jsonl") -> DataFrame:
    """Write ``awards`` as JSON Lines only when ``validate_all`` returns no
    rows; the rule counts of the first failing stage are returned either
    way (an empty frame means the write went ahead)."""
    report = validate.validate_all(awards, as_of_year, additional_required)
    failing = report.limit(1).count() > 0
    if not failing:
        jsonl.write_awards(awards, path, fmt)
    return report


def source_gate(awards: DataFrame, as_of_year: int) -> tuple[DataFrame, DataFrame]:
    """(summary, passing): violation counts per source, stage and rule, and
    the sources without any violation."""
    summary = validate.rule_counts(awards, as_of_year, by=["source"])
    failing = summary.select("source").distinct()
    passing = awards.select("source").distinct().join(failing, "source", "left_anti")
    return summary, passing


def publish_plan(awards: DataFrame, as_of_year: int, max_bytes: int = jsonl.DEFAULT_MAX_BYTES
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(planned lines, validation summary, quarantined lines) for sources
    that pass every validation stage.

    The passing sources are one name per source.  They are broadcast behind
    a count, so awards are not shuffled by source, whose sizes can be very uneven.
    """
    summary, passing = source_gate(awards, as_of_year)
    kept = join_dimension(awards, passing, "source", "left_semi")
    planned, quarantined = jsonl.plan_shards(kept, max_bytes)
    return planned, summary, quarantined


def publish_awards(awards: DataFrame, as_of_year: int, max_bytes: int = jsonl.DEFAULT_MAX_BYTES,
                   out_dir: str | None = None) -> DataFrame:
    """Shards per passing source (source, shard, n_lines, n_bytes); with
    ``out_dir``, also write them, one folder per source, plus the
    validation summary and the quarantined lines beside them."""
    planned, summary, quarantined = publish_plan(awards, as_of_year, max_bytes)
    if out_dir:
        base = out_dir.rstrip("/")
        summary.write.mode("overwrite").parquet(f"{base}/validation_summary")
        quarantined.write.mode("overwrite").parquet(f"{base}/quarantined_lines")
        jsonl.write_shards(planned, f"{base}/awards")
        # Count what was written rather than planning the lines again.
        return jsonl.written_summary(awards.sparkSession, f"{base}/awards")
    return jsonl.shard_summary(planned)
