"""Jobs that combine the federal health funder's bulk files with its API records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.dates import fiscal_year, iso_date_prefix
from grantlake.operators import windows
from grantlake.sources import payloads as pl


def api_fiscal_year(col: str = "budget_start"):
    """Fiscal year of an API record: the year of its budget start, plus one from October."""
    return fiscal_year(iso_date_prefix(col))


def compare_source_counts(bulk: DataFrame, api_records: DataFrame) -> DataFrame:
    """Bulk-file and API project counts per fiscal year, matched on the year."""
    bulk_counts = bulk.filter(F.col("fy").isNotNull()).groupBy("fy").agg(F.count(F.lit(1)).alias("bulk_count"))
    api_counts = (api_records.select(api_fiscal_year().alias("fy")).filter(F.col("fy").isNotNull())
                  .groupBy("fy").agg(F.count(F.lit(1)).alias("api_count")))
    return bulk_counts.join(api_counts, "fy", "full_outer").select("fy", "bulk_count", "api_count")


def route_by_year(bulk: DataFrame, api_records: DataFrame, lo: int = 1985, hi: int = 2022) -> DataFrame:
    """Bulk projects for fiscal years lo..hi and API records for the other
    years, as one project list with its origin.  A project found in both
    parts gives its bulk row only."""
    from_bulk = bulk.filter(F.col("fy").between(lo, hi)).select(
        "application_id", "fy", F.lit("bulk").alias("origin"), "award_notice_date")
    api = api_records.withColumn("fy", api_fiscal_year())
    from_api = api.filter(~F.col("fy").between(lo, hi)).select(
        F.col("appl_id").alias("application_id"), "fy", F.lit("api").alias("origin"),
        iso_date_prefix("award_notice_date").alias("award_notice_date"))
    return from_bulk.unionByName(from_api.join(from_bulk.select("application_id"), "application_id", "left_anti"))


def api_daily_counts(payloads: DataFrame, start=None, end=None, cap: int = 14999) -> DataFrame:
    """Records added per day of ``date_added``, zero days included, flagged above ``cap``."""
    recs = pl.nih_records(payloads).select(iso_date_prefix("date_added").alias("day"))
    return windows.daily_counts(recs, "day", start, end, cap)
