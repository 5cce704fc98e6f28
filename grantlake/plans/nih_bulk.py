"""Profiling jobs over the federal health funder's yearly bulk project files.

The bulk files arrive as one CSV line per project application; the same
application can appear on several lines and whole lines can be landed twice.
``clean_nih_batches`` parses the mixed-format dates and keeps the first line
per application in load order; every profile here starts from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import parse_date_formats
from grantlake.operators.dedupe import keep_first
from grantlake.operators.windows import forward_window_counts as _forward_window_counts
from grantlake.schema import NIH_DATE_FORMATS, NIH_MECHANISMS
from grantlake.sources.tables import read_table

DATE_COLUMNS = ["award_notice_date", "budget_start", "budget_end", "project_start", "project_end"]

BULK_COLUMNS = [
    "application_id", "fy", "batch_file", "line_no", "activity", "funding_mechanism", "admin_ic",
    "org_name", "org_city", "org_state", "org_zipcode", "org_country", "project_title",
    *DATE_COLUMNS, "total_cost", "subproject_id",
]


def batch_fiscal_year(batch_file: str = "batch_file"):
    """Fiscal year named by a yearly file such as ``..._FY2014.csv``."""
    return (F.nullif(F.regexp_extract(F.col(batch_file), r"FY(\d{4})", 1), F.lit(""))).try_cast("int")


def clean_batches(rows: DataFrame) -> DataFrame:
    """Parse dates and keep the first row per application_id in load order.

    Load order is the file's fiscal year, then the line number; lines landed
    twice are identical, so whichever copy survives is the same row.
    """
    parsed = rows.select(*[
        parse_date_formats(c, NIH_DATE_FORMATS).alias(c) if c in DATE_COLUMNS else F.col(c)
        for c in BULK_COLUMNS
    ])
    return keep_first(
        parsed.withColumn("_load_fy", batch_fiscal_year()),
        ["application_id"],
        [F.col("_load_fy").asc_nulls_last(), F.col("line_no").asc_nulls_last(), F.col("batch_file")],
    ).drop("_load_fy")


# Bulk-file header names (any case) of the columns of ``nih_rows``.
ARCHIVE_HEADERS = {
    "application_id": "application_id", "fy": "fy", "activity": "activity",
    "funding_mechanism": "funding_mechanism", "admin_ic": "administering_ic", "org_name": "org_name",
    "org_city": "org_city", "org_state": "org_state", "org_zipcode": "org_zipcode", "org_country": "org_country",
    "project_title": "project_title", "award_notice_date": "award_notice_date", "budget_start": "budget_start",
    "budget_end": "budget_end", "project_start": "project_start", "project_end": "project_end",
    "total_cost": "total_cost", "subproject_id": "subproject_id",
}


def archive_rows(spark: SparkSession, paths, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """(rows, bad_lines): the yearly project files read from their ZIP
    archives (first member, Latin-1), typed like ``nih_rows``; the member
    name is the batch file and the record position its line number."""
    from grantlake.sources.bulk_files import scan_zipped_csv
    raw, bad = scan_zipped_csv(spark, paths, list(ARCHIVE_HEADERS.values()), encoding=encoding)
    typed = {"application_id": "bigint", "fy": "int", "total_cost": "double", "subproject_id": "bigint"}
    cols = []
    for name in BULK_COLUMNS:
        if name == "batch_file":
            cols.append(F.col("member").alias(name))
        elif name == "line_no":
            cols.append(F.col("line_no"))
        else:
            # An empty cell is a missing value, as CSV cannot tell '' from null.
            text = F.nullif(F.col(ARCHIVE_HEADERS[name]), F.lit(""))
            cols.append((text.try_cast(typed[name]) if name in typed else text).alias(name))
    return raw.select(*cols), bad


def clean_nih_archives(spark: SparkSession, paths, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """(clean rows, bad lines) straight from the yearly ZIP archives: the
    same cleaning as ``clean_nih_batches``, with unreadable lines skipped and
    listed."""
    rows, bad = archive_rows(spark, paths, encoding)
    return clean_batches(rows), bad


def clean_nih_batches(spark: SparkSession, base_dir: str, fiscal_years: tuple[int, int] | None = None) -> DataFrame:
    """One row per application_id from the bulk files, dates parsed.  With
    ``fiscal_years`` (lo, hi), only the yearly files of fiscal years lo..hi
    are read, as when those files alone are fetched; the filter reaches the
    scan."""
    rows = read_table(spark, base_dir, "nih_rows")
    if fiscal_years is not None:
        lo, hi = fiscal_years
        rows = rows.filter(batch_fiscal_year().between(lo, hi))
    return clean_batches(rows)


def count_by_year(base: DataFrame) -> DataFrame:
    """Projects with an application id per non-null fiscal year."""
    return (base.filter(F.col("fy").isNotNull())
                .groupBy("fy").agg(F.count("application_id").alias("n")))


def mechanism_grid(base: DataFrame) -> DataFrame:
    """Per non-null fiscal year: total rows, rows with a known mechanism, and
    one count per mechanism, all from one partial aggregate."""
    mech = F.col("funding_mechanism")
    return (base.filter(F.col("fy").isNotNull())
                .groupBy("fy")
                .agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(mech.isin(*NIH_MECHANISMS)).alias("filtered"),
                     *[F.count_if(mech == m).alias(m) for m in NIH_MECHANISMS]))


def filtered_count_comparison(base: DataFrame) -> DataFrame:
    """Total and mechanism-filtered counts side by side per fiscal year."""
    return mechanism_grid(base).select("fy", "total", "filtered")


def pivot_by_mechanism(base: DataFrame) -> DataFrame:
    """Year-by-mechanism grid of project counts, 0 where a cell is empty."""
    return mechanism_grid(base).select("fy", *NIH_MECHANISMS)


def reconcile_breakdown(totals: DataFrame, grid: DataFrame) -> DataFrame:
    """Join filtered totals to the mechanism grid and check they add up."""
    mech_sum = sum((F.col(m) for m in NIH_MECHANISMS), F.lit(0)).cast("bigint")
    return (totals.select("fy", "filtered")
                  .join(grid.select("fy", mech_sum.alias("mechanism_sum")), "fy", "inner")
                  .withColumn("adds_up", F.col("filtered") == F.col("mechanism_sum")))


def date_extents(base: DataFrame) -> DataFrame:
    """Min and max of every project date per fiscal year, plus an overall row
    (fy null) folded from the per-year extents."""
    aggs = []
    for c in DATE_COLUMNS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    per_group = base.groupBy("fy").agg(*aggs)
    overall = per_group.agg(*[
        (F.min if name.startswith("min_") else F.max)(name).alias(name)
        for name in per_group.columns if name != "fy"
    ]).select(F.lit(None).cast("int").alias("fy"), "*")
    return per_group.filter(F.col("fy").isNotNull()).unionByName(overall)


def notice_window_counts(base: DataFrame, days: int = 14) -> DataFrame:
    """For every day from the first to the last notice plus one, the number
    of notices in ``[day, day + days)``."""
    return _forward_window_counts(base, "award_notice_date", days)


def peak_window(windows: DataFrame) -> DataFrame:
    """The largest window count and the earliest day that reaches it."""
    return windows.orderBy(F.col("n").desc(), F.col("day").asc()).limit(1).select("day", "n")


def fiscal_year_profile(base: DataFrame) -> DataFrame:
    """Per fiscal year: size, mechanism check, top mechanism, notice span.

    A first aggregate by (fy, mechanism) pre-combines rows map-side; the
    per-year row is folded from those small groups.
    """
    mech = F.col("funding_mechanism")
    by_mech = (base.filter(F.col("fy").isNotNull())
                   .groupBy("fy", "funding_mechanism")
                   .agg(F.count(F.lit(1)).alias("cnt"),
                        F.min("award_notice_date").alias("first_notice"),
                        F.max("award_notice_date").alias("last_notice")))
    known = mech.isin(*NIH_MECHANISMS)
    per_mech = [F.coalesce(F.sum(F.when(mech == m, F.col("cnt"))), F.lit(0)) for m in NIH_MECHANISMS]
    return (by_mech.groupBy("fy").agg(
                F.sum("cnt").cast("bigint").alias("n"),
                F.coalesce(F.sum(F.when(known, F.col("cnt"))), F.lit(0)).cast("bigint").alias("filtered"),
                sum(per_mech[1:], per_mech[0]).cast("bigint").alias("mechanism_sum"),
                F.min(F.when(mech.isNotNull(), F.struct((-F.col("cnt")).alias("neg"), mech.alias("m"))))
                 .getField("m").alias("top_mechanism"),
                F.min("first_notice").alias("first_notice"),
                F.max("last_notice").alias("last_notice"))
            .select("fy", "n", "filtered", (F.col("filtered") == F.col("mechanism_sum")).alias("adds_up"),
                    "top_mechanism", "first_notice", "last_notice"))


def agency_year_totals(base: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per fiscal year and administering agency code: projects and their
    total cost (summed in cents), with the agency's acronym and registry id
    from the agency table; ``known`` is false for codes the table lacks.

    Projects are aggregated first, so the agency table is joined to at most
    one row per year and code.
    """
    from grantlake.operators.joins import join_dimension

    cents = F.when(F.col("total_cost").isNotNull() & ~F.isnan("total_cost"),
                   F.round("total_cost", 2).cast("decimal(20,2)"))
    counts = (base.filter(F.col("fy").isNotNull())
                  .groupBy("fy", "admin_ic")
                  .agg(F.count(F.lit(1)).alias("n_projects"), F.sum(cents).cast("decimal(20,2)").alias("total_cost")))
    dim = agencies.select(F.col("org_code").alias("_code"), "acronym", "ror_id")
    joined = join_dimension(counts, dim, F.col("admin_ic") == F.col("_code"), "left")
    return joined.select("fy", "admin_ic", "acronym", "ror_id", "n_projects", "total_cost",
                         F.col("_code").isNotNull().alias("known"))
