"""Whether day or month comes first in the dates of each bulk file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.dates import parse_date_formats
from grantlake.operators.dedupe import keep_first
from grantlake.operators.joins import join_dimension

# a/b/yyyy, alone or before a time of day.
SLASH_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:\s*[AaPp][Mm])?)?\s*$"
OTHER_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def _read(column: str, order: str) -> Column:
    """A slash date read in one order; null if it isn't one or there is no such day."""
    a, b, year = (F.regexp_extract(column, SLASH_DATE, i) for i in (1, 2, 3))
    month, day = (a, b) if order == "month_first" else (b, a)
    return F.to_date(F.try_to_timestamp(F.when(year != "", F.concat_ws("/", month, day, year)), F.lit("M/d/yyyy")))


def date_formats_by_file(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``date_order`` per ``batch_file`` and column, with the counts of dates that speak for it.

    ``n_month_first`` and ``n_day_first`` count dates that exist only when read that way,
    ``n_ambiguous`` those that are different days both ways.  The order is the one with more dates,
    null if neither has.  Lines landed twice count once.
    """
    lines = keep_first(rows.select("batch_file", "line_no", *columns), ["batch_file", "line_no"], list(columns))
    counts = []
    for column in columns:
        month_first, day_first = (_read(column, order) for order in ("month_first", "day_first"))
        counts.append(F.struct(
            F.lit(column).alias("column_name"), F.count_if(month_first.isNotNull() & day_first.isNull()).alias("n_month_first"),
            F.count_if(day_first.isNotNull() & month_first.isNull()).alias("n_day_first"),
            F.count_if(month_first != day_first).alias("n_ambiguous")))
    order = (F.when(F.col("n_month_first") > F.col("n_day_first"), "month_first")
              .when(F.col("n_day_first") > F.col("n_month_first"), "day_first"))
    return (lines.groupBy("batch_file").agg(F.array(*counts).alias("found"))
                 .select("batch_file", F.explode("found").alias("f")).select("batch_file", "f.*").withColumn("date_order", order))


def read_file_dates(rows: DataFrame, formats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``batch_file``, ``line_no`` and the dates of each line, read in the order found for its file and column.

    Without an order, dates that could be two different days are null.
    """
    orders = formats.groupBy("batch_file").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "date_order"))).alias("orders"))
    read = []
    for column in columns:
        month_first, day_first = _read(column, "month_first"), _read(column, "day_first")
        order = F.col("orders")[column]
        sure = F.when(month_first.isNull() | day_first.isNull() | (month_first == day_first), F.coalesce(month_first, day_first))
        slash = F.when(order == "month_first", F.coalesce(month_first, day_first)).when(order == "day_first", F.coalesce(day_first, month_first)).otherwise(sure)
        read.append(F.coalesce(slash, parse_date_formats(column, OTHER_FORMATS)).alias(column))
    return join_dimension(rows.select("batch_file", "line_no", *columns), orders, "batch_file").select("batch_file", "line_no", *read)
