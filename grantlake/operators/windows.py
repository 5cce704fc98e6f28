"""Calendar windows over event dates: daily counts, forward windows, buckets.

All of them aggregate to one row per day first, so the data behind a window
is bounded by the number of calendar days, not by the number of rows.  The
forward window avoids an unpartitioned ``Window.orderBy``: each day's count
is sent to the window starts that cover it, and a keyed sum adds them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def day_counts(df: DataFrame, col: str | Column) -> DataFrame:
    """(day, c): rows per calendar day of a non-null date or timestamp."""
    day = _date(col)
    return df.select(day.alias("day")).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("c"))


def day_spine(bounds: DataFrame, start: str = "start", end_exclusive: str = "end") -> DataFrame:
    """Every day of ``[start, end)`` from a one-row frame of bounds.

    ``sequence`` would count down when start > end, so such bounds give no days.
    """
    s, e = F.col(start), F.date_sub(F.col(end_exclusive), 1)
    return bounds.select(F.explode(F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))).alias("day"))


def forward_window_counts(df: DataFrame, col: str | Column, days: int = 14) -> DataFrame:
    """For every day d from the earliest date to the latest plus one, the
    number of rows dated in ``[d, d + days)``."""
    if days < 1:
        raise ValueError("days must be at least 1")
    daily = day_counts(df, col)
    bounds = daily.agg(F.min("day").alias("start"), F.date_add(F.max("day"), 2).alias("end"))
    spine = day_spine(bounds)
    covered = (daily.select(F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("day"), "c")
                    .groupBy("day").agg(F.sum("c").alias("n")))
    return (spine.join(covered, "day", "left")
                 .select("day", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def daily_counts(df: DataFrame, col: str | Column, start: dt.date | None = None,
                 end: dt.date | None = None, cap: int = 14999) -> DataFrame:
    """A count for every day of ``[start, end)``, zero days included, with a
    flag for days above ``cap``.  Bounds default to the first day and the
    last day plus one."""
    daily = day_counts(df, col)
    lo = F.lit(start) if start is not None else F.min("day")
    hi = F.lit(end) if end is not None else F.date_add(F.max("day"), 1)
    bounds = daily.agg(lo.alias("start"), hi.alias("end"))
    spine = day_spine(bounds)
    return (spine.join(daily, "day", "left")
                 .select("day", F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("n"))
                 .withColumn("over_cap", F.col("n") > F.lit(cap)))


def period_buckets(df: DataFrame, col: str | Column, origin: dt.date = dt.date(2006, 1, 1),
                   days: int = 30) -> DataFrame:
    """Rows per half-open period of ``days`` days counted from ``origin``;
    buckets before the origin are negative."""
    if days < 1:
        raise ValueError("days must be at least 1")
    d = _date(col)
    bucket = F.floor(F.datediff(d, F.lit(origin)) / F.lit(days)).cast("int")
    return (df.select(bucket.alias("bucket")).filter(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("bucket",
                      F.date_add(F.lit(origin), F.col("bucket") * days).alias("bucket_start"),
                      F.date_add(F.lit(origin), (F.col("bucket") + 1) * days).alias("bucket_end"),
                      "n"))
