"""Period filters over typed bounds.

Dates are half-open ``[start, end)``; year lists are inclusive sets.  The
filters are plain column predicates, so on a table partitioned by the
filtered column Spark prunes partitions and pushes the bounds into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_predicate(col: str | Column, start: dt.date | None = None, end: dt.date | None = None,
                     years: Iterable[int] | None = None, year_col: str | Column | None = None) -> Column:
    """Rows dated in ``[start, end)`` and, with ``years``, whose year (of
    ``year_col``, else of ``col``) is listed.  Missing bounds are open."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    if years is not None:
        y = (F.col(year_col) if isinstance(year_col, str) else year_col) if year_col is not None else F.year(c)
        cond = cond & y.isin(*sorted(set(years)))
    return F.coalesce(cond, F.lit(False))


def filter_period(df: DataFrame, col: str | Column, start: dt.date | None = None, end: dt.date | None = None,
                  years: Iterable[int] | None = None, year_col: str | Column | None = None) -> DataFrame:
    """Keep rows inside the period (see ``period_predicate``)."""
    if start is not None and end is not None and start > end:
        raise ValueError("start must not be after end")
    return df.filter(period_predicate(col, start, end, years, year_col))


def fiscal_year_range(df: DataFrame, fy_col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose fiscal year lies in ``lo..hi`` inclusive."""
    if lo > hi:
        raise ValueError("lo must not be above hi")
    return df.filter(F.col(fy_col).between(lo, hi))


def decades(first: int, last: int) -> list[int]:
    """Decade starts from ``first`` to ``last`` inclusive, both rounded down
    to a decade (1960, 1970, ...)."""
    lo, hi = first - first % 10, last - last % 10
    if lo > hi:
        raise ValueError("first must not be after last")
    return list(range(lo, hi + 1, 10))
