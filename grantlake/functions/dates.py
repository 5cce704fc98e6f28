"""Date expressions: mixed-format text, fiscal years, spans and terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_formats(col: str | Column, formats: Sequence[str]) -> Column:
    """Date part of text in the first of ``formats`` that reads it; else null.

    ``''`` and unreadable text give null instead of failing the job.
    """
    text = F.trim(_c(col))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(f))) for f in formats])


def date_from_epoch_millis(col: str | Column) -> Column:
    """Epoch milliseconds to a UTC date, by day arithmetic, so the session's
    time zone does not move the date."""
    return F.date_from_unix_date(F.floor(_c(col).cast("bigint") / F.lit(86_400_000)).cast("int"))


def iso_date_prefix(col: str | Column) -> Column:
    """Local date of an ISO timestamp with offset: its first ten characters.

    ``2020-12-31T23:00:00-05:00`` is 2020-12-31 on the funder's calendar,
    even though it is 2021-01-01 in UTC.
    """
    return F.to_date(F.try_to_timestamp(F.substring(_c(col), 1, 10), F.lit("yyyy-MM-dd")))


def fiscal_year(col: str | Column) -> Column:
    """US federal fiscal year: from October a date belongs to the next year."""
    return F.year(F.add_months(_c(col), 3))


def fiscal_year_start(fy: str | Column) -> Column:
    """1 October of the year before fiscal year ``fy``."""
    return F.make_date(_c(fy) - 1, F.lit(10), F.lit(1))


def fiscal_year_end(fy: str | Column) -> Column:
    """30 September of fiscal year ``fy``."""
    return F.make_date(_c(fy), F.lit(9), F.lit(30))


def month_span(start: str | Column, end: str | Column) -> Column:
    """Whole months from start to end: 12 * years + months, plus one when the
    span runs from a 1st to a month's last day (2020-01-01..2020-12-31 is 12).
    """
    s, e = _c(start), _c(end)
    base = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    bonus = F.when((F.dayofmonth(s) == 1) & (e == F.last_day(e)), 1).otherwise(0)
    return base + bonus


def end_from_months(start: str | Column, months: str | Column) -> Column:
    """Start plus a number of months, clamped to month end."""
    return F.add_months(_c(start), _c(months).cast("int"))


def first_integer(col: str | Column) -> Column:
    """First run of digits in text, as an int; null when there is none."""
    return (F.nullif(F.regexp_extract(_c(col), r"(\d+)", 1), F.lit(""))).try_cast("int")


def first_four_digit_year(col: str | Column) -> Column:
    """First run of four digits in text (``year2009`` gives 2009)."""
    return (F.nullif(F.regexp_extract(_c(col), r"(\d{4})", 1), F.lit(""))).try_cast("int")


def days_label(start: str | Column, end: str | Column) -> Column:
    """``N days`` from start to end; null when either is missing."""
    return F.concat(F.datediff(_c(end), _c(start)).cast("string"), F.lit(" days"))


def count_label(count: str | Column, unit: str) -> Column:
    """``N <unit>`` for a given count; a whole double prints without ``.0``."""
    c = _c(count)
    text = F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    return F.concat(text, F.lit(f" {unit}"))
