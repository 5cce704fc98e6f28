"""Joins to small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every task; beyond it the
# planner's shuffle join takes over.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so a large side costs little
    to rule out.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | object,
                   how: str = "left", max_rows: int = MAX_BROADCAST_ROWS,
                   row_bound: int | None = None) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when its
    row count is proven small, and leaving a shuffle join otherwise.

    ``row_bound`` is an upper bound on the dimension's rows that the caller
    has proven from cheaper facts (for a table derived from a small input,
    the input's size times the most rows one input row can yield); without
    it, the dimension itself is counted up to ``max_rows + 1`` rows.
    """
    small = row_bound <= max_rows if row_bound is not None else fits_broadcast(dim, max_rows)
    side = F.broadcast(dim) if small else dim
    return fact.join(side, on, how)


def count_upto(df: DataFrame, cap: int = MAX_BROADCAST_ROWS) -> int:
    """Rows of ``df``, counted only up to ``cap + 1``."""
    return df.limit(cap + 1).count()
