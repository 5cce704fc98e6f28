"""Keep one row per key.

``keep_first`` is a ``row_number() == 1`` filter.  Spark plans it with a
partial group limit before the shuffle, so each map task forwards at most one
row per key, and a key that holds a third of the table does not land
whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """First row per ``keys`` under ``order`` (the order must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def keep_first_keep_null_keys(df: DataFrame, key: str, order: Sequence[str | Column],
                              row_id: str | None = None) -> DataFrame:
    """Like ``keep_first`` on one key, but rows with a null key are each kept.

    With ``row_id`` (a column unique per row), a null key is replaced by
    that row's own id inside the grouping key, so the input is read once by
    a single dedupe.  Without it, the null-key rows are split off and added
    back, which reads the input twice.
    """
    if row_id is None:
        keyed = keep_first(df.filter(F.col(key).isNotNull()), [key], order)
        return keyed.unionByName(df.filter(F.col(key).isNull()))
    group = F.struct(F.col(key).isNull().alias("null_key"),
                     F.coalesce(F.col(key).cast("string"), F.col(row_id).cast("string")).alias("value"))
    return keep_first(df.withColumn("_group", group), ["_group"], order).drop("_group")


def current_awards(awards: DataFrame) -> DataFrame:
    """One row per grant_id: the latest crawl, ties to the larger record_id.

    Awards whose grant_id is null cannot be matched to a later landing, so
    each stays.
    """
    return keep_first_keep_null_keys(
        awards, "grant_id", [F.col("_crawled_at").desc_nulls_last(), F.col("record_id").desc()], row_id="record_id")
