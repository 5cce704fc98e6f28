"""What funders changed in an award between crawls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.operators.ordering import rank_rows

# What identifies a landing rather than describes the award.
_LANDING = ("record_id", "grant_id", "_crawled_at")


def previous_landings(awards: DataFrame) -> DataFrame:
    """``record_id`` and ``previous_record_id`` of each grant's successive landings.

    Only ids are put in order, over the whole table at once, so a grant that landed
    very often is spread over tasks.  Grants landed once drop out here.
    """
    order = ["grant_id", "_crawled_at", "record_id"]
    placed = rank_rows(awards.select(*order).where("grant_id is not null"), [F.col(c) for c in order], "place", "bigint")
    before = placed.select("grant_id", (F.col("place") + 1).alias("place"), F.col("record_id").alias("previous_record_id"))
    return placed.join(before, ["grant_id", "place"]).select("record_id", "previous_record_id")


def _change(field: str, kind: str) -> Column:
    """The field's old and new value if they differ, else null."""
    old, new = F.col("old").getField(field), F.col("new").getField(field)
    text = "string" if kind in ("string", "date", "int") else None
    number = "double" if kind == "double" else None

    def shown(value: Column, as_type: str | None, to: str, name: str) -> Column:
        return (value if as_type else F.lit(None)).cast(to).alias(name)

    return F.when(~F.equal_null(old, new), F.struct(
        F.lit(field).alias("field"),
        shown(old, text, "string", "old_text"), shown(new, text, "string", "new_text"),
        shown(old, number, "double", "old_number"), shown(new, number, "double", "new_number")))


def award_revisions(awards: DataFrame) -> DataFrame:
    """One row per landing and field that differs from the grant's landing before it."""
    kinds = {name: kind for name, kind in awards.dtypes if name not in _LANDING}
    later = awards.select(*_LANDING, F.struct(*kinds).alias("new")).join(previous_landings(awards), "record_id")
    earlier = awards.select(F.col("record_id").alias("previous_record_id"), F.struct(*kinds).alias("old"))
    changes = F.array_compact(F.array(*[_change(name, kind) for name, kind in kinds.items()]))
    return (later.join(earlier, "previous_record_id")
                 .select("record_id", "grant_id", "previous_record_id", F.col("_crawled_at").alias("changed_at"),
                         F.explode(changes).alias("c"))
                 .select("record_id", "c.field", "grant_id", "previous_record_id", "changed_at",
                         "c.old_text", "c.new_text", "c.old_number", "c.new_number"))


def _short(field: str, kind: str) -> Column:
    """The field's value, or its SHA-256 digest where that is shorter; equal where the values are equal."""
    text = F.col(field) if kind == "string" else F.to_json(field, {"ignoreNullFields": "false"})
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256)).alias(field)


def release_changes(awards: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``grant_id``, ``change``, ``record_id``, ``previous_record_id`` and ``changed_fields`` of every grant
    that was added or updated between two releases.

    A release holds the last landing of each grant before its date, at midnight UTC.  A grant that
    landed again unchanged, or changed and back again, isn't listed.
    """
    landing = F.struct("_crawled_at", "record_id")

    def last_before(day: dt.date) -> Column:
        return F.max(F.when(F.to_date(F.to_utc_timestamp("_crawled_at", F.current_timezone())) < F.lit(day), landing))["record_id"]

    # Only ids are grouped.  Long values are compared by digest, so that no long text is shuffled.
    versions = awards.where("grant_id is not null").groupBy("grant_id").agg(
        last_before(end).alias("record_id"), last_before(start).alias("previous_record_id"))
    versions = versions.where("record_id is not null and not record_id <=> previous_record_id")
    kinds = {name: kind for name, kind in sorted(awards.dtypes) if name not in _LANDING}
    contents = awards.select("record_id", F.struct(*[
        _short(name, kind) if kind == "string" or "<" in kind else name for name, kind in kinds.items()]).alias("fields"))
    # Both joins read one shuffle of the contents.  Grants without an earlier version find none, but are
    # dealt out by their later one, since under a null key they would all meet in one task.
    added = F.col("previous_record_id").isNull()
    with_earlier = versions.alias("version").join(contents.alias("old"), ~added & (
        F.coalesce("previous_record_id", "version.record_id") == F.col("old.record_id")), "left")
    compared = with_earlier.join(contents.alias("new"), F.col("version.record_id") == F.col("new.record_id"))
    differing = F.array_compact(F.array(*[F.when(~F.equal_null(f"old.fields.{name}", f"new.fields.{name}"), F.lit(name)) for name in kinds]))
    return compared.select(
        "grant_id", F.when(added, "added").otherwise("updated").alias("change"), "version.record_id", "previous_record_id",
        F.when(~added, differing).alias("changed_fields")).where("change = 'added' or size(changed_fields) > 0")
