"""Grants added or updated between two releases, by what differs in their fields."""

from __future__ import annotations

import datetime as dt

import pytest

from grantlake.plans.award_history import release_changes
from tests.frames import plan_text

SCHEMA = "record_id bigint, grant_id string, _crawled_at timestamp, title string, amount double, people array<struct<name: string, role: string>>"
START, END = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
BEFORE, WITHIN, AFTER = (dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc) for year in (2024, 2025, 2026))
LONG = "A study of tides. " * 20


@pytest.fixture(scope="module")
def awards(spark):
    # Made up for the test.
    return spark.createDataFrame([
        (1, "long text", BEFORE, LONG + "a", 1.0, None), (2, "long text", WITHIN, LONG + "b", 1.0, None),
        (3, "unchanged", BEFORE, LONG, float("nan"), []), (4, "unchanged", WITHIN, LONG, float("nan"), []),
        (5, "zeros", BEFORE, None, 0.0, None), (6, "zeros", WITHIN, None, -0.0, None),
        (7, "nulls", BEFORE, None, None, None), (8, "nulls", WITHIN, "", float("nan"), []),
        (9, "people", BEFORE, "t", 1.0, [("Ann", None)]), (10, "people", WITHIN, "t", 1.0, [(None, "Ann")]),
        (11, "new", WITHIN, LONG, 1.0, None), (12, "new", AFTER, "later", 1.0, None),
        (13, "old", BEFORE, "t", 1.0, None), (14, "old", AFTER, "u", 1.0, None),
        (15, "new, id repeated", WITHIN, "t", 1.0, None), (15, "new, id repeated", WITHIN, "t", 1.0, None),
        (16, "ids repeated", BEFORE, "t", 1.0, None), (16, "ids repeated", BEFORE, "t", 1.0, None),
        (17, "ids repeated", WITHIN, "u", 1.0, None), (17, "ids repeated", WITHIN, "t", 1.0, None),
        (18, None, WITHIN, "t", 1.0, None), (19, "never crawled", None, "t", 1.0, None),
    ], SCHEMA)


def test_changes_of_short_long_and_missing_values(awards):
    found = [tuple(r) for r in release_changes(awards, START, END).orderBy("record_id").collect()]
    assert found == [
        ("long text", "updated", 2, 1, ["title"]),
        ("nulls", "updated", 8, 7, ["amount", "people", "title"]),
        ("people", "updated", 10, 9, ["people"]),
        ("new", "added", 11, None, None),
        *[("new, id repeated", "added", 15, None, None)] * 2,
        *[("ids repeated", "updated", 17, 16, ["title"])] * 2,
    ]


def test_both_versions_come_from_one_shuffle_of_short_values(spark, awards):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(release_changes(awards, START, END))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan and "sha2(" in plan
