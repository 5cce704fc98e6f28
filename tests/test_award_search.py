"""Keyword search over small tables (the registered search is compared with its reference statement)."""

from __future__ import annotations

import datetime as dt
import math

from grantlake.plans.award_search import search_awards

SCHEMA = "record_id bigint, grant_id string, _crawled_at timestamp, grant_title string, grant_description string"


def _awards(spark, rows):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, g, day + dt.timedelta(days=i), t, d) for i, (g, t, d) in enumerate(rows)], SCHEMA)


def test_scores_and_order(spark):
    awards = _awards(spark, [
        ("a", "Deep Sea", "sea"), ("b", "sea-shore", None), ("c", None, None), ("d", "hills", "and vales"),
        ("e", "sea", "old version"), ("e", "hills", "new version"), ("f", "Shore sea", None), ("g", "!!", "")])
    found = search_awards(awards, ["sea, SEA", "nothing like it", "?"], k=10).orderBy("rank").collect()
    # Five awards have words (a, b, d, e, f), of which three mention the sea.
    rarity, mean = math.log(1 + (5 - 3 + 0.5) / 3.5), (3 + 2 + 3 + 3 + 2) / 5

    def score(f, length):
        return round(rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)), 6)

    assert [tuple(r) for r in found] == [("sea, SEA", 1, "a", score(2, 3)), ("sea, SEA", 2, "b", score(1, 2)), ("sea, SEA", 3, "f", score(1, 2))]
    assert search_awards(awards, ["sea"], k=1).count() == 1


def test_spelling_forms_meet(spark):
    awards = _awards(spark, [("a", "ÉTUDE", None), ("b", "Ｓｅａ 2²", None)])
    assert [r.grant_id for r in search_awards(awards, ["étude", "sea"]).orderBy("grant_id").collect()] == ["a", "b"]


def test_an_empty_table_and_no_query(spark):
    assert search_awards(_awards(spark, []), ["sea"]).count() == 0
    assert search_awards(_awards(spark, [("a", "sea", None)]), []).count() == 0
