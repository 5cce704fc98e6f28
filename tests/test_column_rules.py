"""The search for columns that determine others finds what a plain comparison of all rows finds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from grantlake.plans import column_rules, jobs
from grantlake.plans.column_rules import find_column_rules
from grantlake.sources.tables import read_table

SCHEMA = "id bigint, place string, town string, year int, amount double, note string"


def _value(v):
    return "NaN" if v != v else v


def plain_rules(rows: list[dict], columns: list[str], min_percent: int, broken_percent: int) -> dict:
    found = {}
    for size in (0, 1, 2):
        for determinants in combinations(sorted(columns), size):
            for dependent in set(columns) - set(determinants):
                groups = defaultdict(Counter)
                for row in rows:
                    if all(row[c] is not None for c in (*determinants, dependent)):
                        groups[tuple(_value(row[c]) for c in determinants)][_value(row[dependent])] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                n_rows = sum(g.total() for g in shared)
                n_broken = sum(g.total() - max(g.values()) for g in shared)
                smaller = any(dependent == d and set(known) < set(determinants) for known, d in found)
                if n_rows and 100 * n_rows >= min_percent * len(rows) and 100 * n_broken <= broken_percent * n_rows and not smaller:
                    found[determinants, dependent] = (n_rows, n_broken)
    return {(", ".join(known), dependent): counts for (known, dependent), counts in found.items()}


def _made_up_rows(seed: int, n: int) -> list[dict]:
    """Made up for the test: the place follows from town and year, the amount mostly from the town."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        town, year = rng.choice("abcdef"), rng.choice([2001, 2002, 2003])
        amount = rng.random() if rng.random() < 0.02 else {"a": float("nan"), "b": -0.0}.get(town, float(ord(town)))
        rows.append({"id": i, "place": f"{town}{year % 2}" if rng.random() < 0.98 else "elsewhere", "town": rng.choice([town] * 9 + [None]),
                     "year": year, "amount": amount, "note": rng.choice([None, "same", "same", f"note {i}"])})
    return rows


@pytest.mark.parametrize("seed, n, min_percent, broken_percent", [(1, 300, 20, 2), (2, 200, 20, 10), (3, 60, 50, 30), (4, 40, 5, 60), (5, 1, 20, 2)])
def test_rules_equal_a_plain_comparison(spark, tmp_path, seed, n, min_percent, broken_percent):
    rows = _made_up_rows(seed, n)
    columns = ["place", "town", "year", "amount", "note"]
    out = str(tmp_path / "broken")
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    found = find_column_rules(frame, "id", columns, min_percent, broken_percent, out_dir=out).collect()
    expected = plain_rules(rows, columns, min_percent, broken_percent)
    assert {(r.determinants, r.dependent): (r.n_rows, r.n_broken) for r in found} == expected
    assert n == 1 or expected

    # Without the written rows, no rule has an exception left.
    broken = defaultdict(set)
    for r in spark.read.parquet(out).collect():
        broken[r.determinants, r.dependent].add(r.id)
    assert {rule: len(ids) for rule, ids in broken.items()} == {rule: n for rule, (_, n) in expected.items() if n}
    for (determinants, dependent), ids in broken.items():
        known = determinants.split(", ") if determinants else []
        values = defaultdict(set)
        for row in rows:
            if row["id"] not in ids and all(row[c] is not None for c in (*known, dependent)):
                values[tuple(_value(row[c]) for c in known)].add(_value(row[dependent]))
        assert all(len(v) == 1 for v in values.values())


def test_only_rules_that_may_hold_are_counted_over_all_rows(spark, monkeypatch):
    rng = random.Random(6)
    # Made up for the test: the town gives the place, all else is chance.
    rows = [(i, f"in {town}", town, rng.randrange(5), rng.random() // 0.2, rng.choice("uvwxyz")) for i in range(3000) for town in [rng.choice("abcdef")]]
    counted, count = [], column_rules._count

    def watched(cells, rules, part=1):
        counted.extend(rules if part == 1 else [])
        return count(cells, rules, part)

    monkeypatch.setattr(column_rules, "_count", watched)
    found = find_column_rules(spark.createDataFrame(rows, SCHEMA), "id", ["place", "town", "year", "amount", "note"]).collect()
    assert {(r.determinants, r.dependent, r.n_rows, r.n_broken) for r in found} == {("place", "town", 3000, 0), ("town", "place", 3000, 0)}
    assert len(counted) == 2


def test_columns_pairs_and_rules_of_one_determinant_take_a_pass_each(spark, monkeypatch):
    passes, rule_rows = [], column_rules._rule_rows

    def watched(cells, rules, *keep, part=1):
        passes.append(len(rules))
        return rule_rows(cells, rules, *keep, part=part)

    monkeypatch.setattr(column_rules, "_rule_rows", watched)
    # Made up for the test: the town gives the place, all else is independent of it.  A trial ends the rules of two determinants.
    rows = [(i, f"in {i % 7}", str(i % 7), i % 5, float(i % 3), str(i % 11)) for i in range(2310)]
    found = find_column_rules(spark.createDataFrame(rows, SCHEMA), "id", ["place", "town", "year", "amount", "note"]).collect()
    assert {(r.determinants, r.dependent) for r in found} == {("place", "town"), ("town", "place")}
    assert passes == [6, 10, 2, 7]


@pytest.mark.parametrize("seed", range(5))
def test_bounds_hold_for_every_rule(spark, seed):
    rng = random.Random(seed)
    # Made up for the test: columns of few and of many values, some mostly null, some that follow from others.
    rows = []
    for _ in range(rng.choice([1, 7, 60, 400])):
        a, b = rng.randrange(1, 4), rng.randrange(1, 60)
        rows.append([0, *[v if rng.random() < share else None for v, share in ((a, 0.9), (b, 1), (a * b, 0.3), (b % 5, 0.7), (1, 0.8))]])
    cells = spark.createDataFrame([(r,) for r in rows], "cells array<bigint>")
    pairs = [(0, 0), *combinations(range(6), 2)]
    alike = column_rules._count_alike(cells, pairs)
    rules = [column_rules.Rule(x, y, a) for x, y in pairs[1:] for a in range(1, 6) if a not in (x, y)]
    for rule, counts in column_rules._count(cells, rules).items():
        bounds = column_rules._bounds(rule, alike)
        assert counts.n_rows <= bounds.n_rows and counts.n_broken >= bounds.n_broken


def test_an_empty_table_has_no_rules(spark):
    assert find_column_rules(spark.createDataFrame([], SCHEMA), "id", ["place", "town"]).count() == 0


def test_rules_between_award_columns(spark, odd_dir):
    awards = read_table(spark, odd_dir, "awards").drop("named_participants")
    rows = [r.asDict() for r in awards.collect()]
    expected = plain_rules(rows, [c for c in awards.columns if c != "record_id"], 20, 2)
    found = jobs.find_column_rules(spark, odd_dir).collect()
    assert {(r.determinants, r.dependent): (r.n_rows, r.n_broken) for r in found} == expected
