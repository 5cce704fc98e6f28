"""Search for columns that determine others, and for the rows that break such a rule.

A rule says that rows with equal values in zero, one or two columns (the determinants) have equal
values in another one (the dependent).  Larger sets of determinants are only tried where no smaller
one already determines the column, and where counts of the smaller sets leave it possible.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.sinks.intermediate import save

RULE_SCHEMA = "determinants string, dependent string, n_rows bigint, n_broken bigint"
# Rules are tried on one row in so many, and on one group of equal determinants in so many.
PARTS = (16, 4)
# Rules counted at once over all rows, so that what a task gathers and sends stays in bounds.
RULES_AT_ONCE = 16


class Rule(NamedTuple):
    """Places in a row's list of cells; place 0 holds the same value in every row, for no column."""
    first: int
    second: int
    dependent: int


class Counts(NamedTuple):
    n_rows: int     # rows without nulls that share their determinants' values with another such row
    n_broken: int   # the fewest of them to leave out so that the rule has no exception


class Groups(NamedTuple):
    """Rows without nulls in two columns, grouped by their values there."""
    n_rows: int
    n_alike: int     # rows that share both values with another row
    n_usual: int     # rows of the largest group
    n_groups: int
    squares: float   # sum of the groups' squared numbers of rows


def hashed_cells(rows: DataFrame, row_id: str, columns: Sequence[str]) -> DataFrame:
    """``row_id`` and ``cells``: a 64-bit hash of each column's value, null for null, after a constant.

    Long texts are hashed where they are read.  Two values of a column that share a hash count as
    equal; among a billion values that is expected for less than one pair.
    """
    kinds = dict(rows.dtypes)

    def cell(name: str) -> Column:
        # Adding zero makes -0.0 and 0.0 equal.
        value = F.col(name) + F.lit(0.0) if kinds[name] in ("double", "float") else F.col(name)
        return F.when(F.col(name).isNotNull(), F.xxhash64(value))

    return rows.select(row_id, F.array(F.lit(0).cast("bigint"), *[cell(c) for c in columns]).alias("cells"))


def _rule_rows(cells: DataFrame, rules: Sequence[Rule], *keep: str, part: int = 1) -> DataFrame:
    """Each row once per rule in which it has no null: ``rule``, ``group`` (its determinants) and ``value``.

    With ``part``, only one group in so many and, of the others, one row in so many.
    """
    dependents = defaultdict(list)
    for i, rule in enumerate(rules):
        dependents[rule.first, rule.second].append([i, rule.dependent])
    listed = F.from_json(F.lit(json.dumps([{"x": x, "y": y, "of": of} for (x, y), of in dependents.items()])),
                         "array<struct<x: int, y: int, of: array<array<int>>>>")
    rows = cells.select(*keep, "cells", F.xxhash64("cells").alias("row"), F.explode(listed).alias("r")).select(
        *keep, "cells", "row", "r.of", F.get("cells", F.col("r.x")).alias("first"), F.get("cells", F.col("r.y")).alias("second"))
    groups = rows.where("first is not null and second is not null").withColumn("group", F.xxhash64("first", "second"))
    if part > 1:
        groups = groups.where((F.pmod("group", F.lit(part)) == 0) | (F.pmod("row", F.lit(part)) == 0))
    return (groups.select(*keep, "cells", "group", F.explode("of").alias("d"))
                  .select(*keep, F.col("d")[0].alias("rule"), "group", F.get("cells", F.col("d")[1]).alias("value"))
                  .where("value is not null"))


def _count(cells: DataFrame, rules: Sequence[Rule], part: int = 1) -> dict[Rule, Counts]:
    """Counts of each rule; the result has one row per rule, however many rows there are."""
    if not rules:
        return {}
    if len(rules) > RULES_AT_ONCE * part:
        return _count(cells, rules[:RULES_AT_ONCE * part], part) | _count(cells, rules[RULES_AT_ONCE * part:], part)
    alike = _rule_rows(cells, rules, part=part).groupBy("rule", "group", "value").agg(F.count("*").alias("n"))
    groups = alike.groupBy("rule", "group").agg(F.sum("n").alias("n"), F.max("n").alias("usual"))
    found = groups.where("n > 1").groupBy("rule").agg(F.sum("n"), F.sum(F.col("n") - F.col("usual"))).collect()
    return {rule: Counts(0, 0) for rule in rules} | {rules[number]: Counts(*counts) for number, *counts in found}


def _count_alike(cells: DataFrame, sets: Sequence[tuple[int, int]]) -> dict[tuple[int, int], Groups]:
    """For each two columns, how many rows are alike in both, and in how many groups."""
    if not sets:
        return {}
    n = F.col("n")
    groups = _rule_rows(cells, [Rule(x, y, 0) for x, y in sets]).groupBy("rule", "group").agg(F.count("*").alias("n"))
    found = groups.groupBy("rule").agg(F.sum(n), F.sum(F.when(n > 1, n).otherwise(0)), F.max(n), F.count("*"), F.sum(n.cast("double") * n)).collect()
    return dict.fromkeys(sets, Groups(0, 0, 0, 0, 0.0)) | {sets[number]: Groups(*counts) for number, *counts in found}


def _bounds(rule: Rule, alike: Mapping[tuple[int, int], Groups]) -> Counts:
    """The most rows that a rule can have and the fewest that can break it, from counts of two columns each."""
    known, *parts = (alike[min(pair), max(pair)] for pair in combinations(rule, 2))
    n_rows = sum(part.n_rows for part in parts) - alike[0, rule.dependent].n_rows  # at least so many have no null
    # Each group keeps one value.  Every other value breaks the rule in at least one row.
    n_values = max(n_rows - part.n_rows + part.n_groups for part in parts)
    # By the Cauchy-Schwarz inequality, the values kept have no more rows than this.  The margin is for rounding.
    n_kept = math.sqrt(known.n_groups * min(part.squares for part in parts)) * (1 + 1e-6)
    return Counts(min(known.n_alike, *(part.n_rows for part in parts)), max(0, n_values - known.n_groups, math.ceil(n_rows - n_kept)))


def search_rules(cells: DataFrame, n_columns: int, min_percent: int, broken_percent: int) -> dict[Rule, Counts]:
    """The smallest rules over at least ``min_percent`` of all rows with at most ``broken_percent`` exceptions.

    Exact bounds leave out rules before they are counted over all rows.  A rule has no more
    rows than are alike in its determinants.  Of the rows that are alike with no other row in all
    columns of the rule, at least half are exceptions, so most of a rule's rows must be alike with
    another row already in fewer columns.  Few groups cannot hold many values without exceptions
    (see ``_bounds``).  And no part of the rows has more exceptions than all.
    """
    columns = range(1, n_columns + 1)
    alike = _count_alike(cells, [(0, a) for a in (0, *columns)])
    least_rows = min_percent * alike[0, 0].n_rows

    def enough_rows(n: int) -> bool:
        return n > 0 and 100 * n >= least_rows

    def enough_alike(n: int) -> bool:
        return 10_000 * n >= (100 - 2 * broken_percent) * least_rows

    def few_broken(n_broken: int, n_rows: int) -> bool:
        return 100 * n_broken <= broken_percent * n_rows

    def holding(counts: dict[Rule, Counts]) -> dict[Rule, Counts]:
        return {r: c for r, c in counts.items() if enough_rows(c.n_rows) and few_broken(c.n_broken, c.n_rows)}

    def search(rules: list[Rule], untried: int = 0) -> dict[Rule, Counts]:
        """The rules that hold.  Up to ``untried`` rules are counted over all rows without a trial."""
        bounds = {r: _bounds(r, alike) for r in rules}
        rules = list(holding(bounds))
        for part in PARTS:
            if len(rules) > untried:
                tried = _count(cells, rules, part)
                rules = [r for r in rules if few_broken(tried[r].n_broken, bounds[r].n_rows)]
        return holding(_count(cells, rules))

    # Without determinants, all rows but those with the most frequent value are exceptions.
    found = holding({Rule(0, 0, a): Counts(alike[0, a].n_rows, alike[0, a].n_rows - alike[0, a].n_usual)
                     for a in columns if alike[0, a].n_rows > 1})
    open_columns = [a for a in columns if Rule(0, 0, a) not in found and enough_alike(alike[0, a].n_alike)]
    determinants = [x for x in columns if enough_rows(alike[0, x].n_alike)]
    alike |= _count_alike(cells, [(x, y) for x, y in combinations(columns, 2)
                                  if x in determinants and y in {*determinants, *open_columns} or y in determinants and x in open_columns])

    def possible(x: int, a: int) -> bool:
        return x != a and enough_alike(alike[min(x, a), max(x, a)].n_alike)

    # With one determinant, few rules within the bounds fail, so a trial saves little.
    found |= search([Rule(0, x, a) for a in open_columns for x in determinants if possible(x, a)], untried=RULES_AT_ONCE)
    return found | search([
        Rule(x, y, a) for a in open_columns
        for x, y in combinations([d for d in determinants if possible(d, a) and Rule(0, d, a) not in found], 2) if enough_rows(alike[x, y].n_alike)])


def _names(rule: Rule, columns: Sequence[str]) -> tuple[str, str]:
    return ", ".join(sorted(columns[i - 1] for i in rule[:2] if i)), columns[rule.dependent - 1]


def exceptions(cells: DataFrame, row_id: str, rules: Iterable[Rule], columns: Sequence[str]) -> DataFrame:
    """``determinants``, ``dependent`` and ``row_id`` of each row whose dependent value isn't the most
    frequent one among rows with equal determinants (of equally frequent values, one stays)."""
    rules = list(rules)
    names = cells.sparkSession.createDataFrame(
        [(i, *_names(rule, columns)) for i, rule in enumerate(rules)], "rule int, determinants string, dependent string")
    alike = _rule_rows(cells, rules).groupBy("rule", "group", "value").agg(F.count("*").alias("n"))
    by_frequency = Window.partitionBy("rule", "group").orderBy(F.desc("n"), "value")
    # Few values break a rule that holds.  Once written, their size is known when the join is planned.
    unusual = save(alike.withColumn("place", F.row_number().over(by_frequency)).where("place > 1").select("rule", "group", "value"), "unusual-values")
    return (_rule_rows(cells, rules, row_id).join(unusual, ["rule", "group", "value"])
            .join(names, "rule").select("determinants", "dependent", row_id))


def find_column_rules(rows: DataFrame, row_id: str, columns: Sequence[str], min_percent: int = 20,
                      broken_percent: int = 2, out_dir: str | None = None) -> DataFrame:
    """``determinants``, ``dependent``, ``n_rows`` and ``n_broken`` of each rule that holds among ``columns``.

    With ``out_dir``, the rows that break a rule are written there, as its names and their ``row_id``.
    """
    spark = rows.sparkSession
    # The rows are few bytes wide but visited once per rule, so they are spread over all tasks.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = save(hashed_cells(rows, row_id, columns).repartition(width, row_id), "column-hashes")
    found = search_rules(cells, len(columns), min_percent, broken_percent)
    if out_dir:
        exceptions(cells, row_id, found, columns).write.mode("overwrite").parquet(out_dir)
    return spark.createDataFrame([(*_names(rule, columns), c.n_rows, c.n_broken) for rule, c in found.items()], RULE_SCHEMA)
