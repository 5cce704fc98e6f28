"""Organisation names and similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from grantlake.functions.text import normalise_key
from grantlake.operators.similar_text import similar_pairs
from grantlake.plans.organisations import match_organisations


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(2)
    # Made-up texts of few letters, so that runs repeat; each has copies with some characters changed.
    texts = set()
    for _ in range(60):
        text = "".join(rng.choices("aab ", k=rng.randint(4, 50)))
        for changes in (0, 1, 2, 3):
            letters = list(text)
            for _ in range(changes):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
            texts.add("".join(letters))
    texts = sorted(texts)
    frame = spark.createDataFrame([*enumerate(texts), (9999, None)], "id long, text string")
    found = {tuple(row) for row in similar_pairs(frame).collect()}
    expected = {(i, j) for j, b in enumerate(texts) for i, a in enumerate(texts[:j]) if edits(a, b) <= min(len(a), len(b)) // 15}
    assert found == expected and len(found) > 50
    with pytest.raises(ValueError):
        similar_pairs(frame, chars_per_edit=5)


def test_names_of_one_organisation_meet(spark):
    # Made-up names; the misspelt ones form a chain.
    names = ["Univ. of Northern Lakes", "UNIVERSITY  of northern lakes", "University of Northern Lakes", "University of Northern Lakes",
             "University of Northern Laks", "Univrsity of Northern Laks", "North & South Inst", "North and South Institute",
             "A & B", "A and C", "--", "!!", "", None, "Café Lab", "Café Lab"]
    tables = [spark.createDataFrame([(name,) for name in part], "x string") for part in (names[:7], names[7:])]
    found = {row.name_key: (row.org_key, row.n_rows) for row in match_organisations(tables).collect()}
    lakes = "university of northern lakes"
    assert found == {
        "univ. of northern lakes": (lakes, 1), lakes: (lakes, 3), "university of northern laks": (lakes, 1),
        "univrsity of northern laks": (lakes, 1), "north & south inst": ("north & south inst", 1),
        "north and south institute": ("north & south inst", 1), "a & b": ("a & b", 1), "a and c": ("a and c", 1),
        "--": ("--", 1), "!!": ("!!", 1), "café lab": ("café lab", 2)}
    assert sum(n for _, n in found.values()) == Counter(bool(normalise_key(name)) for name in names)[True]
    assert match_organisations([tables[0].limit(0)]).count() == 0
