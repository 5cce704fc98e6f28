"""Spelling groups against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from grantlake.llm import spelling
from tests.llm.rows import documents, odd_texts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: Counter, least_length: int, least_count: int, dominance: int) -> set:
    words = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= dominance * words[word]:
            form[word] = best
    rows = set()
    for word in words:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, words[word], len(near[word]), words.get(form.get(word))))
    return rows


def as_rows(frame) -> set:
    return {tuple(row) for row in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    # Made-up words over few letters, so that many are near and many have the same letters.
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(400)]
    drawn = [word for word in words for _ in range(int(rng.paretovariate(0.6)) % 300)] + [None, None]
    frame = spark.createDataFrame([(word, "x", 1) for word in drawn], "word string, n string, letters int")
    found = as_rows(spelling.group_spellings(frame, least_length=2, least_count=1, dominance=2))
    assert found == expected(Counter(drawn), 2, 1, 2)
    assert any(form and root != form for _, form, root, *_ in found)


def test_long_chains_lead_to_the_last_form(spark):
    chain = {"aaaaaa": 1, "aaaaab": 2, "aaaabb": 4, "aaabbb": 8, "aabbbb": 16, "abbbbb": 32}
    frame = spark.createDataFrame([(word,) for word, n in chain.items() for _ in range(n)], "word string")
    roots = {row.word: row.root for row in spelling.group_spellings(frame, least_count=1, dominance=2).collect()}
    assert roots == dict.fromkeys(chain, "abbbbb")


def test_words_of_odd_texts(spark):
    found = [row.word for row in spelling.text_words(documents(spark, odd_texts())).collect()]
    assert "a" * 5000 in found and "endoftext" in found and "É" in found and found.count("same") == 50
    empty = spelling.group_spellings(spelling.text_words(documents(spark, [None, ""])))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    with pytest.raises(ValueError):
        spelling.group_spellings(empty, dominance=1)
