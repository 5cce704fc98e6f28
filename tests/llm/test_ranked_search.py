"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from grantlake.llm import ranked_search
from tests.llm.rows import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(rows: list[tuple], items: list[tuple], k: int) -> set:
    counted = [(doc_id, terms(text)) for doc_id, text in rows]
    sizes = [c.total() for _, c in counted]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    held = Counter(term for _, c in counted for term in c)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id] |= set(terms(text))
    found = set()
    for item_id, query in queries.items():
        scores = []
        for (doc_id, c), size in zip(counted, sizes):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * size * n // total)))
                        for t in query if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


def run(spark, rows, items, k=10):
    frame = documents(spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]).repartition(3)
    found = ranked_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    # Small ranges and steps, so that the documents of a task fill many of them.
    monkeypatch.setattr(ranked_search, "RANGE_DOCUMENTS", 50)
    monkeypatch.setattr(ranked_search, "STEP", 4)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(500)]
    texts += texts[:30] + odd_texts()
    rows = [(7 * i % 541 if i != 5 else None, text) for i, text in enumerate(texts)]
    items = [(i % 12, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(15)]
    items += [(50, None), (51, "nowhere"), (52, "WORD one É 数据"), (None, "line")]
    assert run(spark, rows, items) == expected(rows, items, 10)


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    rows, items = [(1, "a b"), (2, "b c"), (3, "b c")], [(1, "a"), (2, "b"), (3, "c c")]
    monkeypatch.setattr(ranked_search, "MAX_QUERY_BYTES", 1)
    assert run(spark, rows, items, 2) == expected(rows, items, 2)
    assert run(spark, rows, []) == set()
    assert run(spark, [], items) == set()
    assert run(spark, [(1, None), (2, "...")], items) == set()
