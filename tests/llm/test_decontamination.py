"""Benchmark passages against a search of every window."""

from __future__ import annotations

import random
import re

from grantlake.llm import decontamination as d
from tests.llm.rows import by_id, documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(x for x in found if x is not None)


def cases():
    items = [(f"i{i}", prose(100 + i, 30)) for i in range(20)]
    items += [("short", "Mota resu"), ("one", "uncommonword"), ("twin", items[0][1]), (None, prose(7, 25)), ("none", None), ("blank", " .. "),
              ("loop", "ta re " * 12), ("part", " ".join(items[3][1].split()[4:19]))]
    rng = random.Random(4)
    texts = odd_texts() + [prose(i, 60) for i in range(30)] + ["ta re " * 30, "x uncommonword y", "a mota RESU b"]
    for i in range(60):
        item = (items[rng.randrange(20)][1]).split()
        a = rng.randrange(20)
        texts.append(prose(500 + i, 20) + " " + " ".join(item[a:a + rng.randint(5, 30)]).upper().replace("É", "é").replace("Ü", "ü") + " " + prose(900 + i, 15))
    return items, texts


def test_every_window_is_found(spark, monkeypatch):
    items, texts = cases()
    benchmark = spark.createDataFrame(items + items[:3], "item_id string, text string")
    expected = [by_hand(text, items) for text in texts]
    for limit in (d.MAX_ITEM_BYTES, 1500):
        monkeypatch.setattr(d, "MAX_ITEM_BYTES", limit)
        found = by_id(d.find_benchmark_spans(documents(spark, texts), benchmark))
        assert [(found[i].n_words, found[i].n_hit, found[i].hit_items) for i in range(len(texts))] == expected


def test_passages_are_cut_and_clean_texts_stay(spark):
    item = prose(1, 15).replace("\n", " ")
    before, after = "É start of a clean text ", " and its end."
    texts = [before + item + after, item, None, "", before + after]
    frame = documents(spark, texts)
    found = by_id(d.remove_benchmark_spans(frame, spark.createDataFrame([("q", item)], "item_id string, text string"), max_coverage=0.7))
    assert 1 not in found and found[2].text is None and found[3].text == "" and found[4].text == before + after
    assert found[0].text == before + after
    assert d.remove_benchmark_spans(frame, spark.createDataFrame([], "item_id string, text string")).count() == 5
    assert d.find_benchmark_spans(documents(spark, []), spark.createDataFrame([("q", item)], "item_id string, text string")).count() == 0
