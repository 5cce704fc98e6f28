"""Near-duplicate lines and documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from grantlake.llm import line_dedup, ngram_join
from grantlake.operators.components import connected_components
from tests.llm.rows import by_id, changed, documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text, n=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_are_named_by_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 100), (7, 7), (500, 400), (500, 400)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100, 400: 400, 500: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_join_exactly_the_similar_ones(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    texts = odd_texts() + [prose(i, 200) for i in range(20, 40)]
    for i in range(30):
        texts.append(changed(prose(20, 200), 5 + 5 * i))
    for i in range(10):
        texts.append(changed(changed(prose(21, 200), 30), 10 * i + 40).upper().replace("É", "é").replace("Ü", "ü"))
    texts += [prose(22, 200)[:400]] + [prose(23, 200)] * 5
    sets = [shingles(text) for text in texts]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    distinct = {frozenset(s) for s in sets if s}
    found = by_id(ngram_join.join_similar(documents(spark, texts)))
    roots = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if own and sets[j] and alike(own, sets[j]):
                a, b = roots[i], roots[j]
                roots = [min(a, b) if r in (a, b) else r for r in roots]
    for i, own in enumerate(sets):
        assert found[i].cluster_id == roots[i]
        assert found[i].n_links == (sum(alike(own, s) for s in distinct) - 1 if own else 0)
        assert found[i].n_copies == (sum(own == s for s in sets) if own else 1)
    kept = by_id(ngram_join.keep_one_per_cluster(documents(spark, texts)))
    assert sorted(kept) == sorted(set(roots)) and kept[5].text == texts[5]


def test_alike_pages_meet_among_many_of_one_template(spark):
    texts, pairs = [], []
    for site in range(3):
        template = prose(1000 + site, 204)
        texts += [template + " " + prose(10_000 + 1000 * site + i, 80) for i in range(1000)]
        pairs.append((len(texts), len(texts) + 1))
        texts += [template + " " + prose(50_000 + 2 * site + i, 3) for i in range(2)]
    found = by_id(ngram_join.join_similar(documents(spark, texts), similarity=0.95))
    assert [found[b].cluster_id for _, b in pairs] == [a for a, _ in pairs]


def test_prefixes_shorten_until_the_recall_is_met():
    depth = ngram_join.prefix_depth(0.8, 0.999)
    meets = lambda d: 1 - (1 - 0.8 ** d) ** ngram_join.TREES
    assert meets(depth) >= 0.999 > meets(depth + 1)


def test_repeated_rows_and_empty_tables(spark):
    twice = documents(spark, [prose(1, 50), prose(1, 50), None, None, ""], ids=[1, 1, 2, 2, None])
    assert ngram_join.join_similar(twice).count() >= 5
    assert ngram_join.keep_one_per_cluster(twice).count() == 3
    clashing = twice.withColumnsRenamed({"lang": "_key", "source": "doc_key", "n_chars": "row"})
    kept = ngram_join.keep_one_per_cluster(clashing)
    assert kept.columns == clashing.columns and {row.doc_key for row in kept.collect()} == {"s"} and kept.count() == 3
    empty = documents(spark, [])
    assert ngram_join.join_similar(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_lines_stay_where_they_come_first(spark):
    common, near = prose(50, 20, 20), changed(prose(50, 20, 20), 3, "zu")
    texts = [prose(1, 60) + "\n" + common, common + "\n" + prose(2, 60), near + "\n\nshort line\n" + prose(3, 60), "short line\n" + prose(4, 40) + "\n  " + common + " ",
             None, "", prose(1, 60), "\n"]
    frame = documents(spark, texts).withColumn("Removed_Lines", F.lit(1))
    found = by_id(line_dedup.remove_repeated_lines(frame))
    assert found[0].text == texts[0] and found[0].removed_lines == []
    assert found[1].text == prose(2, 60) and found[1].removed_lines == [0]
    assert found[2].text == "\nshort line\n" + prose(3, 60)
    assert found[3].text == "short line\n" + prose(4, 40)
    assert found[4].text is None and found[5].text == "" and found[7].text == "\n"
    assert found[6].text == "" and len(found[6].removed_lines) == 5


def test_copies_like_one_line_but_not_each_other_all_go(spark):
    original = prose(70, 60, 60)
    copies = [original]
    for i in range(200):
        rng = random.Random(i)
        copy = original
        for at in rng.sample(range(60), 3):
            copy = changed(copy, at, "".join(rng.choices("abcdefgh", k=len(original.split(" ")[at]))))
        copies.append(copy)
    sets = [{text.encode()[i:i + 8] for i in range(len(text.encode()) - 7)} for text in copies]
    alike = [text for text, own in zip(copies, sets) if len(own & sets[0]) >= 0.8 * len(own | sets[0])]
    found = by_id(line_dedup.remove_repeated_lines(documents(spark, alike)))
    assert len(alike) > 100 and [i for i in found if found[i].text] == [0]


def test_lines_without_spaces_and_short_lines_in_many_documents_go(spark):
    long = "これは空白のない長い行であり、二つの文書に出てきます。"
    texts = [f"{prose(i, 12)}\nRead more\n}}" for i in range(200, 212)] + [long + "\nhome", long + "\nhome\nnews"]
    found = by_id(line_dedup.remove_repeated_lines(documents(spark, texts)))
    assert found[0].text == texts[0] and found[12].text == texts[12]
    assert all(found[i].text == f"{prose(200 + i, 12)}\n}}" for i in range(1, 12))
    assert found[13].removed_lines == [0]


def test_repeated_lines_in_odd_texts(spark):
    texts = odd_texts()
    found = by_id(line_dedup.remove_repeated_lines(documents(spark, texts)))
    assert found[7].text == texts[7] and found[8].text == texts[8] and found[9].text == ""
    assert found[10].text == "Same line here for all of us\n"
