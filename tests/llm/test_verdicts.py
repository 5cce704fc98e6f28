"""Quality rules, toxicity scores and url verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantlake.llm import quality, toxicity, url_filter
from tests.llm.rows import by_id, documents, odd_texts, prose


def test_text_counts_equal_a_plain_count(spark):
    texts = odd_texts() + ["a b c a b c d", "x x x x", "# $5 <b>|\n# $5 <b>|\n \n "]
    found = by_id(quality.judge_quality(documents(spark, texts, lang=None)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_unusual_texts_are_told_from_prose(spark):
    texts = [prose(i, 300) for i in range(30)] + [re.sub(r"\s", "$$## ", prose(50, 300)), "0123 4567 " * 100, "##", None]
    found = by_id(quality.judge_quality(documents(spark, texts)))
    assert all(found[i].typical for i in range(30))
    assert not found[30].typical and not found[31].typical
    assert found[32].typical and found[33].typical
    assert quality.judge_quality(documents(spark, [])).count() == 0


def test_texts_without_common_words_are_unusual(spark):
    def text(seed, common):
        rng = random.Random(seed)
        others = re.sub(r"(?i)\b(and|on)\b", "ker", prose(seed, 50)).split()
        return " ".join(rng.choice(["the", "of", "and", "to", "in"] if rng.random() < common else others) for _ in range(rng.randint(120, 400)))

    texts = [text(i, 0.4) for i in range(40)] + [text(i, 0) for i in range(40, 44)]
    found = by_id(quality.judge_quality(documents(spark, texts)))
    assert [i for i in found if not found[i].typical] == [40, 41, 42, 43]


def test_toxic_terms_are_learned_and_found_in_disguise(spark):
    # "blarg" and "snork" are invented terms of abuse.
    rows = [(prose(i, 60) + (" you blarg, total snork!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)] + [(None, 1), ("x", None), ("", 0)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), exceptions=("snork bird",))
    assert {"blarg", "snork"} <= set(lexicon.weights) and len(lexicon.weights) <= 4
    texts = ["such a BLARG and snork", "a bl4rg, a sn0rk", "а blаrg snоrk in other letters", "the snork bird sings", "clean words", None, "", prose(9, 30_000)]
    found = by_id(toxicity.score_toxicity(documents(spark, texts).withColumn("toxicity", F.lit("old")), lexicon))
    assert [found[i].toxicity >= 0.5 for i in range(8)] == [True, True, True, False, False, False, False, False]
    none = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_toxicity(documents(spark, texts), none).where("toxicity >= 0.5").count() == 0
    assert toxicity.score_toxicity(documents(spark, []), lexicon).count() == 0


RULES = [("net/", "block"), ("good.net/en/", "allow"), ("com/ads/", "block")]


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Good.net/en/x?q=/en/", "a.good.net", "/en/x", "good.net/en/"), ("http://good.net/de/", "good.net", "/de/", "net/"),
    ("http://notgood.net#x", "notgood.net", "", None), ("https://x.com/ads/1", "x.com", "/ads/1", "com/ads/"),
    ("//x.com/ads/", "", "", None), (None, "", "", None), ("", "", "", None), ("a://b?c://d.net/", "b", "", None),
    ("x://É.NET/ a\nb", "É.net", "/ a\nb", "net/")])
def test_longest_rule(spark, url, host, path, rule):
    row = url_filter.filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).collect()
    assert [(r.host, r.path, r.rule) for r in row] == [(host, path, rule)]


def test_templates_follow_the_rules_of_their_kind(spark):
    urls = [f"http://shop.com/ads/{i}" for i in range(100)] + [f"http://shop.com/news/{i}.html" for i in range(100)]
    urls += [f"http://shop.com/{i}/page" for i in range(50)] + ["http://shop.com/ads", "http://shop.com/" + "a/" * 3000]
    rows = url_filter.filter_urls(spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string"), RULES).collect()
    assert len(rows) == len(urls) + 1
    found = {r.page_id: r for r in rows}
    assert found[0].template == "/ads/*0" and found[0].verdict == "block" and found[0].purity > 0.9
    assert found[120].verdict == "allow" and found[220].template == "/*0/*" and found[250].verdict == "allow"
    # Twice as many urls under the same template, half of them outside the rule's path.
    near = [(i, f"http://x.com/ads/{i}") for i in range(99)] + [(99, "http://x.com//ads/5")]
    found = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(near, "page_id long, url string"), RULES).collect()}
    assert found[99].rule is None and found[99].template == found[0].template and found[99].verdict == "block"
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_a_few_blocked_urls_leave_other_branches_alone(spark):
    urls = [f"http://small.com/{part}/{i}" for part in ("ads", "news", "shop") for i in range(3)] + ["http://small.com//ads/7"]
    rows = url_filter.filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), RULES).collect()
    assert sorted(r.page_id for r in rows if r.verdict == "block") == [0, 1, 2]
    assert {r.template for r in rows if "/ads/" in r.path} == {"/ads/*0"} and {r.template for r in rows if "/ads/" not in r.path} == {"/*/*0"}


def test_url_filter_runs_without_python(spark):
    plan = url_filter.filter_urls(spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), RULES)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas|CartesianProduct", plan)
