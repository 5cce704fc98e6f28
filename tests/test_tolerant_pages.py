"""Pages, urls and ranks as they come in practice, against hand-written expectations."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from grantlake.operators import html_nodes as hn
from grantlake.plans import pages


def _pages(spark, *htmls):
    return spark.createDataFrame([(i, "s", f"http://a.b/{i}", html) for i, html in enumerate(htmls)],
                                 "page_id long, source string, url string, html string").withColumn("fetched_at", F.current_timestamp())


def test_text_as_browsers_read_it(spark):
    found = {row.page_id: row.text for row in pages.page_text(_pages(
        spark, "<body>p<0.05 &amp; q</body>", "<title>T</title><p>no body tag</p>", "<body>a</body>after", "just text",
        "<head><script>var x</script></head><h1>x</h1><style>y</style>", "<body>a<!-- c -->b</body>")).collect()}
    assert found == {0: "p<0.05 & q", 1: "no body tag", 2: "a after", 3: "just text", 4: "x", 5: "a b"}


def test_large_elements_keep_their_text(spark):
    html = "<div id='d'>" + "".join(f"<p>part {i}</p>" for i in range(5000)) + "</div>"
    parsed = hn.parse_pages(_pages(spark, html))
    text = parsed.select(hn.first_text("nodes", lambda x: x.getField("attrs").getItem("id") == "d")).first()[0]
    assert text == " ".join(f"part {i}" for i in range(5000))


def test_unclosed_tags_parse_in_linear_time():
    start = time.perf_counter()
    assert len(hn.parse_html("<span>x" * 100_000)) == 200_000
    assert time.perf_counter() - start < 30


def test_links_and_sitemaps_with_untidy_parts(spark):
    sitemap = "﻿<?xml version='1.0'?>\n<?xml-stylesheet href='x'?><!-- c --><urlset><url><loc> http://h.org/g/1 2 </loc></url></urlset>"
    frame = _pages(spark, "<a href='/a b.pdf'>x</a>", sitemap)
    assert [row.to_url for row in pages.page_links(frame).collect()] == ["http://a.b/a b.pdf"]
    assert [row["loc"] for row in pages.sitemap_grant_urls(frame, ["h.org"], "/g/").collect()] == ["http://h.org/g/1 2"]


def test_latest_pages_shuffles_no_markup(spark, tmp_path):
    _pages(spark, "<p>x</p>").write.parquet(str(tmp_path / "p"))
    plan = pages.latest_pages(spark.read.parquet(str(tmp_path / "p")))._jdf.queryExecution().optimizedPlan().toString()
    assert "html" not in "".join(line for line in plan.splitlines() if "Repartition" in line or "Join" in line)
