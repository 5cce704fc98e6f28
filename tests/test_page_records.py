"""Repeated records of pages, and the markup that browsers tolerate."""

from __future__ import annotations

import datetime as dt
from grantlake.plans import pages

PAGES = "page_id long, source string, url string, html string, fetched_at timestamp"


def landed(spark, *rows: tuple):
    """Pages from (url, html); all are made up for the test."""
    day = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, "s", url, html, day) for i, (url, html) in enumerate(rows)], PAGES)


def test_records_of_made_up_pages(spark):
    menu = "<nav class=m><a><b>Home</b></a><a><b>About</b></a></nav>"

    def card(text: str) -> str:
        return f"<div class=card><h3>{text}</h3> and <i>more</i></div>"

    first = landed(
        spark, ("u/two", f"<html><body>{menu}<main>{card('One &amp; only')}<p>between</p>{card('Two long titles')}</main>"),
        ("u/lone", f"{menu}<main>{card('A card that is alone here')}</main>"), ("u/menu", menu), ("u/none", "<p>plain<p>text"),
        ("u/empty", ""), ("u/map", "<?xml version='1.0'?><urlset></urlset>"), ("u/old", f"<main>{card('a')}{card('b')}</main>"))
    second = landed(spark, ("u/x", None), *[(f"u/{i}", None) for i in range(5)], ("u/old", f"<main>{card('newer page')}</main>"))
    found = sorted(map(tuple, pages.find_page_records(first, second).collect()))
    assert found == [
        ("u/lone", 0, "A card that is alone here and more"), ("u/menu", 0, "Home"), ("u/menu", 1, "About"),
        ("u/old", 0, "newer page and more"), ("u/two", 0, "One & only and more"), ("u/two", 1, "Two long titles and more")]
    assert pages.find_page_records(first.limit(0), second.limit(0)).count() == 0


def test_a_paragraph_of_many_parts_is_kept_whole(spark):
    parts = [f"part {i}" for i in range(5000)]
    page = landed(spark, ("https://t.example/a", f"<body><div class=x><p>{'<br>'.join(parts)}</p></div>"))
    nodes = pages.hn.parse_pages(page)
    for read in (pages.hn.all_texts("nodes", lambda x: x["tag"] == "p"), pages.hn.elements("nodes", lambda x: x["tag"] == "p")["text"]):
        assert nodes.select(read.alias("t")).first().t == [" ".join(parts)]


def test_sitemap_locations_are_decoded(spark):
    locations = {"<![CDATA[ https://m.example/grants/a?x=1&y=2 ]]>": "https://m.example/grants/a?x=1&y=2",
                 "https://m.example/grants/b?x=1&#38;y&#x3d;2": "https://m.example/grants/b?x=1&y=2",
                 " https://m.example/grants/&amp;lt;&unknown;&#128578;": "https://m.example/grants/&lt;&unknown;🙂",
                 "https://m.example/grants/plain": "https://m.example/grants/plain"}
    entries = "".join(f"<url><loc>{written}</loc></url>" for written in locations)
    found = pages.sitemap_grant_urls(landed(spark, ("https://m.example/map", f"<urlset>{entries}</urlset>")), ["M.example"], "/grants/")
    assert sorted(row.loc for row in found.collect()) == sorted(locations.values())
