"""Page jobs checked against straightforward single-machine versions."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

from grantlake.plans import jobs
from tests.frames import assert_same_rows


def _latest_pages(base_dir: str) -> list[dict]:
    rows = pq.read_table(f"{base_dir}/grant_pages.parquet").to_pylist()
    best: dict[str, dict] = {}
    for r in rows:
        cur = best.get(r["url"])
        if cur is None or (r["fetched_at"], r["page_id"]) > (cur["fetched_at"], cur["page_id"]):
            best[r["url"]] = r
    return list(best.values())


def _is_xml(html: str) -> bool:
    head = html.lstrip()
    return head.startswith("<?xml") or head.startswith("<urlset") or head.startswith("<sitemapindex")


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = False
        self.raw = 0
        self.words: list[str] = []
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.body = True
        if tag in ("script", "style"):
            self.raw += 1
        if tag == "a":
            href = dict(attrs).get("href")
            if href is not None:
                self.hrefs.append(href)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.raw:
            self.raw -= 1

    def handle_data(self, data):
        if self.body and not self.raw and data.strip():
            self.words.append(data.strip())


def _parse(html: str) -> _Text:
    p = _Text()
    p.feed(html)
    p.close()
    return p


def test_page_text_matches_simple_parser(spark, sf_small):
    expected = [(r["page_id"], r["url"], " ".join(_parse(r["html"]).words))
                for r in _latest_pages(sf_small) if r["html"] and not _is_xml(r["html"])]
    assert_same_rows(jobs.page_text(spark, sf_small).collect(), expected)


def test_page_links_match_simple_resolver(spark, sf_small):
    counts: Counter = Counter()
    for r in _latest_pages(sf_small):
        if not r["html"]:
            continue
        for href in _parse(r["html"]).hrefs:
            if not href.strip():
                continue
            target = urljoin(r["url"], href.strip())
            if urlsplit(target).scheme.lower() in ("http", "https"):
                counts[(r["url"], target)] += 1
    expected = [(a, b, n) for (a, b), n in counts.items()]
    assert expected
    assert_same_rows(jobs.page_links(spark, sf_small).collect(), expected)


def test_text_of_sloppy_markup(spark):
    # Made-up markup: unclosed paragraph, void tags, entities and a closing tag inside a script.
    html = ("<html><head><title>T</title><script>var s='</p>';</script></head>"
            "<body><p>one<br>two &amp; three<p>four<img src=x> <div>five</div></body></html>")
    df = spark.createDataFrame([(1, "https://example.org/a", html, None)],
                               "page_id long, url string, html string, fetched_at timestamp")
    from grantlake.plans import pages
    out = pages.page_text(df).collect()
    assert out[0]["text"] == "one two & three four five"


def test_sitemap_urls_keep_allowed_hosts(spark, sf_small):
    from grantlake.adapters.pages_funders import SITEMAP_HOSTS, SITEMAP_PATTERN
    import re
    expected: dict[str, tuple] = {}
    for r in _latest_pages(sf_small):
        html = r["html"] or ""
        if not re.match(r"(?s)^\s*(<\?xml[^>]*>\s*)?<urlset", html):
            continue
        for entry in re.findall(r"(?s)<url>(.*?)</url>", html):
            m = re.search(r"(?s)<loc>(.*?)</loc>", entry)
            loc = m.group(1).strip() if m else ""
            if not loc:
                continue
            host = (urlsplit(loc).hostname or "").lower()
            if host in [h.lower() for h in SITEMAP_HOSTS] and re.search(SITEMAP_PATTERN, loc):
                cur = expected.get(loc)
                if cur is None or r["url"] < cur[0]:
                    expected[loc] = (r["url"],)
    got = {r["loc"]: (r["sitemap_url"],) for r in jobs.sitemap_grant_urls(spark, sf_small).collect()}
    assert got == expected
    assert got
