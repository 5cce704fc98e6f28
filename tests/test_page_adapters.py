"""Landed-page adapters checked against plain regular-expression readings
of the same pages."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import os
import re
import time

from grantlake.adapters.pages_funders import awards_dfg, awards_moore
from grantlake.plans import jobs
from grantlake.plans.pages import parse_latest
from grantlake.sinks.intermediate import save
from tests.test_pages import _latest_pages
from grantlake.sources.tables import read_table


def _pages_of(base_dir: str, source: str, url_pattern: str) -> list[dict]:
    return [r for r in _latest_pages(base_dir)
            if r["source"] == source and r["html"] and re.search(url_pattern, r["url"])]


def _text(fragment: str | None) -> str | None:
    if fragment is None:
        return None
    t = htmllib.unescape(re.sub(r"<[^>]*>", " ", fragment))
    t = " ".join(t.split())
    return t or None


def _money(text: str | None) -> float | None:
    if not text:
        return None
    cleaned = re.sub(r"[$,\s]", "", text)
    return float(cleaned) if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)", cleaned) else None


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def test_helmsley_labels(spark, sf_small):
    got = {r["grant_id"]: r for r in jobs.awards_helmsley(spark, sf_small).collect()}
    pages = _pages_of(sf_small, "helm", r"/grants/\d+")
    assert len(got) == len(pages) > 0
    for p in pages:
        a = got["helmsley:grants::" + re.search(r"/grants/(\d+)", p["url"]).group(1)]
        labels = {_text(k): _text(v) for k, v in re.findall(r"<h6>(.*?)</h6>\s*<p>(.*?)(?=</p>|<h6>|<footer)",
                                                              p["html"], re.S)}
        assert a["award_amount"] == _money(labels.get("Amount"))
        assert a["program_of_funder"] == labels.get("Program")
        assert a["grant_description"] == labels.get("Project Title")
        try:
            start = dt.datetime.strptime(labels.get("Date of Award") or "", "%B %d, %Y").date()
        except ValueError:
            start = None
        assert a["grant_start_date"] == start
        months = re.search(r"\d+", labels.get("Term of Grant") or "")
        if start and months:
            assert a["grant_end_date"] == _add_months(start, int(months.group()))


def test_moore_positional_facts(spark, sf_small):
    got = {r["grant_id"]: r for r in awards_moore(read_table(spark, sf_small, "grant_pages")).collect()}
    expected = {}
    for p in _pages_of(sf_small, "moore", r"grant-detail"):
        ul = re.search(r'<ul class="grant-facts">(.*?)</ul>', p["html"], re.S)
        facts = [_text(x) for x in re.findall(r"<li>(.*?)(?=<li>|</li>|$)", ul.group(1), re.S)] if ul else []
        if len(facts) >= 4 and facts[3]:
            expected["moore.org_" + facts[3]] = facts
    assert set(got) == set(expected)
    for gid, facts in expected.items():
        assert got[gid]["award_amount"] == _money(facts[1])
        assert got[gid]["grant_duration"] == facts[2]
        try:
            year = dt.datetime.strptime(facts[0] or "", "%b %Y").year
        except ValueError:
            year = None
        assert got[gid]["grant_year"] == year


def test_macarthur_cards(spark, sf_small):
    got = jobs.awards_macarthur(spark, sf_small).collect()
    pages = _pages_of(sf_small, "macfound", r"/grantee/[^/?#]+")
    cards = sum(len(re.findall(r'class="card-item"', p["html"])) for p in pages)
    assert len(got) == cards
    assert len({r["grant_id"] for r in got}) == len(got)
    amounts = sorted(x for p in pages for x in (_money(_text(v)) for v in
                     re.findall(r'<span class="amount">(.*?)</span>', p["html"])) if x is not None)
    assert sorted(r["award_amount"] for r in got if r["award_amount"] is not None) == amounts


def test_sshrc_tables(spark, sf_small):
    got = {r["grant_id"]: r for r in jobs.awards_sshrc(spark, sf_small).collect()}
    pages = _pages_of(sf_small, "srcc", r"Detail\.aspx")
    assert len(got) == len(pages) > 0
    for p in pages:
        cle = re.search(r"[?&]Cle=([^&]+)", p["url"]).group(1)
        a = got["sshrc_ca:grants::" + cle]
        rows = {}
        for k, v in re.findall(r"<tr><td>(.*?)</td><td>(.*?)</td></tr>", p["html"], re.S):
            if _text(k) and _text(v):
                rows[_text(k)] = _text(v)
        assert a["award_amount"] == _money(rows.get("Amount Received"))
        assert a["award_currency"] == ("CAD" if a["award_amount"] is not None else None)
        assert a["grant_title"] == rows.get("Project Title")
        year = rows.get("Competition Year")
        assert a["grant_year"] == (int(year) if year and year.isdigit() else None)


def test_applicants_carry_person_ids_and_institutions(spark):
    # Made-up project page with a linked and an unlinked applicant, one without any, and a person page.
    def project(number: int, people: str) -> str:
        return (f'<h1 class="facelift">T{number}</h1><p class="projektnummer">Nr {number}</p>'
                f'<div id="projekttext">D</div><div>{people}</div>')
    def applicant(inner: str) -> str:
        return f'<div><span class="name">Applicant</span><span class="value">{inner}</span></div>'
    rows = [("http://x.de/projekt/1", project(1, applicant('<a href="/person/77?a=b">Ann</a>') + applicant("Bo"))),
            ("http://x.de/projekt/2", project(2, "")),
            ("http://x.de/person/77?a=b", '<div><span class="name">Adresse</span><p>Inst<br>Street</p></div>')]
    pages = spark.createDataFrame([(i, "dfg", url, html, dt.datetime(2025, 1, 1)) for i, (url, html) in enumerate(rows)],
                                  "page_id long, source string, url string, html string, fetched_at timestamp")
    for landed in (pages, parse_latest(pages)):
        got = {r["grant_id"]: r for r in awards_dfg(landed).collect()}
        assert set(got) == {"dfg:grants::1", "dfg:grants::2"}
        one, two = got["dfg:grants::1"], got["dfg:grants::2"]
        assert [(p["full_name"], p["affiliations"], p["identifiers"] and p["identifiers"][0]["id_value"])
                for p in one["named_participants"]] == [("Ann", ["Inst"], "77"), ("Bo", None, None)]
        assert (one["recipient_org_name"], one["recipient_org_location"], one["pi_name"]) == ("Inst", "Street", "Ann")
        assert (two["recipient_org_name"], two["named_participants"], two["grant_title"]) == \
            ("Institution Not Listed", None, "T2")


def test_a_saved_source_is_read_without_the_others(spark):
    rows = spark.createDataFrame([("007", 1), ("b", 2), (None, 3)], "source string, n int")
    saved = save(rows, "by-source", by="source")
    assert sorted(saved.select("source", "n").collect(), key=lambda r: r.n) == rows.collect()
    for file in saved.inputFiles():
        if "source=b" in file:
            os.truncate(file.removeprefix("file:").replace("//", "/"), 3)
    assert [row.n for row in saved.where("source = '007'").collect()] == [1]
