"""Names found in texts and clicks between pages, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from grantlake.operators.name_search import find_names, find_words
from grantlake.plans import pages
from grantlake.plans.organisations import institutions_in_text

PAGES = "page_id long, source string, url string, html string, fetched_at timestamp"


def mentions(text: str | None, names: set[tuple]) -> Counter:
    words, at, found = find_words(text), 0, Counter()
    while at < len(words):
        length = max((n for n in range(2, len(words) - at + 1) if tuple(words[at:at + n]) in names), default=0)
        if length:
            found[" ".join(words[at:at + length])] += 1
        at += length or 1
    return found


def test_names_equal_a_plain_search(spark):
    rng = random.Random(4)
    # Made-up words, few of them, so that names start, end and lie inside each other.
    names = [" ".join(rng.choices(["Ab", "b-C", "cé", "D4"], k=rng.randint(1, 5))) for _ in range(60)] + [None, "", "  "]
    texts = [" ".join(rng.choices(["ab", "B", "c", "cé", "d4,", "x\n", "CÉ"], k=rng.randint(0, 80))) for _ in range(200)]
    rows = [*enumerate([*texts, None, ""]), (0, texts[1])]
    found = find_names(spark.createDataFrame(rows, "name_of_row long, text string"), spark.createDataFrame([(n,) for n in names * 2], "n string"))
    known = {words for words in (tuple(find_words(name)) for name in names) if len(words) > 1}
    expected = Counter()
    for row, text in rows:
        expected.update({(row, name): n for name, n in mentions(text, known).items()})
    got = found.collect()
    assert {(r.name_of_row, r.name): r.n_mentions for r in got} == dict(expected) and len(got) == len(expected)


def test_institutions_named_in_awards_and_pages(spark):
    # Made-up awards and pages.
    awards = spark.createDataFrame([(1, "With the North  Lake Institute", "at NORTH\nLake institute and north lake", "North Lake"),
                                    (2, None, "Lake", "North Lake Institute"), (3, "Lake", "Museum", "Lake")],
                                   "record_id long, grant_title string, grant_description string, recipient_org_name string")
    page = spark.createDataFrame([(7, "s", "u", "<p>North <b>Lake</b></p><script>north lake</script>", dt.datetime(2025, 1, 1))], PAGES)
    found = institutions_in_text(awards, {"pages": page})
    assert sorted(map(tuple, found.select("table_name", "row_id", "organisation", "n_mentions").collect())) == [
        ("awards", 1, "north lake", 1), ("awards", 1, "north lake institute", 2), ("pages", 7, "north lake", 1)]
    assert institutions_in_text(awards.limit(0), {"pages": page}).count() == 0
