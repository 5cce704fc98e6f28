"""Jobs over landed web pages: latest fetches, text, links and sitemaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import strip_text
from grantlake.functions.urls import absolute_url, url_host, url_scheme
from grantlake.operators import html_nodes as hn
from grantlake.operators.dedupe import keep_first
from grantlake.operators.joins import join_dimension
from grantlake.operators.page_blocks import with_blocks
from grantlake.sinks.intermediate import save

# What may stand before the root of an XML page: a byte-order mark, instructions, comments.
_PROLOG = r"(?s)^\uFEFF?\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*)*"
# A page whose markup opens with an XML declaration or a sitemap root.
_XML_START = r"(?s)^\uFEFF?\s*<\?xml|" + _PROLOG + r"<(?:urlset|sitemapindex)\b"


def is_empty_page(html: Column) -> Column:
    return html.isNull() | (html == "")


def is_xml(html: Column) -> Column:
    return F.coalesce(html.rlike(_XML_START), F.lit(False))


def latest_fetches(pages: DataFrame, partitions: int | None = None, keys: Sequence[str] = ("url",)) -> DataFrame:
    """The latest fetch of each url (exact text), ties to the larger page_id.

    The winner per url is chosen on a narrow projection (url, fetched_at,
    page_id), where a partial limit before the shuffle keeps a url fetched
    very often from landing whole on one task.  The pages themselves are
    then shuffled once, by their unique page_id, into ``partitions``
    (default: the session's shuffle partitions) and semi-joined to the
    winners.  The fixed width keeps adaptive execution from merging the
    well-compressing markup into a few partitions, which would leave the
    CPU-heavy parsing that follows on a few cores.
    """
    if partitions is None:
        partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    winners = keep_first(pages.select(*keys, "fetched_at", "page_id"), keys,
                         [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()]).select("page_id")
    # The winners grow with the table, so the join is a co-partitioned
    # shuffle join, never a broadcast.
    return (pages.repartition(partitions, "page_id")
                 .join(winners.repartition(partitions, "page_id").hint("shuffle_hash"), "page_id", "left_semi"))


def latest_pages(pages: DataFrame) -> DataFrame:
    # The markup is reduced to one flag before anything is shuffled.
    return latest_fetches(pages.select("page_id", "source", "url", "fetched_at", is_empty_page(F.col("html")).alias("empty")))


def parse_latest(pages: DataFrame) -> DataFrame:
    """The latest fetch of each source's urls, without empty pages, parsed to nodes.

    Written once, it serves every page adapter: ``source_pages`` then only filters."""
    latest = latest_fetches(pages.select("page_id", "source", "url", "fetched_at", "html"), keys=["source", "url"])
    return hn.parse_pages(latest.filter(~is_empty_page(F.col("html"))))


def source_pages(pages: DataFrame, source: str, url_pattern: str = "") -> DataFrame:
    """Latest non-empty fetches of ``source`` whose url matches, from landed
    pages or from ``parse_latest``."""
    picked = pages.filter((F.col("source") == source) & F.col("url").rlike(url_pattern))
    if "nodes" in pages.columns:
        return picked
    return latest_fetches(picked).filter(~is_empty_page(F.col("html")))


def with_nodes(pages: DataFrame) -> DataFrame:
    """The pages as nodes, without their markup; parsed unless they are already."""
    return (pages if "nodes" in pages.columns else hn.parse_pages(pages)).drop("html")


def html_pages(pages: DataFrame) -> DataFrame:
    """Latest fetches that hold HTML (not empty, not XML), parsed to nodes."""
    latest = latest_fetches(pages).filter(~is_empty_page(F.col("html")) & ~is_xml(F.col("html")))
    return hn.parse_pages(latest)


def page_text(pages: DataFrame) -> DataFrame:
    """Visible body text of every latest HTML page."""
    return html_pages(pages.select("page_id", "url", "html", "fetched_at")).select(
        "page_id", "url", hn.visible_text("nodes").alias("text"))


def page_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url, n): anchors of latest non-empty pages, resolved to
    absolute http(s) urls, counted per page and target."""
    latest = latest_fetches(pages.select("page_id", "url", "html", "fetched_at")).filter(
        ~is_empty_page(F.col("html")))
    return (anchor_targets(latest).filter(url_scheme("to_url").isin("http", "https"))
            .groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n")))


def anchor_targets(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of every anchor that leads somewhere, made absolute."""
    anchors = hn.parse_pages(pages).select(
        F.col("url").alias("from_url"),
        F.explode(hn.tags("nodes", lambda x: hn.is_tag(x, "a"))).alias("a"))
    hrefs = anchors.select("from_url", F.col("a.attrs").getItem("href").alias("href")).filter(
        F.col("href").isNotNull() & (F.trim(F.col("href")) != ""))
    return hrefs.select("from_url", absolute_url("from_url", "href").alias("to_url"))


_XML_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}


def _xml_text(col: Column) -> Column:
    """The text of an XML element without child elements: a CDATA section as it stands, else entities decoded."""
    cdata = r"(?s)^<!\[CDATA\[(.*)\]\]>$"

    def decode(part: Column) -> Column:
        """Text that follows an ampersand."""
        name = F.regexp_extract(part, r"^(lt|gt|quot|apos|amp|#[0-9]{1,7}|#x[0-9A-Fa-f]{1,6});", 1)
        code = F.when(name.startswith("#x"), F.substring(name, 3, 6)).when(name != "", F.hex(F.substring(name, 2, 7).try_cast("long")))
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        for entity, meant in _XML_ENTITIES.items():
            char = F.when(name == entity, meant).otherwise(char)
        return F.when(name == "", F.concat(F.lit("&"), part)).otherwise(F.concat(char, F.substring(part, F.length(name) + 2, F.length(part))))

    parts = F.split(col, "&")
    rest = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), decode)
    decoded = F.concat(F.get(parts, 0), F.array_join(rest, ""))
    return strip_text(F.when(col.rlike(cdata), F.regexp_extract(col, cdata, 1)).when(col.contains("&"), decoded).otherwise(col))


def sitemap_pages(pages: DataFrame) -> DataFrame:
    """The pages that are XML url sets."""
    return pages.where(F.col("html").rlike(_PROLOG + r"<urlset\b"))


def sitemap_locations(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of every location in the sitemaps among the latest pages."""
    entries = sitemap_pages(pages).select(F.col("url").alias("from_url"), F.explode(
        F.regexp_extract_all("html", F.lit(r"(?s)<loc>(.*?)</loc>"), F.lit(1))).alias("loc"))
    return entries.select("from_url", _xml_text(strip_text("loc")).alias("to_url"))


def sitemap_entries(pages: DataFrame) -> DataFrame:
    """(sitemap_url, loc, lastmod) of every url entry in latest sitemap pages.

    Sitemaps are regular XML, so entries are cut out with JVM regular
    expressions where the pages are read; no markup is shuffled.
    """
    is_map = F.col("html").rlike(_PROLOG + r"<urlset\b")
    cut = F.when(is_map, F.regexp_extract_all("html", F.lit(r"(?s)<url>(.*?)</url>"), F.lit(1)))
    latest = keep_first(pages.select("url", "fetched_at", "page_id", cut.alias("entries")), ["url"],
                        [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()])
    entries = latest.select(F.col("url").alias("sitemap_url"), F.explode("entries").alias("entry"))
    loc = _xml_text(strip_text(F.regexp_extract("entry", r"(?s)<loc>(.*?)</loc>", 1)))
    lastmod_text = strip_text(F.regexp_extract("entry", r"(?s)<lastmod>(.*?)</lastmod>", 1))
    lastmod = F.to_date(F.try_to_timestamp(F.substring(lastmod_text, 1, 10), F.lit("yyyy-MM-dd")))
    return entries.select("sitemap_url", loc.alias("loc"), lastmod.alias("lastmod")).filter(F.col("loc") != "")


def sitemap_grant_urls(pages: DataFrame, hosts: Sequence[str], pattern: str) -> DataFrame:
    """Distinct sitemap locations on an allowed host that match ``pattern``:
    loc, the smallest sitemap url listing it, and its lastmod there."""
    allowed = [h.lower() for h in hosts]
    picked = sitemap_entries(pages).filter(url_host("loc").isin(*allowed) & F.col("loc").rlike(pattern))
    best = picked.groupBy("loc").agg(F.min(F.struct("sitemap_url", "lastmod")).alias("s"))
    return best.select("loc", "s.sitemap_url", "s.lastmod")


# Where each funder's sitemap keeps its grant pages.
GRANT_PAGE_RULES = (
    ("www.leadership-fund.example", "/grants/"),
    ("helm-trust.example", "/grants/"),
    ("hew-foundation.example", "/grants/"),
    ("www.macro-fund.example", "/grantee/"),
    ("gepris.research-de.example", "/projekt/"),
)


def recrawl_list(pages: DataFrame, rules: Sequence[tuple[str, str]] = GRANT_PAGE_RULES) -> DataFrame:
    """Grant pages to fetch next: listed in a current sitemap and never landed, or changed
    after the day (UTC) of their last fetch.

    ``rules`` are pairs of a host and a regular expression that the url must match.
    A page that only ever landed empty counts as never landed.
    """
    wanted = F.lit(False)
    for host, pattern in rules:
        wanted |= (url_host("loc") == host.lower()) & F.col("loc").rlike(pattern)
    listed = sitemap_entries(pages).where(wanted).groupBy("loc").agg(F.max("lastmod").alias("lastmod"))
    landed = (pages.where(~is_empty_page(F.col("html"))).groupBy(F.col("url").alias("loc"))
              .agg(F.max("fetched_at").alias("last_fetched")))
    fetched_on = F.to_date(F.to_utc_timestamp("last_fetched", F.current_timezone()))
    reason = F.when(F.col("last_fetched").isNull(), "new").when(F.col("lastmod") > fetched_on, "updated")
    return listed.join(landed, "loc", "left").select("loc", reason.alias("reason"), "lastmod", "last_fetched") \
        .where("reason is not null")


def first_download_links(pages: DataFrame, ext: str = ".csv") -> DataFrame:
    """(page_id, url, link): per latest HTML page, the first anchor in
    document order whose href, before any ``?``, ends in ``ext``, made
    absolute against the page url; null when the page has none (a page that
    should offer an export but does not is then easy to list)."""
    parsed = html_pages(pages.select("page_id", "url", "html", "fetched_at"))
    hrefs = F.transform(hn.tags("nodes", lambda x: hn.is_tag(x, "a")),
                        lambda a: a.getField("attrs").getItem("href"))
    first = F.get(F.filter(hrefs, lambda h: h.isNotNull()
                           & F.lower(F.substring_index(h, "?", 1)).endswith(ext.lower())), 0)
    return parsed.select("page_id", "url", first.alias("href")).select(
        "page_id", "url", absolute_url(F.col("url"), F.col("href")).alias("link"))


def latest_of_tables(*tables: DataFrame) -> DataFrame:
    """The latest fetch of each url over several page tables: ``url``, ``source`` and ``html``.

    Ties go to the larger page_id, then to the later table.
    """
    stacked = [table.select("url", "source", "html", "fetched_at", (F.col("page_id") * len(tables) + i).alias("page_id"))
               for i, table in enumerate(tables)]
    return latest_fetches(reduce(DataFrame.union, stacked)).select("url", "source", "html")


def find_page_records(*tables: DataFrame) -> DataFrame:
    """``url``, ``pos`` and ``text`` of the repeated records of every page, without rules per site.

    A kind of block repeats if some page of the same source has several in one parent.  The records
    of a page are its blocks of the repeating kind that holds most of its text, so the only card of a
    page is found too.  Pages without such a kind have no rows.
    """
    latest = latest_of_tables(*tables).where(~is_empty_page(F.col("html")) & ~is_xml(F.col("html")))
    blocks = save(with_blocks(latest), "page-blocks")
    kinds = blocks.select("url", "source", F.explode("kinds").alias("k")).select("url", "source", "k.*")
    repeating = kinds.where("repeats").select("source", "kind").distinct()
    most = F.max(F.struct("chars", (-F.col("place")).alias("minus_place"), "kind"))["kind"].alias("kind")
    chosen = join_dimension(kinds, repeating, ["source", "kind"], "left_semi").groupBy("url").agg(most)
    records = blocks.join(chosen, "url").select(
        "url", "runs", F.posexplode(F.filter("blocks", lambda block: block["kind"] == F.col("kind"))).alias("pos", "block"))
    text = F.array_join(F.slice("runs", F.col("block.first") + 1, F.col("block.end") - F.col("block.first")), " ")
    return records.select("url", "pos", text.alias("text"))
