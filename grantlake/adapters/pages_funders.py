"""Adapters for funders whose grants are landed as web pages.

Each selects its pages by url shape, parses them once into nodes
(``html_nodes.parse_pages``) and reads fields with array expressions over the
nodes; rows of one page never leave their partition except where a page must
be matched with another page (research council applicants).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.adapters.common import conform_awards, funder_columns, identifier, money, participant, raw_json
from grantlake.functions.dates import first_integer
from grantlake.functions.text import blank_to_null, join_levels, strip_text
from grantlake.functions.urls import absolute_url, query_param
from grantlake.operators import html_nodes as hn
from grantlake.plans.pages import source_pages, with_nodes
from grantlake.schema import PARTICIPANT

NODES = "nodes"

# The research council's notice for an applicant without an address.
DFG_NO_ADDRESS = "Keine Adresse hinterlegt"
# Recipient of projects whose applicants name no institution.
DFG_NO_INSTITUTION = "Institution Not Listed"
# The social sciences council's text for an empty co-applicant cell.
SSHRC_NO_COAPPLICANT = "no co-applicant"


def _pages(pages: DataFrame, source: str, url_pattern: str) -> DataFrame:
    return with_nodes(source_pages(pages, source, url_pattern))


def _text_nodes_inside(container: Column) -> Column:
    return F.filter(F.col(NODES), lambda x: (x.getField("tag") == hn.TEXT_TAG) & hn.inside(x, container)
                    & (strip_text(x.getField("text")) != ""))


def _label_value(df: DataFrame, out: str, label: str, label_pred, value_pred) -> DataFrame:
    """Add ``out``: the first element after the first ``label_pred`` element
    whose text is ``label``, sharing its parent and matching ``value_pred``."""
    tmp = f"_lab_{out}"
    lab = hn.first_element(NODES, lambda x: label_pred(x) & (strip_text(x.getField("text")) == label))
    df = df.withColumn(tmp, lab)
    val = hn.first_element(NODES, lambda x: value_pred(x)
                           & (x.getField("parent_id") == F.col(tmp).getField("parent_id"))
                           & (x.getField("node_id") > F.col(tmp).getField("node_id")))
    return df.withColumn(out, val).drop(tmp)


def _label_values(df: DataFrame, labels: dict[str, str], label_pred, value_pred) -> DataFrame:
    """``_label_value`` for several labels at once, in two projections."""
    def lab(text: str):
        return lambda x: label_pred(x) & (strip_text(x.getField("text")) == text)

    df = df.withColumns({f"_lab_{out}": hn.first_element(NODES, lab(text)) for out, text in labels.items()})

    def val(out: str):
        anchor = F.col(f"_lab_{out}")
        return lambda x: (value_pred(x) & (x.getField("parent_id") == anchor.getField("parent_id"))
                          & (x.getField("node_id") > anchor.getField("node_id")))

    df = df.withColumns({out: hn.first_element(NODES, val(out)) for out in labels})
    return df.drop(*[f"_lab_{out}" for out in labels])


def _text(col: str) -> Column:
    return blank_to_null(F.col(col).getField("text"))


# Research council: project pages plus applicant person pages --------------

def awards_dfg(pages: DataFrame) -> DataFrame:
    """Project pages with their applicants; every applicant is a PI, in page
    order, and each applicant's institution is the first line of the address
    on the applicant's person page."""
    projects = _pages(pages, "dfg", r"/projekt/\d+")
    projects = projects.select(
        "page_id", "url", "fetched_at", NODES,
        hn.first_text(NODES, lambda x: hn.is_tag(x, "h1") & hn.has_class(x, "facelift")).alias("title"),
        hn.first_text(NODES, lambda x: x.getField("attrs").getItem("id") == "projekttext").alias("description"),
        F.regexp_extract(hn.first_text(NODES, lambda x: hn.has_class(x, "projektnummer")), r"(\d+)", 1)
        .alias("number"))
    projects = _label_value(projects, "program_el", "DFG-Verfahren",
                            lambda x: hn.has_class(x, "name"), lambda x: hn.has_class(x, "value"))
    labels = hn.elements(NODES, lambda x: hn.has_class(x, "name") & (strip_text(x.getField("text")) == "Applicant"))
    applicants = F.transform(labels, lambda lab: F.get(hn.elements(NODES, lambda x: hn.has_class(x, "value")
                             & (x.getField("parent_id") == lab.getField("parent_id"))
                             & (x.getField("node_id") > lab.getField("node_id"))), 0))
    def people_of(value: Column) -> Column:
        anchors = hn.elements(NODES, lambda x: hn.is_tag(x, "a") & hn.inside(x, value))
        linked = F.transform(anchors, lambda a: F.struct(
            blank_to_null(a.getField("text")).alias("name"), a.getField("attrs").getItem("href").alias("href")))
        bare = F.array(F.struct(blank_to_null(value.getField("text")).alias("name"),
                                F.lit(None).cast("string").alias("href")))
        return F.when(F.size(anchors) > 0, linked).otherwise(bare)

    projects = (projects.withColumn("apps", F.flatten(F.transform(applicants, people_of)))
                        .filter(F.col("number") != ""))

    persons = _pages(pages, "dfg", r"/person/\d+")
    persons = _label_value(persons, "addr_el", "Adresse", lambda x: hn.has_class(x, "name"),
                           lambda x: hn.is_tag(x, "p"))
    lines = F.transform(_text_nodes_inside(F.col("addr_el")), lambda t: strip_text(t.getField("text")))
    persons = persons.select(
        F.col("url").alias("person_url"),
        F.when(F.get(lines, 0) != DFG_NO_ADDRESS, F.get(lines, 0)).alias("institution"),
        F.when(F.get(lines, 0) != DFG_NO_ADDRESS,
               F.nullif(F.array_join(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), ", "), F.lit(""))).alias("address"))

    # The project's fields travel with its applicants, so its page is parsed once.
    project = F.struct("url", "fetched_at", "title", "description", "number", _text("program_el").alias("program"))
    applicants = projects.select("page_id", project.alias("project"), F.posexplode_outer("apps").alias("pos", "app"))
    person_url = absolute_url(F.col("project.url"), F.col("app.href"))
    # An applicant without a link gets a key that no person page has, not a null that all of them share.
    joined = (applicants.withColumn("person_url", F.coalesce(person_url, F.concat(F.lit("page "), F.col("page_id"))))
                        .join(persons, "person_url", "left")
                        .groupBy("page_id")
                        .agg(F.first("project").alias("project"),
                             F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct(
                                 "pos", F.col("app.name").alias("name"), "institution", "address",
                                 F.nullif(F.regexp_extract("person_url", r"/person/(\d+)", 1), F.lit("")).alias("person_id")))))
                             .alias("people"))
                        .select("project.*", "people"))
    first = F.get(F.col("people"), 0)
    parts = F.filter(F.transform(F.col("people"), lambda p: participant(
        p.getField("name"), True, "Applicant",
        F.when(p.getField("institution").isNotNull(), F.array(p.getField("institution"))),
        identifiers=identifier("dfg_person_id", p.getField("person_id")))),
        lambda p: p.getField("full_name").isNotNull())
    return conform_awards(joined, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("dfg"),
        "grant_id": F.concat(F.lit("dfg:grants::"), F.col("number")),
        "recipient_org_name": F.coalesce(first.getField("institution"), F.lit(DFG_NO_INSTITUTION)),
        "recipient_org_location": first.getField("address"),
        "pi_name": first.getField("name"),
        "named_participants": F.when(F.size(parts) > 0, parts),
        "source_url": F.col("url"),
        "grant_title": F.col("title"),
        "grant_description": F.col("description"),
        "program_of_funder": F.col("program"),
        "raw_source_data": raw_json("url", "number", "title", "program", "people"),
    })


# Charitable trust: h6 labels followed by paragraphs -----------------------

HELMSLEY_LABELS = {"award_date": "Date of Award", "term": "Term of Grant", "amount": "Amount",
                   "program": "Program", "project_title": "Project Title"}


def awards_helmsley(pages: DataFrame) -> DataFrame:
    """Grant pages; the recipient organisation is also the PI, the end date
    is the award date plus the term's months."""
    df = _pages(pages, "helm", r"/grants/\d+")
    df = df.withColumn("recipient", hn.first_text(NODES, lambda x: hn.is_tag(x, "h1") & hn.has_class(x, "headline")))
    df = _label_values(df, HELMSLEY_LABELS, lambda x: hn.is_tag(x, "h6"), lambda x: hn.is_tag(x, "p"))
    start = F.to_date(F.try_to_timestamp(_text("award_date"), F.lit("MMMM d, yyyy")))
    months = first_integer(_text("term"))
    amount = money(_text("amount"))
    recipient = blank_to_null(F.col("recipient"))
    df = df.filter(F.regexp_extract("url", r"/grants/(\d+)", 1) != "")
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("helmsley"),
        "grant_id": F.concat(F.lit("helmsley:grants::"), F.regexp_extract("url", r"/grants/(\d+)", 1)),
        "recipient_org_name": recipient,
        "pi_name": recipient,
        "named_participants": F.when(recipient.isNotNull(), F.array(participant(recipient, True, "Grantee"))),
        "grant_year": F.year(start),
        "grant_duration": _text("term"),
        "grant_start_date": start,
        "grant_end_date": F.add_months(start, months),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.col("url"),
        "grant_description": _text("project_title"),
        "program_of_funder": _text("program"),
        "raw_source_data": raw_json(F.col("url"), F.col("recipient"),
                                    *[_text(k).alias(v) for k, v in HELMSLEY_LABELS.items()]),
    }, version="0.1.0")


# Leadership fund: meta buckets with small labels --------------------------

# Host and url pattern of the fund's grant pages in its sitemaps.
SITEMAP_HOSTS = ("www.leadership-fund.example",)
SITEMAP_PATTERN = r"/grants/[^/?#]+/?$"

TEMPLETON_LABELS = {"grant_no": "Grant ID", "amount": "Grant Amount", "leaders": "Project Leader",
                    "grantee": "Grantee", "area": "Funding Area"}


def awards_templeton(pages: DataFrame) -> DataFrame:
    """Grant pages with labelled meta buckets; every comma-separated project
    leader is a PI and the first is the PI name."""
    df = _pages(pages, "leadership", r"/grants/[^/?#]+/?$")
    df = df.withColumn("title", hn.first_text(NODES, lambda x: hn.is_tag(x, "h1")))
    content = hn.first_element(NODES, lambda x: hn.has_class(x, "grant-content"))
    df = df.withColumn("_content", content).withColumn(
        "description", F.nullif(F.array_join(F.filter(F.transform(
            hn.elements(NODES, lambda x: hn.is_tag(x, "p") & hn.inside(x, F.col("_content"))),
            lambda p: p.getField("text")), lambda t: t != ""), " "), F.lit(""))).drop("_content")
    df = _label_values(df, TEMPLETON_LABELS, lambda x: hn.has_class(x, "small-meta"), lambda x: hn.is_tag(x, "p"))
    df = df.filter(_text("grant_no").isNotNull())
    leaders = F.filter(F.transform(F.split(F.coalesce(_text("leaders"), F.lit("")), ","), strip_text),
                       lambda n: n != "")
    people = F.transform(leaders, lambda n: participant(n, True, "Project Leader"))
    amount = money(_text("amount"))
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("templeton"),
        "grant_id": F.concat(F.lit("templeton:grants::"), _text("grant_no")),
        "recipient_org_name": _text("grantee"),
        "pi_name": F.get(leaders, 0),
        "named_participants": F.when(F.size(people) > 0, people),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.col("url"),
        "grant_title": F.col("title"),
        "grant_description": F.col("description"),
        "program_of_funder": _text("area"),
        "raw_source_data": raw_json(F.col("url"), F.col("title"),
                                    *[_text(k).alias(v) for k, v in TEMPLETON_LABELS.items()]),
    })


# MacArthur-style grantee pages: one card per grant ------------------------

def awards_macarthur(pages: DataFrame) -> DataFrame:
    """Grantee pages with one card per grant.  Ids are grantee slug and
    year; a second grant with the same year gets an ordinal, and an undated
    card keeps a null year."""
    df = _pages(pages, "macfound", r"/grantee/[^/?#]+")
    df = df.select(
        "page_id", "url", "fetched_at",
        F.regexp_extract("url", r"/grantee/([^/?#]+)", 1).alias("slug"),
        hn.first_text(NODES, lambda x: hn.is_tag(x, "h1")).alias("grantee"),
        hn.first_text(NODES, lambda x: hn.has_class(x, "place")).alias("place"),
        F.transform(hn.elements(NODES, lambda x: hn.has_class(x, "card-item")), lambda c: F.struct(
            hn.first_text(hn.subtree(NODES, c), lambda x: hn.has_class(x, "year")).alias("year_text"),
            hn.first_text(hn.subtree(NODES, c), lambda x: hn.has_class(x, "amount")).alias("amount"),
            hn.first_text(hn.subtree(NODES, c), lambda x: hn.is_tag(x, "h4")).alias("title"),
            hn.first_text(hn.subtree(NODES, c), lambda x: hn.is_tag(x, "p")).alias("description"))
        ).alias("cards"))
    keyed = df.withColumn("cards", F.transform("cards", lambda c: c.withField(
        "year_key", F.nullif(F.regexp_extract(c.getField("year_text"), r"^\s*(\d{4})", 1), F.lit("")))))
    # Ordinal among earlier cards of the same year on the page (1 for the first).
    keyed = keyed.withColumn("cards", F.transform("cards", lambda c, i: c.withField(
        "ordinal", F.size(F.filter(F.slice(F.col("cards"), 1, i + 1),
                                   lambda o: F.equal_null(o.getField("year_key"), c.getField("year_key")))))))
    cards = keyed.select("page_id", "url", "fetched_at", "slug", "grantee", "place",
                         F.posexplode("cards").alias("pos", "card"))
    year_key = F.coalesce(F.col("card.year_key"), F.lit("undated"))
    ordinal = F.col("card.ordinal")
    grant_id = F.concat(F.lit("macfound::"), F.col("slug"), F.lit("::"), year_key,
                        F.when(ordinal > 1, F.concat(F.lit("::"), ordinal.cast("string"))).otherwise(F.lit("")))
    term = F.nullif(F.regexp_extract(F.col("card.year_text"), r"\(([^)]*)\)", 1), F.lit(""))
    amount = money(F.col("card.amount"))
    return conform_awards(cards, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("macarthur"),
        "grant_id": grant_id,
        "recipient_org_name": blank_to_null(F.col("grantee")),
        "recipient_org_location": blank_to_null(F.col("place")),
        "grant_year": F.col("card.year_key").cast("int"),
        "grant_duration": term,
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.col("url"),
        "grant_title": blank_to_null(F.col("card.title")),
        "grant_description": blank_to_null(F.col("card.description")),
        "raw_source_data": raw_json(F.col("url"), F.col("grantee"), F.col("place"), F.col("card")),
    })


# Foundation detail pages with five positional facts -----------------------

def awards_moore(pages: DataFrame) -> DataFrame:
    """Grant detail pages: title after the ``Grant Name:`` label, then five
    facts in order: month and year, amount, term, grant number, area; the
    grantee and the description where the page has them."""
    df = _pages(pages, "moore", r"grant-detail")
    df = _label_value(df, "title_el", "Grant Name:", lambda x: hn.has_class(x, "label"), lambda x: hn.is_tag(x, "h3"))
    df = df.withColumn("_facts", hn.first_element(NODES, lambda x: hn.is_tag(x, "ul") & hn.has_class(x, "grant-facts")))
    facts = F.transform(hn.elements(NODES, lambda x: hn.is_tag(x, "li") & hn.inside(x, F.col("_facts"))),
                        lambda li: blank_to_null(li.getField("text")))
    df = df.withColumn("facts", facts).drop("_facts").filter(F.get("facts", 3).isNotNull())
    df = df.withColumns({
        "_bottom": hn.first_element(NODES, lambda x: hn.has_class(x, "bottom")),
        "_content": hn.first_element(NODES, lambda x: hn.has_class(x, "grant-detail-mid-content"))})
    df = df.withColumns({
        "grantee": blank_to_null(hn.first_text(NODES, lambda x: hn.is_tag(x, "h4") & hn.inside(x, F.col("_bottom")))),
        "description": _text("_content")}).drop("_bottom", "_content")
    month = F.to_date(F.try_to_timestamp(F.get("facts", 0), F.lit("MMM yyyy")))
    amount = money(F.get("facts", 1))
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("moore"),
        "grant_id": F.concat(F.lit("moore.org_"), F.get("facts", 3)),
        "recipient_org_name": F.col("grantee"),
        "grant_description": F.col("description"),
        "grant_year": F.year(month),
        "grant_duration": F.get("facts", 2),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.col("url"),
        "grant_title": _text("title_el"),
        "program_of_funder": F.get("facts", 4),
        "raw_source_data": raw_json(F.col("url"), _text("title_el").alias("title"), F.col("facts")),
    })


# Social sciences council: two-column project tables ------------------------

SSHRC_LABELS = ["Project Title", "Program", "Fiscal Year", "Competition Year", "Applicant",
                "Organization and Province", "Amount Received", "Discipline", "Area of Research",
                "Co-applicant", "Keywords"]


def key_values(nodes: str) -> Column:
    """(key, value) per table row: the trimmed texts of its first and last
    cells, rows with an empty label or value skipped."""
    cells = F.transform(hn.elements(nodes, lambda x: hn.is_tag(x, "tr")), lambda r: hn.all_texts(
        hn.subtree(nodes, r), lambda c: hn.is_tag(c, "td") & (c.getField("parent_id") == r.getField("node_id"))))
    return F.filter(F.transform(cells, lambda texts: F.struct(
        strip_text(F.get(texts, 0)).alias("key"), strip_text(F.try_element_at(texts, F.lit(-1))).alias("value"))),
        lambda kv: (kv.getField("key") != "") & (kv.getField("value") != ""))


def kv_lookup(pairs: str, key: str) -> Column:
    """Value of ``key``; the last row wins when a label repeats."""
    return F.try_element_at(F.filter(F.col(pairs), lambda kv: kv.getField("key") == key), F.lit(-1)).getField("value")


def co_applicants(text: Column) -> Column:
    """``Last, First (Role), Last, First`` lines to (name, role) pairs; a
    role in parentheses ends its name, so a name before one may lack a comma,
    as organisations do."""
    unit = r"([^,()\n]+(?:,[^,()\n]+?)?)\s*(?:\(([^)]*)\))?\s*(?:,|$|\n)"
    names = F.regexp_extract_all(text, F.lit(unit), F.lit(1))
    roles = F.regexp_extract_all(text, F.lit(unit), F.lit(2))
    return F.transform(F.arrays_zip(names.alias("n"), roles.alias("r")), lambda z: F.struct(
        strip_text(z.getField("n")).alias("name"), F.nullif(strip_text(z.getField("r")), F.lit("")).alias("role")))


def awards_sshrc(pages: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Project tables; amounts are CAD, converted at 1 January of the
    competition year when rates are given."""
    df = _pages(pages, "srcc", r"Detail\.aspx")
    df = df.withColumn("kv", key_values(NODES)).drop(NODES)
    get = {label: kv_lookup("kv", label) for label in SSHRC_LABELS}
    org_prov = get["Organization and Province"]
    org = F.when(F.instr(org_prov, ",") > 0, strip_text(F.regexp_extract(org_prov, r"^(.*),[^,]*$", 1))).otherwise(org_prov)
    prov = F.when(F.instr(org_prov, ",") > 0, strip_text(F.regexp_extract(org_prov, r",([^,]*)$", 1)))
    applicant = blank_to_null(get["Applicant"])
    co_text = get["Co-applicant"]
    co = F.when(co_text.isNotNull() & (F.lower(strip_text(co_text)) != SSHRC_NO_COAPPLICANT), co_applicants(co_text))
    lead = F.when(applicant.isNotNull(), F.array(participant(
        F.coalesce(F.nullif(strip_text(F.regexp_extract(applicant, r"^([^(]*)\(", 1)), F.lit("")), applicant), True,
        F.coalesce(F.nullif(F.regexp_extract(applicant, r"\(([^)]*)\)", 1), F.lit("")), F.lit("Applicant")))))
    others = F.transform(F.coalesce(co, F.array()), lambda p: participant(
        p.getField("name"), False, F.coalesce(p.getField("role"), F.lit("Co-applicant"))))
    people = F.concat(F.coalesce(lead, F.array().cast(T.ArrayType(PARTICIPANT))), others)
    amount = money(get["Amount Received"])
    year = get["Competition Year"].try_cast("int")
    mapped = conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("sshrc"),
        "grant_id": F.concat(F.lit("sshrc_ca:grants::"), query_param("url", "Cle")),
        "recipient_org_name": org,
        "recipient_org_location": prov,
        "pi_name": applicant,
        "named_participants": F.when(F.size(people) > 0, people),
        "grant_year": year,
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("CAD")),
        "source_url": F.col("url"),
        "grant_title": get["Project Title"],
        "grant_description": get["Keywords"],
        "program_of_funder": join_levels([get["Program"], get["Discipline"], get["Area of Research"]]),
        "raw_source_data": F.to_json(F.map_from_entries(F.transform(
            F.array_distinct(F.transform(F.col("kv"), lambda kv: kv.getField("key"))),
            lambda k: F.struct(k, kv_lookup("kv", k))))),
    })
    mapped = mapped.filter(F.col("grant_id").isNotNull())
    if rates is None:
        return mapped
    from grantlake.operators.currency import convert_currency_interpolated
    converted = convert_currency_interpolated(mapped, rates)
    return conform_awards(converted, {c: (F.col("usd") if c == "award_amount_usd" else F.col(c))
                                      for c in mapped.columns})
