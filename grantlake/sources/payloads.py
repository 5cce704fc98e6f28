"""Landed API payloads: JSON envelopes holding records.

Bodies are parsed once into a VARIANT with ``try_parse_json``; a body that
is not valid JSON (for example, truncated on landing) parses to null and is
quarantined with a reason instead of failing the job.  Each source wraps its
records differently; ``ENVELOPES`` names the array per source, and
``explode_payloads`` gives one row per record with its 0-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.urls import query_param
from grantlake.operators.dedupe import keep_first

# Path of the record array inside each source's envelope.  Mellon detail
# payloads hold a single record instead, handled in ``record_array``.
ENVELOPES = {
    "nih": "$.results",
    "rwjf": "$.results",
    "czi": "$.grants[0]",
    "knight": "$",
    "nasa": "$.hits.hits",
    "mellon": "$.data.grantSearch.entities",
    "kress": "$.Datatable.aaData",
}

MELLON_DETAIL = "$.data.grantDetails.grant"


def parsed(payloads: DataFrame) -> DataFrame:
    """Add ``v``, the body as a variant (null when the body is not JSON)."""
    return payloads.withColumn("v", F.try_parse_json("body"))


def _array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def record_array(v: Column, source: Column) -> Column:
    """The record array of a parsed body, per its source's envelope."""
    expr = None
    for name, path in ENVELOPES.items():
        arr = _array(v, path)
        if name == "mellon":
            detail = F.try_variant_get(v, MELLON_DETAIL, "variant")
            arr = F.coalesce(arr, F.when(detail.isNotNull(), F.array(detail)))
        expr = F.when(source == name, arr) if expr is None else expr.when(source == name, arr)
    return expr


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """(payload_id, source, url, fetched_at, pos, rec): one row per record of
    every parsable payload, ``rec`` a variant."""
    p = parsed(payloads)
    return (p.select("payload_id", "source", "url", "fetched_at",
                     F.posexplode(record_array(F.col("v"), F.col("source"))).alias("pos", "rec"))
             .withColumn("pos", F.col("pos").cast("int")))


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record, the record as JSON text."""
    return explode_payloads(payloads).select("payload_id", "source", "pos", F.to_json("rec").alias("record"))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """(payload_id, source, url, reason) for bodies that yield no records:
    ``unparsable`` when the body is not JSON, ``no_envelope`` when the
    source's record array is absent, ``unknown_source`` otherwise."""
    p = parsed(payloads)
    arr = record_array(F.col("v"), F.col("source"))
    reason = (F.when(F.col("v").isNull(), F.lit("unparsable"))
               .when(~F.col("source").isin(*ENVELOPES), F.lit("unknown_source"))
               .when(arr.isNull(), F.lit("no_envelope")))
    return p.select("payload_id", "source", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())


def latest_per_url(payloads: DataFrame) -> DataFrame:
    """The latest fetch of each url (ties to the larger payload_id)."""
    return keep_first(payloads, ["url"], [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc()])


def _g(rec: str | Column, path: str, typ: str = "string") -> Column:
    r = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(r, path, typ)


def nih_records(payloads: DataFrame, latest_fetch_per_url: bool = False) -> DataFrame:
    """Project records from parsable NIH search payloads, one per appl_id
    (latest fetched_at; ties to the later payload, then position)."""
    src = payloads.filter(F.col("source") == "nih")
    if latest_fetch_per_url:
        src = latest_per_url(src)
    recs = explode_payloads(src).select(
        "payload_id", "url", "fetched_at", "pos",
        _g("rec", "$.appl_id", "bigint").alias("appl_id"),
        _g("rec", "$.subproject_id", "bigint").alias("subproject_id"),
        _g("rec", "$.agency_ic_admin.code").alias("agency_code"),
        _g("rec", "$.agency_ic_admin.name").alias("agency_name"),
        _g("rec", "$.organization.org_name").alias("org_name"),
        _g("rec", "$.organization.org_city").alias("org_city"),
        _g("rec", "$.organization.city").alias("city"),
        _g("rec", "$.organization.org_state").alias("org_state"),
        _g("rec", "$.organization.org_zipcode").alias("org_zipcode"),
        _g("rec", "$.organization.org_country").alias("org_country"),
        _g("rec", "$.organization.country").alias("country"),
        _g("rec", "$.award_amount", "double").alias("award_amount"),
        _g("rec", "$.project_title").alias("project_title"),
        _g("rec", "$.abstract_text").alias("abstract_text"),
        _g("rec", "$.phr_text").alias("phr_text"),
        _g("rec", "$.funding_mechanism").alias("funding_mechanism"),
        _g("rec", "$.project_start_date").alias("project_start_date"),
        _g("rec", "$.project_end_date").alias("project_end_date"),
        _g("rec", "$.award_notice_date").alias("award_notice_date"),
        _g("rec", "$.budget_start").alias("budget_start"),
        _g("rec", "$.budget_end").alias("budget_end"),
        _g("rec", "$.date_added").alias("date_added"),
        F.try_variant_get(F.col("rec"), "$.principal_investigators", "array<variant>").alias("pis"),
        F.to_json("rec").alias("raw"),
    ).filter(F.col("appl_id").isNotNull())
    return keep_first(recs, ["appl_id"],
                      [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc(), F.col("pos").asc()])


def czi_records(payloads: DataFrame) -> DataFrame:
    """Grant records of parsable CZI payloads, one per Salesforce id (latest fetched_at)."""
    recs = explode_payloads(payloads.filter(F.col("source") == "czi"))
    f = F.try_variant_get(F.col("rec"), "$.fields", "variant")
    out = recs.select(
        "payload_id", "url", "fetched_at", "pos",
        _g(f, "$['Opportunity Salesforce ID']").alias("salesforce_id"),
        _g(f, "$['Account Name']").alias("account_name"),
        _g(f, "$['Commitment Year']").alias("commitment_year"),
        _g(f, "$['Amount']", "double").alias("amount"),
        _g(f, "$['Grant Purpose']").alias("grant_purpose"),
        _g(f, "$['Initiative & Program Text']").alias("program_text"),
        _g(f, "$['Funding Entity']").alias("funding_entity"),
        _g(f, "$['Project Website (Plain Text)']").alias("project_website"),
        F.to_json("rec").alias("raw"),
    ).filter(F.col("salesforce_id").isNotNull())
    return keep_first(out, ["salesforce_id"],
                      [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc(), F.col("pos").asc()])


def mellon_listing_ids(payloads: DataFrame) -> DataFrame:
    """(payload_id, id) of every listing entity in parsable Mellon payloads."""
    p = parsed(payloads.filter(F.col("source") == "mellon"))
    ents = _array(F.col("v"), ENVELOPES["mellon"])
    return p.select("payload_id", F.explode(ents).alias("e")).select(
        "payload_id", _g("e", "$.data.id").alias("id"))


def mellon_detail_ids(payloads: DataFrame) -> DataFrame:
    """Grant ids of parsable Mellon detail payloads."""
    p = parsed(payloads.filter(F.col("source") == "mellon"))
    return p.select(_g("v", MELLON_DETAIL + ".id").alias("id")).filter(F.col("id").isNotNull())


def mellon_missing_details(payloads: DataFrame) -> DataFrame:
    """Listed grant ids without a detail payload, and how many listing
    entities carry each.  Listings are counted per id before the anti-join,
    so the join sees one row per id."""
    listed = (mellon_listing_ids(payloads).filter(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("n_listings")))
    details = mellon_detail_ids(payloads).distinct()
    return listed.join(details, "id", "left_anti")


def nih_backfill_audit(payloads: DataFrame) -> DataFrame:
    """Per day of additions: pages, unreadable pages, declared totals and
    records received; complete when nothing is missing or extra."""
    pages = latest_per_url(payloads.filter(F.col("source") == "nih"))
    p = parsed(pages)
    day = F.to_date(F.try_to_timestamp(query_param("url", "date_added"),
                                       F.lit("yyyy-MM-dd")))
    ok = F.col("v").isNotNull()
    per_page = p.select(
        day.alias("day"), ok.alias("ok"),
        F.when(ok, F.try_variant_get(F.col("v"), "$.meta.total", "bigint")).alias("declared"),
        F.when(ok, F.coalesce(F.size(_array(F.col("v"), "$.results")), F.lit(0))).alias("received"))
    per_page = per_page.withColumn("received", F.when(F.col("received") < 0, 0).otherwise(F.col("received")))
    agg = per_page.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(~F.col("ok")).alias("n_bad"),
        F.min("declared").alias("declared_min"),
        F.max("declared").alias("declared_max"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received"))
    complete = ((F.col("n_bad") == 0) & (F.col("declared_min") == F.col("declared_max"))
                & (F.col("declared_max") == F.col("received")))
    return agg.withColumn("complete", F.coalesce(complete, F.lit(False)))


def grants_by_url(payloads: DataFrame) -> DataFrame:
    """CZI grant records ordered by project website (nulls last), then id."""
    from grantlake.operators.ordering import rank_rows
    recs = czi_records(payloads)
    ranked = rank_rows(recs, [F.col("project_website").asc_nulls_last(), F.col("salesforce_id").asc()])
    return ranked.select("project_website", "account_name", "program_text", "grant_purpose", "amount", "rank")


def flatten_records(df: DataFrame, max_level: int | None = None, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path
    (``organization.org_name``), down to ``max_level`` levels of nesting;
    arrays and deeper structs stay whole.  The schema decides the columns,
    so this is one projection."""
    from pyspark.sql import types as T

    def expand(col: Column, name: str, dtype, level: int) -> list[Column]:
        if isinstance(dtype, T.StructType) and (max_level is None or level < max_level):
            out = []
            for f in dtype.fields:
                out += expand(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType, level + 1)
            return out
        return [col.alias(name)]

    cols = []
    for f in df.schema.fields:
        cols += expand(F.col(f"`{f.name}`"), f.name, f.dataType, 0)
    return df.select(*cols)
