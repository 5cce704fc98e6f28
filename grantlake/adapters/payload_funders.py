"""Adapters for funders whose grants arrive as API payloads.

``sources.payloads.explode_payloads`` gives one variant record per row; each
adapter reads its fields with ``try_variant_get`` (a missing or mistyped
field is null, never an error) and maps them to the canonical award.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.adapters.common import (conform_awards, first_pi_name, funder_columns, identifier, money,
                                       named_only, participant)
from grantlake.functions.dates import date_from_epoch_millis, days_label, first_four_digit_year, iso_date_prefix
from grantlake.functions.text import blank_to_null, join_levels, join_present
from grantlake.operators.dedupe import keep_first
from grantlake.operators.joins import join_dimension
from grantlake.schema import PARTICIPANT
from grantlake.sources import payloads as pl

# Comment on NIH subproject records, whose amounts are part of the parent's.
NIH_SUBPROJECT_COMMENT = (
    "Grant record is for a subproject. Value reflected here is value of the subproject only. Parent grant has "
    "cumulative value of funding of all subprojects. If summed, this value may be counted twice if using the "
    "overall dataset. Use the project_id in the NIH's raw_source_data if you would like to identify the parent "
    "project.")


def _g(rec: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(rec, path, typ)


def _records(payloads: DataFrame, source: str) -> DataFrame:
    return pl.explode_payloads(payloads.filter(F.col("source") == source))


def _latest(df: DataFrame, key: str) -> DataFrame:
    """One record per native id: the latest fetch, then the later payload."""
    return keep_first(df.filter(F.col(key).isNotNull()), [key],
                      [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc(), F.col("pos").asc()])


def postal_location(city: Column, zipcode: Column, country: Column) -> Column:
    """City, ZIP and country joined by ``, ``.  A 9-digit ZIP becomes
    ``12345-6789``; 5 digits or non-numeric text is kept; other all-digit
    lengths are left out."""
    z = F.trim(zipcode)
    zip_part = (F.when(z.rlike(r"^\d{9}$"), F.concat(F.substring(z, 1, 5), F.lit("-"), F.substring(z, 6, 4)))
                 .when(z.rlike(r"^\d{5}$"), z)
                 .when(z.rlike(r"^\d+$"), F.lit(None))
                 .otherwise(z))
    return join_present([city, zip_part, country])


def awards_nih(payloads: DataFrame, agencies: DataFrame) -> DataFrame:
    """Project records of the health funder's search payloads, one per
    application id; the agency's registry id comes from the agency table."""
    recs = pl.nih_records(payloads)
    dims = agencies.select(F.col("org_code").alias("_code"), F.col("ror_id").alias("_agency_ror"))
    recs = join_dimension(recs, dims, F.col("agency_code") == F.col("_code"), "left")
    start = iso_date_prefix("budget_start")
    end = iso_date_prefix("budget_end")
    pis = F.coalesce(F.col("pis"), F.array())
    people = named_only(F.transform(pis, lambda p: participant(
        _g(p, "$.full_name"), True, F.when(F.coalesce(_g(p, "$.is_contact_pi", "boolean"), F.lit(False)),
                                           F.lit("Contact PI")).otherwise(F.lit("PI")))))
    description = F.concat(F.lit("PROJECT TITLE: "), F.col("project_title"),
                           F.lit("\n\n\n PROJECT ABSTRACT:\n"), F.col("abstract_text"),
                           F.lit("\n\n\nPUBLIC HEALTH RELEVANCE STATEMENT: \n"), F.col("phr_text"))
    name = funder_columns("nih")["funder_org_name"]
    return conform_awards(recs, {
        "_crawled_at": F.col("fetched_at"),
        "source": funder_columns("nih")["source"],
        "funder_org_name": F.when(F.col("agency_name").isNotNull(),
                                  F.concat(name, F.lit(": "), F.col("agency_name"))).otherwise(name),
        "funder_org_ror_id": F.col("_agency_ror"),
        "grant_id": F.concat(F.lit("nih::"), F.col("appl_id").cast("string")),
        "recipient_org_name": F.col("org_name"),
        "recipient_org_location": postal_location(F.coalesce("org_city", "city"), F.col("org_zipcode"),
                                                  F.coalesce("org_country", "country")),
        "pi_name": first_pi_name(F.coalesce(people, F.array().cast(T.ArrayType(PARTICIPANT)))),
        "named_participants": people,
        "grant_year": F.year(start),
        "grant_duration": days_label(start, end),
        "grant_start_date": start,
        "grant_end_date": end,
        "award_amount": F.col("award_amount"),
        "award_currency": F.when(F.col("award_amount").isNotNull(), F.lit("USD")),
        "award_amount_usd": F.col("award_amount"),
        "source_url": F.col("url"),
        "grant_title": F.col("project_title"),
        "grant_description": description,
        "program_of_funder": F.col("funding_mechanism"),
        "comments": F.when(F.col("subproject_id").isNotNull(), F.lit(NIH_SUBPROJECT_COMMENT)),
        "raw_source_data": F.col("raw"),
    })


def awards_rwjf(payloads: DataFrame) -> DataFrame:
    """Search results with epoch-millisecond dates (read in UTC); contacts
    whose role is Project Director are PIs, and all PIs joined by ``, `` are
    the PI name."""
    r = _records(payloads, "rwjf")
    df = _latest(r.withColumn("gid", _g(F.col("rec"), "$.grantNumber")), "gid")
    rec = F.col("rec")
    contacts = F.coalesce(_g(rec, "$.contact", "array<variant>"), F.array())
    people = named_only(F.transform(contacts, lambda c: participant(
        blank_to_null(_g(c, "$.name")), F.coalesce(_g(c, "$.role") == "Project Director", F.lit(False)),
        _g(c, "$.role"), identifiers=identifier("email", _g(c, "$.email")))))
    pis = F.transform(F.filter(F.coalesce(people, F.array().cast(T.ArrayType(PARTICIPANT))),
                               lambda p: p.getField("is_pi")), lambda p: p.getField("full_name"))
    start = date_from_epoch_millis(_g(rec, "$.startDate", "bigint"))
    end = date_from_epoch_millis(_g(rec, "$.endDate", "bigint"))
    awarded = date_from_epoch_millis(_g(rec, "$.dateAwarded", "bigint"))
    amount = _g(rec, "$.amountAwarded", "double")
    programs = F.coalesce(_g(rec, "$.programs", "array<string>"), F.array())
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("rwjf"),
        "grant_id": F.concat(F.lit("rwjf::"), F.col("gid")),
        "recipient_org_name": _g(rec, "$.granteeInfo.orgName"),
        "recipient_org_location": join_present([_g(rec, "$.granteeInfo.city"), _g(rec, "$.granteeInfo.state"),
                                                _g(rec, "$.granteeInfo.zip"), _g(rec, "$.granteeInfo.country")]),
        "pi_name": F.nullif(F.array_join(pis, ", "), F.lit("")),
        "named_participants": people,
        "grant_year": F.year(awarded),
        "grant_duration": days_label(start, end),
        "grant_start_date": start,
        "grant_end_date": end,
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.col("url"),
        "grant_title": _g(rec, "$.title"),
        "grant_description": _g(rec, "$.description"),
        "program_of_funder": F.nullif(F.array_join(programs, " | "), F.lit("")),
        "raw_source_data": F.to_json(rec),
    })


def awards_czi(payloads: DataFrame) -> DataFrame:
    """Grant records, one per Salesforce id; the funding entity is noted."""
    df = pl.czi_records(payloads)
    amount = F.col("amount")
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("czi"),
        "grant_id": F.concat(F.lit("chanzuckerberg::"), F.col("salesforce_id")),
        "recipient_org_name": F.col("account_name"),
        "grant_year": F.col("commitment_year").try_cast("int"),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.coalesce(F.col("project_website"), F.col("url")),
        "grant_description": F.col("grant_purpose"),
        "program_of_funder": F.col("program_text"),
        "comments": F.when(F.col("funding_entity").isNotNull(),
                           F.concat(F.lit("funding_entity="), F.col("funding_entity"))),
        "raw_source_data": F.col("raw"),
    })


def awards_knight(payloads: DataFrame) -> DataFrame:
    """Grant records: the first grantee is the recipient (``Unknown`` when
    none), grantees are participants with role Grantee and not PIs; the start
    keeps the funder's local date."""
    r = _records(payloads, "knight")
    df = _latest(r.withColumn("gid", _g(F.col("rec"), "$.id")), "gid")
    rec = F.col("rec")
    grantees = F.coalesce(_g(rec, "$.grantees", "array<variant>"), F.array())
    people = named_only(F.transform(grantees, lambda g: participant(
        blank_to_null(_g(g, "$.post_title")), False, "Grantee", identifiers=identifier("post_id", _g(g, "$.ID")))))
    programs = F.transform(F.coalesce(_g(rec, "$.programs", "array<variant>"), F.array()),
                           lambda p: _g(p, "$.name"))
    start = iso_date_prefix(_g(rec, "$.started_on"))
    amount = money(_g(rec, "$.amount"))
    communities = F.coalesce(_g(rec, "$.communities", "array<string>"), F.array())
    challenges = F.coalesce(_g(rec, "$.challenges", "array<string>"), F.array())
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("knight"),
        "grant_id": F.concat(F.lit("knight_foundation::"), F.col("gid")),
        "recipient_org_name": F.coalesce(blank_to_null(_g(F.get(grantees, 0), "$.post_title")), F.lit("Unknown")),
        "recipient_org_location": F.nullif(F.array_join(communities, ", "), F.lit("")),
        "named_participants": people,
        "grant_year": F.year(start),
        "grant_start_date": start,
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.concat(F.lit("https://knightfoundation.org/grants/"), _g(rec, "$.slug")),
        "grant_title": _g(rec, "$.name"),
        "grant_description": _g(rec, "$.description"),
        "program_of_funder": F.nullif(F.array_join(F.array_distinct(programs), ">"), F.lit("")),
        "comments": F.when(F.size(challenges) > 0, F.concat(F.lit("challenges: "), F.array_join(challenges, ", "))),
        "raw_source_data": F.to_json(rec),
    })


def awards_nasa(payloads: DataFrame) -> DataFrame:
    """Award records without amounts; the principal investigator and the
    technical officer are participants.  A grant number seen in several
    slices keeps its latest fetch."""
    r = _records(payloads, "nasa")
    src = _g(F.col("rec"), "$._source", "variant")
    df = _latest(r.withColumn("s", src).withColumn("gid", _g(F.col("s"), "$.grant_number")), "gid")
    s = F.col("s")
    pi = blank_to_null(_g(s, "$.principal_investigator"))
    officer = blank_to_null(_g(s, "$.technical_representative"))
    people = named_only(F.array(participant(pi, True, "Principal Investigator"),
                                participant(officer, False, "Technical Officer")))
    award_date = iso_date_prefix(_g(s, "$.award_date"))
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("nasa"),
        "grant_id": F.concat(F.lit("NASA::"), F.col("gid")),
        "recipient_org_name": _g(s, "$.institution_name"),
        "pi_name": pi,
        "named_participants": people,
        "grant_year": F.coalesce(F.year(award_date), first_four_digit_year(_g(s, "$.award_date"))),
        "grant_start_date": iso_date_prefix(_g(s, "$.pop_start_date")),
        "grant_end_date": iso_date_prefix(_g(s, "$.pop_end_date")),
        "source_url": F.col("url"),
        "grant_title": _g(s, "$.proposal_title"),
        "program_of_funder": _g(s, "$.program_title"),
        "raw_source_data": F.to_json(s),
    })


def awards_mellon(payloads: DataFrame) -> DataFrame:
    """Detail payloads of listed grants (a listed id without a detail gives
    no award); the end date is the start plus the duration's months and an
    unreadable date nulls the year and both dates."""
    listed = (pl.mellon_listing_ids(payloads).filter(F.col("id").isNotNull())
              .select("id").distinct())
    p = pl.parsed(payloads.filter(F.col("source") == "mellon"))
    g = _g(F.col("v"), pl.MELLON_DETAIL, "variant")
    details = p.select("payload_id", "url", "fetched_at", F.lit(0).alias("pos"), g.alias("g")).filter(
        F.col("g").isNotNull()).withColumn("id", _g(F.col("g"), "$.id"))
    details = _latest(details, "id").join(listed, "id", "inner")
    rec = F.col("g")
    start = iso_date_prefix(_g(rec, "$.date"))
    months = _g(rec, "$.durationInMonths", "int")
    amount = _g(rec, "$.amount", "double")
    return conform_awards(details, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("mellon"),
        "grant_id": F.concat(F.lit("mellon:grants::"), F.col("id")),
        "recipient_org_name": _g(rec, "$.granteeName"),
        "recipient_org_location": _g(rec, "$.location"),
        "grant_year": F.year(start),
        "grant_duration": F.concat(months.cast("string"), F.lit(" months")),
        "grant_start_date": start,
        "grant_end_date": F.add_months(start, months),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), F.lit("USD")),
        "award_amount_usd": amount,
        "source_url": F.concat(F.lit("https://www.mellon.org/grant-details/"), F.col("id")),
        "grant_description": _g(rec, "$.description"),
        "program_of_funder": join_levels([_g(rec, "$.programArea"), _g(rec, "$.areaOfFocus")]),
        "raw_source_data": F.to_json(rec),
    }, version="0.1.0")


@F.pandas_udf(T.StringType())
def _unescaped(cells: pd.Series) -> pd.Series:
    return cells.map(html.unescape, na_action="ignore")


def _cell_text(cell: Column) -> Column:
    """Text of an HTML table cell: tags removed, entities decoded, white space squeezed."""
    return blank_to_null(F.regexp_replace(_unescaped(F.regexp_replace(cell, r"<[^>]*>", " ")), r"(?U)\s+", " "))


def awards_kress(payloads: DataFrame) -> DataFrame:
    """Catalogue rows of five HTML cells (program, grantee, description,
    amount, year); rows without a readable amount are dropped, the id is
    a hash of the cells and a row fetched again counts once."""
    r = _records(payloads, "kress")
    cells = _g(F.col("rec"), "$", "array<string>")
    df = r.withColumn("cells", cells).filter(F.size("cells") >= 5)
    text = [_cell_text(F.get("cells", i)) for i in range(5)]
    amount = money(text[3], "numeric")
    df = df.withColumn("_amount", amount).filter(F.col("_amount").isNotNull() & (F.col("_amount") != 0))
    digest = F.sha2(F.concat_ws("\u001f", *[F.coalesce(t, F.lit("\u0000")) for t in text]), 256)
    df = _latest(df.withColumn("_digest", digest), "_digest")
    return conform_awards(df, {
        "_crawled_at": F.col("fetched_at"),
        **funder_columns("kress"),
        "grant_id": F.concat(F.lit("kress:grants::"), F.col("_digest")),
        "recipient_org_name": text[1],
        "grant_year": first_four_digit_year(F.get("cells", 4)),
        "award_amount": F.col("_amount"),
        "award_currency": F.lit("USD"),
        "award_amount_usd": F.col("_amount"),
        "source_url": F.col("url"),
        "grant_description": text[2],
        "program_of_funder": text[0],
        "raw_source_data": F.to_json(F.col("rec")),
    })

