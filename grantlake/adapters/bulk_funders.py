"""Adapters for funders that publish bulk CSV or spreadsheet exports.

The exports are landed as tables (one row per CSV line); crawl time is the
load's timestamp, passed in, since jobs never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.adapters.common import FUNDERS, conform_awards, funder_columns, participant, raw_json
from grantlake.functions.dates import count_label, days_label, month_span, parse_date_formats
from grantlake.functions.text import blank_to_null, join_levels, join_present, strip_text
from grantlake.operators.currency import convert_currency_asof
from grantlake.schema import PARTICIPANT

NEH_DATE_FORMATS = ["M/d/yyyy h:mm:ss a", "M/d/yyyy"]


def awards_gates(rows: DataFrame, crawled_at: dt.datetime) -> DataFrame:
    """Committed-grants export: rows without a grant id are dropped; year
    and month of commitment give the year and the grant's page url."""
    df = rows.filter(F.col("grant_id").isNotNull())
    year = F.regexp_extract("date_committed", r"^(\d{4})", 1)
    month = F.regexp_extract("date_committed", r"^\d{4}-(\d{1,2})", 1)
    amount = F.col("amount_committed")
    return conform_awards(df, {
        "_crawled_at": F.lit(crawled_at),
        **funder_columns("gates"),
        "grant_id": F.concat(F.lit("gatesfoundation.org::"), F.col("grant_id")),
        "recipient_org_name": F.col("grantee"),
        "recipient_org_location": join_present(["grantee_city", "grantee_state", "grantee_country"]),
        "grant_year": F.nullif(year, F.lit("")).try_cast("int"),
        "grant_duration": F.concat(F.col("duration_months").cast("string"), F.lit(" months")),
        "award_amount": amount,
        "award_currency": F.lit("USD"),
        "award_amount_usd": amount,
        "source_url": F.when((year != "") & (month != ""), F.concat(
            F.lit("https://www.gatesfoundation.org/about/committed-grants/"), year, F.lit("/"), month,
            F.lit("/"), F.col("grant_id"))),
        "grant_description": F.col("purpose"),
        "program_of_funder": join_levels(["division", "topic"]),
        "raw_source_data": raw_json(*rows.columns),
    })


def neh_decade(decade_file: str = "decade_file") -> F.Column:
    """Decade named by a file such as ``..._Grants1990s.csv``."""
    return F.nullif(F.regexp_extract(F.col(decade_file), r"(\d{4})s", 1), F.lit("")).try_cast("int")


def neh_participants(text) -> F.Column:
    """``Name [Role]; Name [Role]`` to participants; a Project Director is a PI."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), ";"), lambda p: strip_text(p) != "")
    return F.transform(parts, lambda p: participant(
        strip_text(F.regexp_replace(p, r"\[[^\]]*\]", "")),
        F.lower(strip_text(F.regexp_extract(p, r"\[([^\]]*)\]", 1))) == "project director",
        F.nullif(strip_text(F.regexp_extract(p, r"\[([^\]]*)\]", 1)), F.lit(""))))


def awards_neh(rows: DataFrame, crawled_at: dt.datetime) -> DataFrame:
    """Humanities grants from the decade files, stacked by column name.
    ``pi_name`` is the whole participants text; the duration is whole months."""
    start = parse_date_formats("begin_grant", NEH_DATE_FORMATS)
    end = parse_date_formats("end_grant", NEH_DATE_FORMATS)
    people = neh_participants(F.col("participants"))
    amount = F.col("approved_outright")
    return conform_awards(rows, {
        "_crawled_at": F.lit(crawled_at),
        **funder_columns("neh"),
        "grant_id": F.concat(F.lit("neh::"), F.col("app_number")),
        "recipient_org_name": F.coalesce(F.col("institution"), F.lit("Institution Not Listed")),
        "recipient_org_location": join_present(["inst_city", "inst_state", "inst_postal_code", "inst_country"]),
        "pi_name": blank_to_null(F.col("participants")),
        "named_participants": F.when(F.size(people) > 0, people),
        "grant_year": F.year(start),
        "grant_duration": F.concat(month_span(start, end).cast("string"), F.lit(" months")),
        "grant_start_date": start,
        "grant_end_date": end,
        "award_amount": amount,
        "award_currency": F.lit("USD"),
        "award_amount_usd": amount,
        "grant_description": F.concat_ws(" > ", F.coalesce(F.col("project_title"), F.lit("")),
                                         F.coalesce(F.col("project_desc"), F.lit(""))),
        "program_of_funder": F.concat_ws(" > ", F.coalesce(F.col("program"), F.lit("")),
                                         F.coalesce(F.col("division"), F.lit(""))),
        "raw_source_data": raw_json(*rows.columns),
    })


ARCADIA_COMPLETE = ["identifier", "recipient_org_name", "award_year", "duration_years", "amount_awarded",
                    "title", "description", "funding_area", "priority"]


def awards_arcadia(rows: DataFrame, rates: DataFrame, crawled_at: dt.datetime,
                   rate_rows: int | None = None) -> DataFrame:
    """Arcadia's export: complete rows only; a zero amount becomes null;
    ``Funding area > Priority`` unless they are equal."""
    df = rows.filter(F.col("dataset") == "arcadia").dropna(subset=ARCADIA_COMPLETE)
    amount = F.when(F.col("amount_awarded") != 0, F.col("amount_awarded"))
    cur = F.upper(strip_text("currency"))
    mapped = conform_awards(df, {
        "_crawled_at": F.lit(crawled_at),
        **funder_columns("arcadia"),
        "grant_id": F.concat(F.lit("360g::"), F.col("identifier")),
        "recipient_org_name": F.col("recipient_org_name"),
        "grant_year": F.col("award_year"),
        "grant_duration": count_label(F.col("duration_years"), "Years"),
        "grant_start_date": F.col("award_date"),
        "award_amount": amount,
        "award_currency": F.when(amount.isNotNull(), cur),
        "award_amount_usd": F.when(amount.isNotNull() & (cur == "USD"), amount),
        "grant_title": F.col("title"),
        "grant_description": F.col("description"),
        "program_of_funder": join_levels(["funding_area", "priority"], skip_repeat=True),
        "raw_source_data": raw_json(*rows.columns),
    })
    return _with_usd(mapped, rates, rate_rows)


def _split_names(text) -> F.Column:
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[,\n]"), strip_text), lambda n: n != "")


def awards_wellcome(rows: DataFrame, rates: DataFrame, crawled_at: dt.datetime,
                    rate_rows: int | None = None, funder_name: str = FUNDERS["wellcome"][0]) -> DataFrame:
    """Wellcome's export: funder name from the row, with the registry id where
    it is ``funder_name`` or missing; lead applicant (PI),
    other applicants and sponsors as participants; money fields only when
    the amount is positive; USD at the start date's rate (as-of, five days)."""
    df = rows.filter(F.col("dataset") == "wellcome")
    lead = blank_to_null(F.col("lead_applicant"))
    people = F.concat(
        F.when(lead.isNotNull(), F.array(participant(lead, True, "Lead Applicant",
                                                     last_name=blank_to_null(F.col("applicant_surname")))))
        .otherwise(F.array().cast(T.ArrayType(PARTICIPANT))),
        F.transform(_split_names(F.col("other_applicants")), lambda n: participant(n, False, "Other Applicant")),
        F.transform(_split_names(F.col("sponsors")), lambda n: participant(n, False, "Sponsor")))
    positive = F.coalesce(F.col("amount_awarded") > 0, F.lit(False)) & ~F.isnan("amount_awarded")
    amount = F.when(positive, F.col("amount_awarded"))
    cur = F.upper(strip_text("currency"))
    name, ror = funder_columns("wellcome")["funder_org_name"], funder_columns("wellcome")["funder_org_ror_id"]
    mapped = conform_awards(df, {
        "_crawled_at": F.lit(crawled_at),
        "source": funder_columns("wellcome")["source"],
        "funder_org_name": F.coalesce(F.col("funding_org_name"), name),
        "funder_org_ror_id": F.when(F.coalesce(F.col("funding_org_name") == funder_name, F.lit(True)), ror),
        "grant_id": F.concat(F.lit("360g::"), F.col("identifier")),
        "recipient_org_name": F.col("recipient_org_name"),
        "recipient_org_location": blank_to_null(F.col("recipient_org_country")),
        "pi_name": lead,
        "named_participants": F.when(F.size(people) > 0, people),
        "grant_year": F.year("award_date"),
        "grant_duration": days_label("planned_start_date", "planned_end_date"),
        "grant_start_date": F.col("planned_start_date"),
        "grant_end_date": F.col("planned_end_date"),
        "award_amount": amount,
        "award_currency": F.when(positive, cur),
        "award_amount_usd": F.when(positive & (cur == "USD"), amount),
        "grant_title": F.col("title"),
        "grant_description": F.col("description"),
        "program_of_funder": blank_to_null(F.col("grant_programme")),
        "raw_source_data": raw_json(*rows.columns),
    }, version="0.1.0")
    return _with_usd(mapped, rates, rate_rows)


def _with_usd(awards: DataFrame, rates: DataFrame, rate_rows: int | None = None) -> DataFrame:
    """Fill award_amount_usd at the start date's rate and note the rate date."""
    converted = convert_currency_asof(awards, rates, rate_rows=rate_rows)
    comment = F.when(F.col("rate_date").isNotNull(), F.concat(
        F.lit("USD at the euro reference rate of "), F.col("rate_date").cast("string")))
    return conform_awards(converted, {
        **{c: F.col(c) for c in awards.columns},
        "award_amount_usd": F.coalesce(F.col("award_amount_usd"), F.col("usd")),
        "comments": F.coalesce(F.col("comments"), comment),
    })
