"""Runnable jobs: each takes a session and the folder holding the landed
tables, and returns the result DataFrame.  Some count a small table or write
an intermediate one before they return.

Parameters that a scheduler would pass (an as-of year, a page, a window
length) are keyword arguments with the defaults the reports use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators import currency, validate
from grantlake.operators.periods import filter_period
from grantlake.plans import award_reports as ar
from grantlake.adapters import bulk_funders as bulk
from grantlake.adapters import pages_funders as web
from grantlake.adapters import payload_funders as api
from grantlake.adapters import site_pages as site
from grantlake.plans import award_history, award_search, column_rules, date_formats, funding_reports, lake, nih_api, nih_bulk, organisations, page_graph, pages, people
from grantlake.sinks.intermediate import save, shared_dir
from grantlake.sources import payloads as pl
from grantlake.sources import payload_schema
from grantlake.sources.tables import read_table, table_path
from grantlake.streaming import project_records

# Validation year used when a run does not name one.
DEFAULT_AS_OF_YEAR = 2025


def _awards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "awards")


def _rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_rates")


def _nih_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return nih_bulk.clean_nih_batches(spark, base_dir)


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payloads")


# Awards table -------------------------------------------------------------

def award_totals_by_program_year(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                                 end: dt.date | None = None) -> DataFrame:
    """Awards breaking no required-field or currency rule, counted and summed
    in US dollars (cents) per funder program and grant year.  With ``start`` or
    ``end``, only awards that begin from ``start`` on and before ``end``."""
    awards = _awards(spark, base_dir)
    if start is not None or end is not None:
        awards = filter_period(awards, "grant_start_date", start, end)
    return ar.award_totals_by_program_year(awards)


def validate_required_fields(spark: SparkSession, base_dir: str,
                             additional_required: Sequence[str] = ()) -> DataFrame:
    """Violation rows for required fields (and ``additional_required`` ones) that are null, '', 0, false or empty."""
    return validate.validate_required_fields(_awards(spark, base_dir), additional_required)


def validate_dates(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Violation rows for grant years outside 1900..as_of_year+1 and start dates after end dates."""
    return validate.validate_dates(_awards(spark, base_dir), as_of_year)


def validate_currency_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation rows for malformed currency codes, negative amounts and amounts without a currency."""
    return validate.validate_currency_fields(_awards(spark, base_dir))


def validate_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation rows for nameless participants and PI participants on awards without a PI name."""
    return validate.validate_participants(_awards(spark, base_dir))


def validate_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation rows of the stored-type check: null required fields, participant fields and schema versions."""
    return validate.validate_awards(_awards(spark, base_dir))


def validate_all(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                 additional_required: Sequence[str] = ()) -> DataFrame:
    """Rule counts of the lowest failing validation stage; any row blocks an export."""
    return validate.validate_all(_awards(spark, base_dir), as_of_year, additional_required)


def quarantine_awards(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                      additional_required: Sequence[str] = (), out_dir: str | None = None) -> DataFrame:
    """Per award: whether it is good and the rules it breaks.  With
    ``out_dir``, good rows go to ``<out_dir>/good`` and quarantined rows, with
    their rules, to ``<out_dir>/quarantined``, as Parquet tables."""
    awards = _awards(spark, base_dir)
    if out_dir:
        good, bad = validate.quarantine_awards(awards, as_of_year, additional_required)
        base = out_dir.rstrip("/")
        good.write.mode("overwrite").parquet(f"{base}/good")
        bad.write.mode("overwrite").parquet(f"{base}/quarantined")
        # The report is read from the two written tables, not validated again.
        empty = F.array().cast("array<string>")
        return (spark.read.parquet(f"{base}/good")
                     .select("record_id", "grant_id", F.lit(True).alias("good"), empty.alias("rules"))
                     .unionByName(spark.read.parquet(f"{base}/quarantined")
                                  .select("record_id", "grant_id", F.lit(False).alias("good"), "rules")))
    return ar.quarantine_report(awards, as_of_year, additional_required)


def duplicate_grant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant ids landed more than once, with their distinct contents and crawl span."""
    return ar.duplicate_grant_report(_awards(spark, base_dir))


def participants_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per named participant of each award, with its list position."""
    return ar.participants_view(_awards(spark, base_dir))


def funder_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and grant year over current awards: awards, distinct
    recipients, awards with amounts and awards with participants."""
    return ar.funder_year_summary(_awards(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str, column: str = "program_of_funder") -> DataFrame:
    """Frequency of each non-null value of ``column``, ranked most frequent first."""
    return ar.value_counts(_awards(spark, base_dir), column).select(column, "n", "rank")


def currency_coverage(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Per currency and grant year: awards with an amount and how many convert
    to US dollars at the as-of and at the interpolated rate."""
    return ar.currency_coverage(_awards(spark, base_dir), _rates(spark, base_dir), lookback)


def recipient_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient matching key: written forms, landed rows and the most
    frequent form, for cleaning recipient names."""
    return ar.recipient_name_variants(_awards(spark, base_dir))


def period_buckets(spark: SparkSession, base_dir: str, origin: dt.date = dt.date(2006, 1, 1),
                   days: int = 30) -> DataFrame:
    """Awards per fixed-length period of ``days`` days counted from ``origin`` by start date."""
    return ar.award_period_buckets(_awards(spark, base_dir), origin, days)


def page_awards(spark: SparkSession, base_dir: str, order_col: str = "_crawled_at", descending: bool = True,
                offset: int = 0, limit: int = 500) -> DataFrame:
    """One page of awards (``offset``, ``limit``) in a stable order."""
    return ar.page_awards(_awards(spark, base_dir), order_col, descending, offset, limit)


def convert_currency_asof(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Each award in US dollars at its start date's rate, looking back up to ``lookback`` days."""
    return ar.conversion_asof_report(_awards(spark, base_dir), _rates(spark, base_dir), lookback)


def convert_currency_interpolated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each award in US dollars at 1 January of its grant year, rates interpolated linearly in time."""
    return ar.conversion_interpolated_report(_awards(spark, base_dir), _rates(spark, base_dir))


def usd_rates_by_day(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Dense daily US-dollar factors per currency with a ``lookback``-day look-back, for equi-joins."""
    return currency.usd_rates_by_day(_rates(spark, base_dir), lookback)


def recipient_totals_usd(spark: SparkSession, base_dir: str, lookback: int = 5) -> DataFrame:
    """Recipient organisations ranked by US-dollar totals over current awards."""
    return ar.recipient_totals_usd(_awards(spark, base_dir), _rates(spark, base_dir), lookback).select(
        "recipient_key", "n_awards", "total_usd", "rank")


def cofunding_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funders that support the same recipients, and what each gave to them."""
    return funding_reports.cofunding_pairs(_awards(spark, base_dir), _rates(spark, base_dir))


def funding_by_active_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awards running and US dollars at work per source and calendar year."""
    return funding_reports.funding_by_active_year(_awards(spark, base_dir), _rates(spark, base_dir))


def topic_funding(spark: SparkSession, base_dir: str,
                  terms: Sequence[str] = ("data", "network", "archive", "public access")) -> DataFrame:
    """Awards that mention each term, and their US dollars, per funder."""
    return funding_reports.topic_funding(_awards(spark, base_dir), _rates(spark, base_dir), terms)


def award_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in each award between successive crawls, field by field."""
    return award_history.award_revisions(_awards(spark, base_dir))


def release_changes(spark: SparkSession, base_dir: str, start_date: dt.date = dt.date(2025, 1, 1),
                    end_date: dt.date = dt.date(2026, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Grants added or updated between two releases.  With ``out_dir``, the later version of
    each is written there in full, to bring copies of the data up to date."""
    awards = _awards(spark, base_dir)
    changes = award_history.release_changes(awards, start_date, end_date)
    if out_dir:
        changes = save(changes, "release-changes")
        awards.join(changes.select("record_id"), "record_id", "left_semi").write.mode("overwrite").parquet(out_dir)
    return changes


def find_column_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which award columns determine others, with few exceptions.  With ``out_dir``, the record_id
    of each award that breaks a rule is written there, to be checked for errors."""
    awards = _awards(spark, base_dir)
    columns = [c for c in awards.columns if c not in ("record_id", "named_participants")]
    return column_rules.find_column_rules(awards, "record_id", columns, out_dir=out_dir)


def search_awards(spark: SparkSession, base_dir: str,
                  queries: Sequence[str] = ("research data archive", "community training network"), k: int = 50) -> DataFrame:
    """The ``k`` current awards that match each query's words best."""
    return award_search.search_awards(_awards(spark, base_dir), queries, k)


def funding_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken spells of funding per recipient, and the gaps between them."""
    return funding_reports.funding_gaps(_awards(spark, base_dir))


def funding_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awards and US dollars per country, region and town of the recipients."""
    return funding_reports.funding_by_place(_awards(spark, base_dir), _rates(spark, base_dir))


def resolve_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named participant with the first participant that is the same person."""
    return people.resolve_people(_awards(spark, base_dir))


# Columns with recipient names, by landed table.
RECIPIENT_NAMES = {"awards": "recipient_org_name", "giving_rows": "recipient_org_name", "nih_rows": "org_name",
                   "gates_rows": "grantee", "neh_rows": "institution"}


def match_organisations(spark: SparkSession, base_dir: str,
                        abbreviations: Mapping[str, str] = organisations.ABBREVIATIONS) -> DataFrame:
    """Every written recipient name of all landed tables with the organisation that it stands for."""
    names = [read_table(spark, base_dir, table).select(column) for table, column in RECIPIENT_NAMES.items()]
    return organisations.match_organisations(names, abbreviations)


def institutions_in_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known recipient organisations that award texts and landed pages name."""
    tables = {name: read_table(spark, base_dir, name) for name in ("grant_pages", "site_pages")}
    return organisations.institutions_in_text(_awards(spark, base_dir), tables)


# Bulk project files -------------------------------------------------------

def clean_nih_batches(spark: SparkSession, base_dir: str, fiscal_years: tuple[int, int] | None = None) -> DataFrame:
    """Bulk project files with parsed dates, first row per application id in
    load order; optionally only the files of fiscal years lo..hi."""
    return nih_bulk.clean_nih_batches(spark, base_dir, fiscal_years)


def count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects per fiscal year of the cleaned bulk files."""
    return nih_bulk.count_by_year(_nih_base(spark, base_dir))


def filtered_count_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mechanism-filtered project counts per fiscal year."""
    return nih_bulk.filtered_count_comparison(_nih_base(spark, base_dir))


def pivot_by_mechanism(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-by-funding-mechanism grid of project counts."""
    return nih_bulk.pivot_by_mechanism(_nih_base(spark, base_dir))


def reconcile_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the mechanism counts add up to the filtered total per fiscal year."""
    base = _nih_base(spark, base_dir)
    return nih_bulk.reconcile_breakdown(nih_bulk.filtered_count_comparison(base), nih_bulk.pivot_by_mechanism(base))


def date_extents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest project dates per fiscal year, plus an overall row."""
    return nih_bulk.date_extents(_nih_base(spark, base_dir))


def forward_window_counts(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """For every day, project notices in the ``days`` days starting that day."""
    return nih_bulk.notice_window_counts(_nih_base(spark, base_dir), days)


def peak_window(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """The largest forward-window notice count and the earliest day that starts it."""
    return nih_bulk.peak_window(nih_bulk.notice_window_counts(_nih_base(spark, base_dir), days))


def nih_fiscal_year_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fiscal year: projects, mechanism check, most common mechanism and notice span."""
    return nih_bulk.fiscal_year_profile(_nih_base(spark, base_dir))


def agency_year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-file projects and total cost per fiscal year and administering
    agency, with the agency's acronym and registry id."""
    return nih_bulk.agency_year_totals(_nih_base(spark, base_dir), read_table(spark, base_dir, "agencies"))


def date_formats_by_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether day or month comes first, per bulk file and date column.  With ``out_dir``, the
    dates read that way go to ``<out_dir>/dates``, and the files and columns that give no
    evidence to ``<out_dir>/without_evidence``."""
    rows = read_table(spark, base_dir, "nih_rows")
    found = date_formats.date_formats_by_file(rows, nih_bulk.DATE_COLUMNS)
    if out_dir:
        base = out_dir.rstrip("/")
        found = save(found, "date-formats")
        date_formats.read_file_dates(rows, found, nih_bulk.DATE_COLUMNS).write.mode("overwrite").parquet(f"{base}/dates")
        found.where("date_order is null").write.mode("overwrite").parquet(f"{base}/without_evidence")
    return found


def compare_source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-file and API project counts per fiscal year, matched on the year."""
    return nih_api.compare_source_counts(_nih_base(spark, base_dir), pl.nih_records(_payloads(spark, base_dir)))


def route_by_year(spark: SparkSession, base_dir: str, lo: int = 1985, hi: int = 2022) -> DataFrame:
    """Bulk-file projects for fiscal years lo..hi and API records for the other years, as one list."""
    recs = pl.nih_records(_payloads(spark, base_dir), latest_fetch_per_url=True)
    return nih_api.route_by_year(_nih_base(spark, base_dir), recs, lo, hi)


# API payloads -------------------------------------------------------------

def payload_records(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One row per record of every parsable payload.  With
    ``quarantine_dir``, payloads that yield no records are written there
    with their payload_id and reason."""
    payloads = _payloads(spark, base_dir)
    if quarantine_dir:
        pl.payload_quarantine(payloads).write.mode("overwrite").parquet(quarantine_dir)
    return pl.payload_records(payloads)


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads that yield no records, with the reason."""
    return pl.payload_quarantine(_payloads(spark, base_dir))


def payload_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that appear, vanish or change type in each source's responses from month to month."""
    return payload_schema.payload_schema_changes(_payloads(spark, base_dir))


def nih_backfill_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of additions: pages, unreadable pages, declared totals and received records."""
    return pl.nih_backfill_audit(_payloads(spark, base_dir)).select(
        "day", "n_pages", "n_bad", "declared_min", "declared_max", "received", "complete")


def daily_counts(spark: SparkSession, base_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                 cap: int = 14999) -> DataFrame:
    """Project records added per day over [start, end), zero days included, flagged above ``cap``."""
    return nih_api.api_daily_counts(_payloads(spark, base_dir), start, end, cap)


def mellon_missing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed grant ids without a detail payload, with how many listings carry each."""
    return pl.mellon_missing_details(_payloads(spark, base_dir)).select("id", "n_listings")


def grants_by_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant-database records ranked by project website."""
    return pl.grants_by_url(_payloads(spark, base_dir))


def incremental_nih_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the health funder's payloads that ``out_dir`` doesn't hold yet and return its
    current project records.  Without ``out_dir`` a new folder is used, so all are loaded."""
    return project_records.load_new_payloads(spark, table_path(base_dir, "payloads"),
                                             out_dir or shared_dir(spark, "project-records"))


# Landed pages -------------------------------------------------------------

def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grant_pages")


def latest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest fetch of each landed page url and whether it is empty."""
    return pages.latest_pages(_pages(spark, base_dir))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible body text of each latest landed HTML page."""
    return pages.page_text(_pages(spark, base_dir))


def first_download_links(spark: SparkSession, base_dir: str, ext: str = ".csv") -> DataFrame:
    """Per latest landed HTML page, the first link to a ``ext`` export, made absolute."""
    return pages.first_download_links(_pages(spark, base_dir), ext)


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge table of links from latest landed pages to absolute http(s) urls."""
    return pages.page_links(_pages(spark, base_dir))


def sitemap_grant_urls(spark: SparkSession, base_dir: str, hosts: Sequence[str] | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Grant urls of the leadership fund's sitemaps unless other rules are given."""
    from grantlake.adapters.pages_funders import SITEMAP_HOSTS, SITEMAP_PATTERN
    return pages.sitemap_grant_urls(_pages(spark, base_dir), hosts or SITEMAP_HOSTS, pattern or SITEMAP_PATTERN)


def recrawl_list(spark: SparkSession, base_dir: str,
                 rules: Sequence[tuple[str, str]] = pages.GRANT_PAGE_RULES) -> DataFrame:
    """Grant pages in landed sitemaps that are new or changed since their last fetch."""
    return pages.recrawl_list(lake.union_batches([_pages(spark, base_dir), read_table(spark, base_dir, "site_pages")]), rules)


def find_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated records (cards, rows, list items) of every latest landed page."""
    return pages.find_page_records(_pages(spark, base_dir), read_table(spark, base_dir, "site_pages"))


def link_depths(spark: SparkSession, base_dir: str, listings: str = page_graph.LISTINGS) -> DataFrame:
    """Clicks from a listing or sitemap to each landed page, and how many pages link to it."""
    return page_graph.link_depths(_pages(spark, base_dir), read_table(spark, base_dir, "site_pages"), listings=listings)


# Funder adapters and the lake ---------------------------------------------

def _page_adapter(fn, *tables: str):
    """A job that runs the adapter on each of the landed page tables that hold its source."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return lake.with_record_ids(lake.union_batches([fn(read_table(spark, base_dir, t)) for t in tables or ("grant_pages",)]))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


awards_dfg = _page_adapter(web.awards_dfg)
awards_helmsley = _page_adapter(web.awards_helmsley)
awards_templeton = _page_adapter(web.awards_templeton)
awards_macarthur = _page_adapter(web.awards_macarthur)
awards_moore = _page_adapter(web.awards_moore, "grant_pages", "site_pages")
awards_doris_duke = _page_adapter(site.awards_doris_duke, "site_pages")
awards_hewlett = _page_adapter(site.awards_hewlett, "site_pages")
awards_imls = _page_adapter(site.awards_imls, "site_pages")
awards_jsmf = _page_adapter(site.awards_jsmf, "site_pages")
awards_simons = _page_adapter(site.awards_simons, "site_pages")
awards_sloan = _page_adapter(site.awards_sloan, "site_pages")
awards_sloan_fellows = _page_adapter(site.awards_sloan_fellows, "site_pages")


def awards_sshrc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The social sciences council's project tables mapped to awards, CAD converted to US dollars."""
    return lake.with_record_ids(web.awards_sshrc(_pages(spark, base_dir), _rates(spark, base_dir)))


def awards_gates(spark: SparkSession, base_dir: str, crawled_at: dt.datetime = lake.DEFAULT_CRAWLED_AT) -> DataFrame:
    """Committed-grants CSV export mapped to awards."""
    return lake.with_record_ids(bulk.awards_gates(read_table(spark, base_dir, "gates_rows"), crawled_at))


def awards_neh(spark: SparkSession, base_dir: str, crawled_at: dt.datetime = lake.DEFAULT_CRAWLED_AT,
               decades: Sequence[int] | None = None) -> DataFrame:
    """Humanities grant CSVs (one per decade) mapped to awards; with
    ``decades`` (such as ``periods.decades(1960, 2020)``), only those files."""
    rows = read_table(spark, base_dir, "neh_rows")
    if decades is not None:
        rows = rows.filter(bulk.neh_decade().isin(*sorted(set(decades))))
    return lake.with_record_ids(bulk.awards_neh(rows, crawled_at))


def awards_arcadia(spark: SparkSession, base_dir: str,
                   crawled_at: dt.datetime = lake.DEFAULT_CRAWLED_AT) -> DataFrame:
    """The arts-and-environment fund's 360Giving export mapped to awards."""
    return lake.with_record_ids(bulk.awards_arcadia(read_table(spark, base_dir, "giving_rows"),
                                                    _rates(spark, base_dir), crawled_at))


def awards_wellcome(spark: SparkSession, base_dir: str,
                    crawled_at: dt.datetime = lake.DEFAULT_CRAWLED_AT) -> DataFrame:
    """The biomedical trust's 360Giving export mapped to awards, amounts converted to US dollars."""
    return lake.with_record_ids(bulk.awards_wellcome(read_table(spark, base_dir, "giving_rows"),
                                                     _rates(spark, base_dir), crawled_at))


def awards_nih(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health-funder search payloads mapped to awards, agencies enriched from the agency table."""
    return lake.with_record_ids(api.awards_nih(_payloads(spark, base_dir), read_table(spark, base_dir, "agencies")))


def _payload_adapter(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return lake.with_record_ids(fn(_payloads(spark, base_dir)))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


awards_rwjf = _payload_adapter(api.awards_rwjf)
awards_czi = _payload_adapter(api.awards_czi)
awards_knight = _payload_adapter(api.awards_knight)
awards_nasa = _payload_adapter(api.awards_nasa)
awards_mellon = _payload_adapter(api.awards_mellon)


def awards_kress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue responses of both landed tables mapped to awards."""
    return lake.with_record_ids(api.awards_kress(lake.kress_payloads(spark, base_dir)))


def build_award_lake(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                     out_dir: str | None = None) -> DataFrame:
    """Every adapter's awards stacked by column name, one current row per
    grant id, flagged by validation.  With ``out_dir`` the lake is also
    written as Parquet, one folder per source."""
    awards = lake.build_award_lake(spark, base_dir, as_of_year)
    if out_dir:
        lake.write_award_lake(awards, out_dir)
        return spark.read.parquet(out_dir)
    return awards


def awards_lake_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current award per grant id across every funder adapter, for joins."""
    return lake.current_lake(spark, base_dir)


def publish_awards(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                   max_bytes: int = 80_000_000, out_dir: str | None = None) -> DataFrame:
    """Validate each source and, with ``out_dir``, write passing sources as
    byte-capped JSON Lines shards; returns one row per shard."""
    return lake.publish_awards(_awards(spark, base_dir), as_of_year, max_bytes, out_dir)
