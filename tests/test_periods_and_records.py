"""Period filters, record flattening and download links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from grantlake.operators.periods import decades, filter_period, fiscal_year_range
from grantlake.plans import jobs, pages
from grantlake.sources import payloads as pl


def test_period_bounds_are_half_open(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),), (None,)],
                               "d date")
    got = [r[0] for r in filter_period(df, "d", dt.date(2020, 1, 1), dt.date(2021, 1, 1)).collect()]
    assert sorted(got) == [dt.date(2020, 1, 1), dt.date(2020, 12, 31)]
    assert filter_period(df, "d", years=[2021]).count() == 1
    fy = spark.createDataFrame([(1984,), (1985,), (2022,), (2023,)], "fy int")
    assert sorted(r[0] for r in fiscal_year_range(fy, "fy", 1985, 2022).collect()) == [1985, 2022]
    assert decades(1965, 1990) == [1960, 1970, 1980, 1990]


def test_totals_of_a_period(spark, sf_tiny):
    years = [(dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in (2015, 2016)]
    both = jobs.award_totals_by_program_year(spark, sf_tiny, years[0][0], years[1][1])
    each = [jobs.award_totals_by_program_year(spark, sf_tiny, *year) for year in years]
    n = [sum(r["n_awards"] for r in found.collect()) for found in (both, *each)]
    assert n[0] == n[1] + n[2] > 0


def test_flatten_records_by_level(spark, sf_small):
    recs = pl.explode_payloads(spark.read.parquet(f"{sf_small}/payloads.parquet").filter("source = 'nih'"))
    schema = "struct<appl_id:bigint, organization:struct<org_name:string, geo:struct<lat:double>>, " \
             "principal_investigators:array<struct<full_name:string>>>"
    typed = recs.select(F.from_json(F.to_json("rec"), schema).alias("r")).select("r.*")
    flat = pl.flatten_records(typed)
    assert flat.columns == ["appl_id", "organization.org_name", "organization.geo.lat", "principal_investigators"]
    one = pl.flatten_records(typed, max_level=1)
    assert one.columns == ["appl_id", "organization.org_name", "organization.geo", "principal_investigators"]
    assert flat.filter(F.col("`organization.org_name`").isNotNull()).count() > 0


def test_first_download_link(spark):
    # Made-up directory pages.
    rows = [(1, "https://fund.example/dir/", '<html><body><a href="/x.pdf">a</a>'
             '<a href="files/grants.CSV?v=2">b</a><a href="/later.csv">c</a></body></html>', None),
            (2, "https://fund.example/none/", "<html><body><a href='/x.pdf'>a</a></body></html>", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp")
    got = {r["page_id"]: r["link"] for r in pages.first_download_links(df).collect()}
    assert got == {1: "https://fund.example/dir/files/grants.CSV?v=2", 2: None}


def test_year_and_decade_file_selection(spark, sf_small):
    from grantlake.plans import jobs
    from grantlake.operators.periods import decades
    fys = {r["fy"] for r in jobs.clean_nih_batches(spark, sf_small, fiscal_years=(2000, 2004))
           .select("fy").distinct().collect()}
    assert fys and fys <= set(range(2000, 2005))
    neh = jobs.awards_neh(spark, sf_small, decades=decades(1960, 1979))
    raw = spark.read.parquet(f"{sf_small}/neh_rows.parquet").filter(
        F.col("decade_file").rlike("196|197")).count()
    assert neh.count() == raw > 0
