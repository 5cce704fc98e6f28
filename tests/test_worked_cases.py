"""Hand-worked cases for the column functions, currency rules, windows and
validation stages.  Every input here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlake.adapters.common import money
from grantlake.adapters.pages_funders import co_applicants
from grantlake.adapters.payload_funders import postal_location
from grantlake.functions import dates as D
from grantlake.functions.text import join_levels, matching_key
from grantlake.operators import currency, validate, windows
from grantlake.schema import AWARD_SCHEMA


def _one(spark, expr, *values, schema="a string"):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_amount_text(spark):
    assert _one(spark, money(F.col("a")), "$1,250.50", "-$5", "TBD") == [1250.5, -5.0, None]
    assert _one(spark, money(F.col("a"), "numeric"), "USD 1,250.50", "-$5", "1.2.3") == [1250.5, 5.0, None]


def test_dates(spark):
    assert _one(spark, D.iso_date_prefix(F.col("a")), "2020-12-31T23:00:00-05:00") == [dt.date(2020, 12, 31)]
    assert _one(spark, D.first_four_digit_year(F.col("a")), "year2009", "none") == [2009, None]
    df = spark.createDataFrame([(dt.date(2023, 1, 31), 1)], "s date, m int")
    assert df.select(D.end_from_months("s", "m")).first()[0] == dt.date(2023, 2, 28)
    spans = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
                                   (dt.date(2020, 1, 15), dt.date(2020, 12, 31)),
                                   (dt.date(2020, 2, 1), dt.date(2020, 2, 28))], "s date, e date")
    assert [r[0] for r in spans.select(D.month_span("s", "e")).collect()] == [12, 11, 0]
    fy = spark.createDataFrame([(2023,)], "fy int").select(D.fiscal_year_start("fy"), D.fiscal_year_end("fy")).first()
    assert tuple(fy) == (dt.date(2022, 10, 1), dt.date(2023, 9, 30))
    assert _one(spark, D.fiscal_year(F.col("a")), dt.date(2022, 10, 1), dt.date(2023, 9, 30),
                schema="a date") == [2023, 2023]


def test_postal_locations(spark):
    df = spark.createDataFrame([("Town", "123456789", "US"), ("Town", "12345", "US"), ("Town", "1234", "US")],
                               "c string, z string, k string")
    got = [r[0] for r in df.select(postal_location(F.col("c"), F.col("z"), F.col("k"))).collect()]
    assert got == ["Town, 12345-6789, US", "Town, 12345, US", "Town, US"]


def test_program_levels(spark):
    df = spark.createDataFrame([("Culture", "Culture"), ("Culture", "Archives"), (None, "Archives")],
                               "a string, b string")
    got = [r[0] for r in df.select(join_levels(["a", "b"], skip_repeat=True)).collect()]
    assert got == ["Culture", "Culture > Archives", "Archives"]


def test_co_applicant_roles(spark):
    got = _one(spark, co_applicants(F.col("a")), "Doe, Sam (Collaborator), Roe, Ann")[0]
    assert [(p["name"], p["role"]) for p in got] == [("Doe, Sam", "Collaborator"), ("Roe, Ann", None)]


def test_matching_key(spark):
    # Composed and decomposed accents, case and spacing give one key.
    got = _one(spark, matching_key(F.col("a")), "  Université  de\tParis ", "UNIVERSITÉ DE PARIS", "", None)
    assert got == ["université de paris", "université de paris", None, None]


def test_asof_rate_on_a_sunday(spark):
    rates = spark.createDataFrame([(dt.date(2024, 3, 1), "GBP", 0.8), (dt.date(2024, 3, 1), "USD", 1.2)],
                                  "rate_date date, currency string, per_eur double")
    awards = spark.createDataFrame([(1, " gbp", 100.0, dt.date(2024, 3, 3)), (2, "GBP", 100.0, dt.date(2024, 3, 9)),
                                    (3, "USD", 7.0, None), (4, "EUR", 10.0, dt.date(2024, 3, 2)),
                                    (5, "XYZ", 1.0, dt.date(2024, 3, 2))],
                                   "record_id long, award_currency string, award_amount double, grant_start_date date")
    got = {r["record_id"]: (r["rate_date"], r["usd"]) for r in currency.convert_currency_asof(awards, rates).collect()}
    assert got[1][0] == dt.date(2024, 3, 1) and got[1][1] == pytest.approx(150.0)
    assert got[2] == (None, None)
    assert got[3] == (None, 7.0)
    assert got[4][1] == pytest.approx(12.0)
    assert got[5] == (None, None)


def test_interpolated_rate(spark):
    rates = spark.createDataFrame([(dt.date(2019, 12, 31), "CAD", 1.5), (dt.date(2020, 1, 2), "CAD", 1.7),
                                   (dt.date(2020, 1, 1), "USD", 1.1)],
                                  "rate_date date, currency string, per_eur double")
    awards = spark.createDataFrame([(1, "CAD", 160.0, 2020), (2, "CAD", 1.0, 2021), (3, "USD", 5.0, 1800)],
                                   "record_id long, award_currency string, award_amount double, grant_year int")
    got = {r["record_id"]: r["usd"] for r in currency.convert_currency_interpolated(awards, rates).collect()}
    assert got[1] == pytest.approx(160.0 / 1.6 * 1.1)
    assert got[2] is None
    assert got[3] == 5.0


def test_forward_windows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 14),), (dt.date(2024, 1, 15),)], "d date")
    got = {r["day"]: r["n"] for r in windows.forward_window_counts(df, "d", 14).collect()}
    assert got[dt.date(2024, 1, 1)] == 2
    assert got[dt.date(2024, 1, 2)] == 2
    assert got[dt.date(2024, 1, 15)] == 1
    assert got[dt.date(2024, 1, 16)] == 0
    assert max(got) == dt.date(2024, 1, 16)


def _awards(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in AWARD_SCHEMA.fields}
        base.update({"_crawled_at": dt.datetime(2024, 1, 1), "source": "s", "grant_id": f"g{i}",
                     "funder_org_name": "f", "recipient_org_name": "r", "_award_schema_version": "0.1.1"})
        base.update(r)
        full.append((i, *[base[f.name] for f in AWARD_SCHEMA.fields]))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("record_id", T.LongType())] + AWARD_SCHEMA.fields)
    return spark.createDataFrame(full, schema)


def test_validation_stages(spark):
    pi = {"full_name": "A", "is_pi": True, "affiliations": None, "grant_role": None, "first_name": None,
          "middle_name": None, "last_name": None, "suffix": None, "identifiers": None}
    df = _awards(spark, [
        {"recipient_org_name": ""}, {"recipient_org_name": " "},
        {"grant_year": 1899}, {"grant_year": 0}, {"grant_year": 2025}, {"grant_year": 2026},
        {"award_amount": 0.0}, {"award_currency": "US"}, {"award_currency": "xyz"},
        {"named_participants": [pi]}, {"award_amount": float("nan"), "award_currency": "USD"},
    ])
    rules = {(r["record_id"], r["rule"]) for r in validate.violations(
        df, validate.stage_rules(df, 2024)).collect()}
    assert rules == {(0, "empty"), (2, "year_range"), (5, "year_range"), (6, "missing_currency"),
                     (7, "currency_length"), (9, "pi_without_pi_name")}


def test_first_failing_stage_blocks(spark):
    df = _awards(spark, [{"recipient_org_name": ""}, {"award_amount": -5.0, "award_currency": "USD"}])
    got = [tuple(r) for r in validate.validate_all(df, 2024).collect()]
    assert got == [(1, "empty", 1)]
