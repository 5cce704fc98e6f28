"""Funder adapters checked against their landed inputs."""

from __future__ import annotations

import json

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantlake.plans import jobs
from grantlake.schema import AWARD_COLUMNS

ADAPTERS = ["awards_gates", "awards_neh", "awards_arcadia", "awards_wellcome", "awards_nih", "awards_rwjf",
            "awards_czi", "awards_knight", "awards_nasa", "awards_mellon", "awards_kress", "awards_dfg",
            "awards_helmsley", "awards_templeton", "awards_macarthur", "awards_moore", "awards_sshrc"]


def _sql(base_dir: str, query: str):
    con = duckdb.connect()
    for t in ("gates_rows", "neh_rows", "giving_rows", "payloads", "grant_pages", "agencies"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(query).fetchall()


@pytest.mark.parametrize("name", ADAPTERS)
def test_adapters_give_canonical_awards(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.columns == ["record_id", *AWARD_COLUMNS]
    bad = df.filter(F.col("source").isNull() | F.col("grant_id").isNull() | F.col("funder_org_name").isNull()
                    | F.col("_award_schema_version").isNull()).count()
    assert bad == 0
    # Amounts carry a currency whenever they are present.
    assert df.filter(F.col("award_amount").isNotNull() & F.col("award_currency").isNull()).count() == 0


def test_gates_rows_map_one_to_one(spark, sf_small):
    got = {r["grant_id"]: r for r in jobs.awards_gates(spark, sf_small).collect()}
    rows = [r for r in pq.read_table(f"{sf_small}/gates_rows.parquet").to_pylist() if r["grant_id"] is not None]
    assert len(got) == len({r["grant_id"] for r in rows})
    for r in rows:
        a = got["gatesfoundation.org::" + r["grant_id"]]
        if sum(1 for x in rows if x["grant_id"] == r["grant_id"]) > 1:
            continue
        assert a["award_amount"] == r["amount_committed"]
        assert a["grant_year"] == (int(r["date_committed"][:4]) if r["date_committed"] else None)
        levels = [x for x in (r["division"], r["topic"]) if x and x.strip()]
        assert a["program_of_funder"] == " > ".join(x.strip() for x in levels)
        assert a["grant_duration"] == (f"{r['duration_months']} months" if r["duration_months"] is not None else None)


def test_neh_participants_and_months(spark, sf_small):
    rows = {r["app_number"]: r for r in pq.read_table(f"{sf_small}/neh_rows.parquet").to_pylist()}
    got = jobs.awards_neh(spark, sf_small).collect()
    assert len(got) == len(rows)
    for a in got:
        r = rows[a["grant_id"][len("neh::"):]]
        names = [p.split("[")[0].strip() for p in (r["participants"] or "").split(";") if p.strip()]
        assert [p["full_name"] for p in (a["named_participants"] or [])] == names
        assert a["recipient_org_name"] == (r["institution"] if r["institution"] is not None
                                           else "Institution Not Listed")


def test_nih_one_award_per_application_with_agency_ids(spark, sf_small):
    expected = _sql(sf_small, """
        SELECT count(DISTINCT TRY_CAST(json_extract_string(r, '$.appl_id') AS BIGINT))
        FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS r FROM payloads
              WHERE source = 'nih' AND json_valid(body))""")[0][0]
    df = jobs.awards_nih(spark, sf_small)
    assert df.count() == expected == df.select("grant_id").distinct().count()
    agencies = {r["org_code"]: r["ror_id"] for r in pq.read_table(f"{sf_small}/agencies.parquet").to_pylist()}
    for a in df.select("raw_source_data", "funder_org_ror_id").collect():
        code = json.loads(a["raw_source_data"]).get("agency_ic_admin", {}).get("code")
        assert a["funder_org_ror_id"] == agencies.get(code)


def test_mellon_awards_are_listed_details(spark, sf_small):
    ids = {r["grant_id"].split("::")[-1] for r in jobs.awards_mellon(spark, sf_small).collect()}
    listed = {r[0] for r in _sql(sf_small, """
        SELECT DISTINCT json_extract_string(e, '$.data.id') FROM (
            SELECT unnest(json_extract(body, '$.data.grantSearch.entities[*]')) AS e FROM payloads
            WHERE source = 'mellon' AND json_valid(body))""")}
    details = {r[0] for r in _sql(sf_small, """
        SELECT DISTINCT json_extract_string(body, '$.data.grantDetails.grant.id') FROM payloads
        WHERE source = 'mellon' AND json_valid(body)""")}
    assert ids == (listed & details)


def test_knight_keeps_local_start_dates(spark, sf_small):
    got = {r["grant_id"]: r["grant_start_date"] for r in jobs.awards_knight(spark, sf_small).collect()}
    rows = _sql(sf_small, """
        SELECT json_extract_string(g, '$.id'), json_extract_string(g, '$.started_on') FROM (
            SELECT unnest(json_extract(body, '$[*]')) AS g FROM payloads WHERE source = 'knight' AND json_valid(body))""")
    for gid, started in rows:
        if started:
            assert str(got[f"knight_foundation::{gid}"]) == started[:10]


def test_rwjf_epoch_dates_in_utc(spark, sf_small):
    import datetime as dt
    got = {r["grant_id"]: r for r in jobs.awards_rwjf(spark, sf_small).collect()}
    rows = _sql(sf_small, """
        SELECT json_extract_string(g, '$.grantNumber'), TRY_CAST(json_extract_string(g, '$.startDate') AS BIGINT)
        FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS g FROM payloads
              WHERE source = 'rwjf' AND json_valid(body))""")
    for gid, millis in rows:
        if millis is not None:
            want = dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc).date()
            assert got[f"rwjf::{gid}"]["grant_start_date"] == want
