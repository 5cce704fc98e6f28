"""Each report with a reference statement returns the same rows as it,
on the regular tables and on the set with nulls and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from grantlake.plans import jobs
from grantlake.plans.reference_sql import reference_sql, reference_sql_names
from tests.frames import assert_same_rows

TABLES = ["awards", "fx_rates", "nih_rows", "payloads", "grant_pages", "site_pages", "agencies", "gates_rows", "neh_rows",
          "giving_rows"]

# Columns holding JSON text, compared as parsed values.
JSON_COLUMNS = {"payload_records": [3]}


def _reference_rows(base_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name):
    base_dir = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, base_dir)
    columns, expected = _reference_rows(base_dir, name)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, JSON_COLUMNS.get(name, ()))
