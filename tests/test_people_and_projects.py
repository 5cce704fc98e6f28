"""Resolved people against a plain search over all pairs, and project records loaded in parts."""

from __future__ import annotations

import datetime as dt
import json

from grantlake.functions.text import normalise_key
from grantlake.plans.people import resolve_people
from grantlake.streaming.project_records import load_new_payloads

PARTICIPANTS = ("record_id long, grant_id string, named_participants array<struct<full_name string, "
                "affiliations array<string>, identifiers array<struct<id_type string, id_value string>>>>")


def _features(grant_id, person) -> set:
    name, affiliations, identifiers = person
    key = normalise_key(name)
    return ({("grant", key, grant_id)} | {("at", key, normalise_key(a)) for a in affiliations or () if normalise_key(a)}
            | {("id", kind, value.strip().lower()) for kind, value in identifiers or () if kind and value and value.strip()})


def _expected(awards) -> dict:
    people = {(record, pos): _features(grant, p) for record, grant, ps in awards for pos, p in enumerate(ps or ())
              if p and normalise_key(p[0])}
    person = {place: place for place in people}
    changed = True
    while changed:
        changed = False
        for a in people:
            for b in people:
                if people[a] & people[b] and person[b] < person[a]:
                    person[a], changed = person[b], True
    return person


def test_people_follow_chains_of_shared_features(spark):
    # Names, addresses and mail addresses are made up for the test.
    awards = [
        (5, "g1", [("Ana  Li", ["North Lab"], [("email", "ana@a.example")]), ("Bo Ek", None, None)]),
        (3, "g2", [("ANA LI", ["north lab", None], None), ("Ana Li", ["South Lab"], None), ("", None, None), None]),
        (9, "g3", [("A. Li", [], [("email", " ANA@a.example ")]), ("Bo Ek", [""], [("email", ""), (None, "x")])]),
        (1, "g4", [("Ana Li", ["West Lab"], [(None, None)])]),
        (2, "g1", [("Bo Ek", None, None)]),
        (4, "g5", None), (6, "g6", []),
        *[(100 + i, f"h{i}", [("Cy Do", ["Big Lab"], None)]) for i in range(60)],
    ]
    rows = resolve_people(spark.createDataFrame(awards, PARTICIPANTS)).collect()
    found = {(r.record_id, r.pos): (r.person_record_id, r.person_pos) for r in rows}
    assert len(rows) == len(found)
    assert found == _expected(awards)
    assert resolve_people(spark.createDataFrame([], PARTICIPANTS)).count() == 0


def _payload(number: int, day: int, *records: tuple, body: str | None = None) -> tuple:
    results = [{"appl_id": a, "project_title": title, "award_amount": amount} for a, title, amount in records]
    return number, "nih", f"https://api.example/{number}", body or json.dumps({"results": results}), dt.datetime(2025, 1, day)


def test_order_splits_and_repeats_leave_the_same_records(spark, tmp_path):
    # Made-up payloads; one is cut short on purpose.
    payloads = [_payload(1, 5, (7, "new", 2.0), (8, "only", None)), _payload(2, 3, (7, "old", 1.0)),
                _payload(3, 5, (9, "first", 1.0), (9, "last", 3.0), (None, "no id", 1.0)), _payload(4, 6, body='{"results": ['),
                _payload(5, 6, (7, None, 4.0))]
    schema = "payload_id long, source string, url string, body string, fetched_at timestamp"

    def land(folder: str, rows: list) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")

    def load(folder: str) -> list:
        return sorted(map(tuple, load_new_payloads(spark, f"{tmp_path}/{folder}", f"{tmp_path}/{folder}-out").collect()))

    land("whole", payloads)
    whole = load("whole")
    assert [(r[0], r[1], r[4], r[5], r[6]) for r in whole] == [
        (7, 5, 3, None, 4.0), (8, 1, 1, "only", None), (9, 3, 1, "last", 3.0)]
    assert load("whole") == whole
    for part in (payloads[4:], payloads[:2], payloads[1:4]):
        land("parts", part)
        parts = load("parts")
    assert parts == whole
    bad = spark.read.parquet(f"{tmp_path}/parts-out/quarantine").collect()
    assert [(r.payload_id, r.reason) for r in bad] == [(4, "unparsable")]


def test_batches_open_only_the_buckets_they_touch(spark, tmp_path):
    # Made-up payloads about projects in three buckets of a hundred numbers.
    schema = "payload_id long, source string, url string, body string, fetched_at timestamp"

    def land(*rows: tuple) -> dict:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        found = load_new_payloads(spark, f"{tmp_path}/landing", f"{tmp_path}/out", bucket_width=100)
        return {r.appl_id: (r.payload_id, r.n_payloads, r.project_title) for r in found.collect()}

    assert land(_payload(1, 5, (7, "a", 1.0), (101, "b", 1.0)), _payload(2, 5, (250, "c", 1.0))) == {
        7: (1, 1, "a"), 101: (1, 1, "b"), 250: (2, 1, "c")}
    # A file of an untouched bucket that can't be read any more doesn't stop the next batch.
    for file in (tmp_path / "out/sightings").glob("*/_bucket=2/*.parquet"):
        file.write_bytes(b"damaged for the test")
        (file.parent / f".{file.name}.crc").unlink()
    untouched = sorted((tmp_path / "out/current").glob("*/_bucket=2/*.parquet"))
    assert land(_payload(3, 4, (7, "older", 1.0)), _payload(4, 6, (120, "new", 1.0))) == {
        7: (1, 2, "a"), 101: (1, 1, "b"), 120: (4, 1, "new"), 250: (2, 1, "c")}
    assert sorted((tmp_path / "out/current").glob("*/_bucket=2/*.parquet")) == untouched
    # Payloads without any project leave all records as they are.
    assert len(land(_payload(5, 7))) == 4
