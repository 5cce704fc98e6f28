"""Date orders of bulk files, and fields of payloads that change."""

from __future__ import annotations

import datetime as dt
import json

from grantlake.plans import jobs
from grantlake.sources.payload_schema import payload_schema_changes


def test_dates_are_read_as_the_rest_of_their_file(spark, tmp_path):
    # Made-up lines: one file with the day first, one with the month first, one without evidence.
    days = [("day", 1, "13/04/2020"), ("day", 1, "13/04/2020"), ("day", 2, "03/04/2020"), ("day", 3, "31/02/2020"), ("day", 4, "2020-05-06"),
            ("month", 1, " 4/13/2020 10:00:00 AM "), ("month", 2, "3/4/2020"), ("none", 1, "03/04/2020"), ("none", 2, "5/5/2020"), ("none", 3, None)]
    rows = [(file, line, date, None, "", "soon", date) for file, line, date in days]
    columns = ["award_notice_date", "budget_start", "budget_end", "project_start", "project_end"]
    spark.createDataFrame(rows, "batch_file string, line_no long, " + ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/nih_rows.parquet")
    found = {(r.batch_file, r.column_name): tuple(r)[2:] for r in jobs.date_formats_by_file(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert len(found) == 15 and found["day", "project_end"] == found["day", "award_notice_date"] == (0, 1, 1, "day_first")
    assert found["month", "award_notice_date"] == (1, 0, 1, "month_first") and found["none", "award_notice_date"] == (0, 0, 1, None)
    dates = {(r.batch_file, r.line_no): r.award_notice_date for r in spark.read.parquet(f"{tmp_path}/out/dates").collect()}
    assert dates == {("day", 1): dt.date(2020, 4, 13), ("day", 2): dt.date(2020, 4, 3), ("day", 3): None, ("day", 4): dt.date(2020, 5, 6),
                     ("month", 1): dt.date(2020, 4, 13), ("month", 2): dt.date(2020, 3, 4), ("none", 1): None,
                     ("none", 2): dt.date(2020, 5, 5), ("none", 3): None}
    assert spark.read.parquet(f"{tmp_path}/out/without_evidence").count() == 11


def test_fields_are_compared_with_the_last_month_of_their_object(spark):
    # Made-up bodies; one is cut short on purpose.
    bodies = [
        (1, {"meta": {"total": 1}, "results": [{"id": 1, "tags": [["a"]]}]}), (1, {"results": [{"id": "x"}]}),
        (2, {"results": [], "meta": None}), (3, {"results": [{"id": 2, "org": {"name": "n", "city": None}}], "note": True}),
        (4, {"results": [{"id": 2.5, "org": {"name": "n", "city": "c"}}], "note": False}), (4, '{"results": [{"id'), (4, [[{"deep": 1}], 5])]
    rows = [(i, "s", "u", body if isinstance(body, str) else json.dumps(body), dt.datetime(2025, month, 28, 23)) for i, (month, body) in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "payload_id long, source string, url string, body string, fetched_at timestamp")
    found = sorted((r.path, r.month.month, r.change, r.old_types, r.new_types) for r in payload_schema_changes(frame.union(frame)).collect())
    assert found == [
        ("meta", 2, "removed", "object", None), ("note", 3, "added", None, "boolean"),
        ("results[].id", 3, "retyped", "number|string", "number"), ("results[].org", 3, "added", None, "object"),
        ("results[].org.city", 4, "added", None, "string"), ("results[].tags", 3, "removed", "array", None)]
    assert payload_schema_changes(frame.limit(0)).count() == 0
