"""Validation splits and byte-capped JSON Lines shards: laws and round trips."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from grantlake.operators import validate
from grantlake.plans import jobs, lake
from grantlake.sinks import jsonl
from grantlake.sources.tables import read_table
from tests.frames import plan_text


def test_good_plus_quarantined_equals_input(spark, odd_dir, tmp_path):
    out = str(tmp_path / "split")
    report = jobs.quarantine_awards(spark, odd_dir, out_dir=out)
    awards = read_table(spark, odd_dir, "awards")
    good = spark.read.parquet(f"{out}/good")
    bad = spark.read.parquet(f"{out}/quarantined")
    assert good.count() + bad.count() == awards.count() == report.count()
    assert good.join(bad, "record_id", "inner").count() == 0
    assert bad.filter(F.size("rules") == 0).count() == 0
    assert report.filter("good").count() == good.count()


def test_shards_respect_the_cap_and_round_trip(spark, sf_small, tmp_path):
    awards = read_table(spark, sf_small, "awards")
    good, _ = validate.quarantine_awards(awards, 2025)
    good = good.select("record_id", *[c for c in awards.columns if c != "record_id"])
    cap = 40_000
    out = str(tmp_path / "pub")
    summary = lake.publish_awards(good, 2025, max_bytes=cap, out_dir=out).collect()
    assert summary
    assert all(r["n_bytes"] <= cap for r in summary)
    # Shards are numbered 0, 1, ... within each source.
    by_source: dict[str, list[int]] = {}
    for r in summary:
        by_source.setdefault(r["source"], []).append(r["shard"])
    for shards in by_source.values():
        assert sorted(shards) == list(range(len(shards)))
    # Lines read back equal the rows written, per source, and no line is too long.
    quarantined = spark.read.parquet(f"{out}/quarantined_lines").count()
    written = spark.read.text(f"{out}/awards")
    assert written.count() + quarantined == good.count()
    assert sum(r["n_lines"] for r in summary) == written.count()
    sizes = written.select(F.col("source"), F.col("shard"), (F.octet_length("value") + 1).alias("b")) \
        .groupBy("source", "shard").agg(F.sum("b").alias("b")).collect()
    assert all(r["b"] <= cap for r in sizes)
    sample = written.limit(20).collect()
    for row in sample:
        rec = json.loads(row["value"])
        assert set(rec) == set(c for c in awards.columns if c != "record_id")


def test_over_long_lines_are_quarantined(spark, sf_small):
    awards = read_table(spark, sf_small, "awards").limit(200)
    planned, quarantined = jsonl.plan_shards(awards, max_bytes=1_500)
    longest = awards.select(F.max(F.octet_length(jsonl.award_line()) + 1)).first()[0]
    assert longest > 1_500
    assert quarantined.count() > 0
    assert planned.filter(F.col("n_bytes") > 1_500).count() == 0


def test_long_lines_leave_the_other_shards_full(spark, sf_small):
    awards = read_table(spark, sf_small, "awards").limit(1_000).withColumn("source", F.lit("one"))
    # Two descriptions are stretched to most of the cap.
    first = [r["record_id"] for r in awards.orderBy("record_id").limit(2).collect()]
    awards = awards.withColumn("grant_description", F.when(F.col("record_id").isin(first), F.repeat(F.lit("x"), 190_000))
                               .otherwise(F.substring("grant_description", 1, 500)))
    planned, quarantined = jsonl.plan_shards(awards, max_bytes=200_000)
    shards = {r["shard"]: r["n_bytes"] for r in jsonl.shard_summary(planned).collect()}
    assert quarantined.count() == 0 and max(shards.values()) <= 200_000
    assert sorted(shards) == list(range(len(shards)))
    assert len(shards) <= 2 + sum(shards.values()) // 150_000


def test_shard_report_moves_no_text(spark, sf_small):
    planned, _ = jsonl.plan_shards(read_table(spark, sf_small, "awards"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(jsonl.shard_summary(planned)))
    assert moved and not any("line#" in columns for columns in moved)


def test_failing_source_writes_nothing(spark, odd_dir):
    awards = read_table(spark, odd_dir, "awards")
    summary = lake.publish_awards(awards, 2025).collect()
    failing = {r["source"] for r in validate.rule_counts(awards, 2025, by=["source"]).collect()}
    assert not ({r["source"] for r in summary} & failing)


def test_export_is_blocked_by_any_violation(spark, odd_dir, tmp_path):
    awards = read_table(spark, odd_dir, "awards")
    out = str(tmp_path / "blocked")
    report = lake.write_if_valid(awards, out, 2025).collect()
    assert report and not os.path.exists(out)
    good, _ = validate.quarantine_awards(awards, 2025)
    good = good.select(*awards.columns)
    ok_out = str(tmp_path / "written")
    assert lake.write_if_valid(good, ok_out, 2025).collect() == []
    assert spark.read.text(ok_out).count() == good.count()


def test_unparsable_payloads_are_quarantined(spark, tmp_path):
    # Made-up payloads: one whole, one truncated on landing.
    rows = [(1, "nasa", "u1", '{"hits":{"hits":[{"_source":{"grant_number":"A"}}]}}', None),
            (2, "nasa", "u2", '{"hits":{"hits":[{"_sour', None)]
    payloads = spark.createDataFrame(rows, "payload_id long, source string, url string, body string, "
                                           "fetched_at timestamp")
    from grantlake.sources import payloads as pl
    assert [r["payload_id"] for r in pl.payload_records(payloads).collect()] == [1]
    bad = pl.payload_quarantine(payloads).collect()
    assert [(r["payload_id"], r["reason"]) for r in bad] == [(2, "unparsable")]


def test_lake_write_round_trip(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "lake")
    built = jobs.build_award_lake(spark, sf_tiny)
    written = jobs.build_award_lake(spark, sf_tiny, out_dir=out)
    cols = ["grant_id", "good"]
    assert sorted(map(tuple, written.select(cols).collect())) == sorted(map(tuple, built.select(cols).collect()))
    assert {r["source"] for r in written.select("source").distinct().collect()} == \
        {r["source"] for r in built.select("source").distinct().collect()}


def test_json_array_export_round_trip(spark, sf_small, tmp_path):
    awards = read_table(spark, sf_small, "awards").drop("record_id")
    out = str(tmp_path / "arrays")
    jsonl.write_awards(awards, out, fmt="json", max_bytes=200_000)
    back = spark.read.option("multiLine", "true").json(f"{out}/shard=*")
    too_long = spark.read.text(f"{out}/_too_long").count()
    assert back.count() + too_long == awards.count()
    assert spark.read.text(f"{out}/shard=*").count() > 1
    assert set(back.columns) <= set(awards.columns)


def test_a_failed_run_leaves_the_earlier_shards(spark, tmp_path):
    (tmp_path / "pub").mkdir()
    out = str(tmp_path / "pub" / "awards")
    lines = spark.createDataFrame([("a", 0, "one"), ("a", 1, "two"), ("b", 0, "three")], "source string, shard int, line string")

    def written():
        return sorted(r["value"] for r in spark.read.text(out).collect())

    failing = lines.withColumn("line", F.when(F.col("source") == "b", F.raise_error(F.lit("made up for the test"))).otherwise("new"))
    with pytest.raises(Exception, match="made up for the test"):
        jsonl.write_shards(failing, out)
    assert os.listdir(tmp_path / "pub") == []

    jsonl.write_shards(lines, out)
    assert written() == ["one", "three", "two"]
    with pytest.raises(Exception, match="made up for the test"):
        jsonl.write_shards(failing, out)
    assert written() == ["one", "three", "two"]
    assert os.listdir(tmp_path / "pub") == ["awards"]

    jsonl.write_shards(lines.where("source = 'a'"), out)
    assert written() == ["one", "two"]
    # The shards that were replaced are kept beside the new ones, out of readers' sight.
    kept = [name for name in os.listdir(tmp_path / "pub") if name != "awards"]
    assert len(kept) == 1 and kept[0].startswith("_awards-")
