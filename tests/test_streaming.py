"""Incremental loads equal the batch job and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantlake.adapters import payload_funders as api
from grantlake.operators.dedupe import current_awards
from grantlake.plans import lake
from grantlake.sources.tables import read_table
from grantlake.streaming.incremental import current_view, incremental_load
from tests.frames import assert_same_rows


def test_incremental_equals_batch(spark, sf_small, tmp_path):
    payloads = read_table(spark, sf_small, "payloads").filter(F.col("source") == "nasa")
    landing = tmp_path / "landing"
    # Land the payloads as three successive fetch runs.
    runs = 0
    for i in range(3):
        run = payloads.filter(F.pmod(F.col("payload_id"), F.lit(3)) == i)
        runs += run.count() > 0
        run.coalesce(1).write.parquet(str(landing / f"run={i}"))
    out = str(tmp_path / "lake")
    ckpt = str(tmp_path / "ckpt")

    def adapter(batch):
        return lake.with_record_ids(api.awards_nasa(batch))

    query = incremental_load(spark, str(landing / "*"), payloads.schema, adapter, out,
                             checkpoint_location=ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    streamed = current_view(spark, out)
    batch = current_awards(adapter(payloads))
    cols = ["grant_id", "_crawled_at", "award_amount", "grant_start_date", "pi_name"]
    assert_same_rows(streamed.select(cols).collect(), batch.select(cols).collect())
    assert spark.read.parquet(out).select("_load_batch").distinct().count() == runs

    # Re-running with the same checkpoint finds nothing new.
    before = spark.read.parquet(out).count()
    incremental_load(spark, str(landing / "*"), payloads.schema, adapter, out,
                     checkpoint_location=ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == before


def test_new_landings_load_without_gap_or_overlap(spark, sf_small, tmp_path):
    payloads = read_table(spark, sf_small, "payloads").filter(F.col("source") == "czi")
    landing = tmp_path / "landing"
    out, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")

    def adapter(batch):
        return lake.with_record_ids(api.awards_czi(batch))

    first = payloads.filter(F.col("payload_id") % 2 == 0)
    second = payloads.filter(F.col("payload_id") % 2 == 1)
    first.coalesce(1).write.parquet(str(landing / "run=0"))
    incremental_load(spark, str(landing / "*"), payloads.schema, adapter, out,
                     checkpoint_location=ckpt).awaitTermination()
    batches_before = spark.read.parquet(out).select("_load_batch").distinct().count()
    second.coalesce(1).write.parquet(str(landing / "run=1"))
    incremental_load(spark, str(landing / "*"), payloads.schema, adapter, out,
                     checkpoint_location=ckpt).awaitTermination()
    loaded = spark.read.parquet(out)
    assert loaded.select("_load_batch").distinct().count() == batches_before + 1
    # Each landed record was loaded exactly once across the two runs.
    assert loaded.count() == adapter(first).count() + adapter(second).count()
    cols = ["grant_id", "award_amount", "recipient_org_name"]
    assert_same_rows(current_view(spark, out).select(cols).collect(),
                     current_awards(adapter(payloads)).select(cols).collect())
