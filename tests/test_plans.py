"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from grantlake.plans import jobs, lake
from tests.frames import plan_text


def test_first_row_per_key_limits_before_the_shuffle(spark, sf_small):
    plan = plan_text(jobs.clean_nih_batches(spark, sf_small))
    head = plan.split("\n\n")[0]
    # Reading the tree bottom-up: a partial group limit sits below the exchange.
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")
    assert "Partial" in plan


def test_rate_tables_are_broadcast(spark, sf_small):
    for job in (jobs.convert_currency_asof, jobs.convert_currency_interpolated):
        assert "BroadcastHashJoin" in plan_text(job(spark, sf_small))


def test_native_reports_stay_in_the_jvm_and_prune_columns(spark, sf_small):
    for job in (jobs.award_totals_by_program_year, jobs.validate_all, jobs.count_by_year, jobs.daily_counts,
                jobs.convert_currency_asof):
        plan = plan_text(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
    plan = plan_text(jobs.award_totals_by_program_year(spark, sf_small))
    assert "named_participants" not in plan and "raw_source_data" not in plan


def test_page_parsing_is_the_only_python_stage_of_page_text(spark, sf_small):
    plan = plan_text(jobs.page_text(spark, sf_small))
    assert "MapInArrow" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_latest_fetch_is_skew_safe_and_not_broadcast(spark, sf_small):
    plan = plan_text(jobs.latest_pages(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan


def test_lake_parses_each_page_table_once(spark, sf_tiny, monkeypatch):
    saved = []
    real = lake.save
    monkeypatch.setattr(lake, "save", lambda frame, name: saved.append(plan_text(frame)) or real(frame, name))
    plan = plan_text(lake.union_batches(lake.adapter_outputs(spark, sf_tiny)))
    assert [text.split("\n\n")[0].count("MapInArrow") for text in saved] == [1, 1]
    assert "MapInArrow" not in plan.split("\n\n")[0]
