"""Physical-plan properties the jobs rely on to scale."""

import pytest

from dunning.plans import jobs
from dunning.plans.contact_summary import summarise_contacts
from dunning.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["contact_summary", "attach_contacts", "eligible_portfolio",
                                  "ageing_status_by_campaign", "roll_rate_matrix",
                                  "arrears_streak", "daily_ageing_trend"])
def test_no_python_no_cartesian_no_global_window(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, f"{name}: {bad} in plan"


def test_summary_aggregates_before_the_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lazy = summarise_contacts(read_table(spark, root, "contact_log"),
                              read_table(spark, root, "response_map"))
    text = _plan(lazy)
    assert "Window" not in text
    assert "partial_min" in text and "partial_count" in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = jobs.newly_overdue_candidates(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(extract_name,CARTERA_20250715_CORREGIDO.XLSX)" in text
    assert "EqualTo(campaign,MORA 0 CR)" in text and "GreaterThan(age_today,0)" in text
    narrow = jobs.contact_load_lag(spark, f"{data_dir}/sf0.001")
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<contact_date:string,channel:string,loaded_at:timestamp_ntz>" in plan


def test_per_group_sample_limits_before_the_shuffle(spark, data_dir):
    from dunning.plans.monitoring import sample_per_group
    df = read_table(spark, f"{data_dir}/sf0.001", "account_snapshots")
    text = _plan(sample_per_group(df, "assignee", 5, 7, ["member_id", "assignee"]))
    assert "WindowGroupLimit" in text and "Partial" in text
