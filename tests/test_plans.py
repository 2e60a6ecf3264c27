"""Physical plans: work stays in the JVM, filters reach the scan, top-k and per-group limits run map-side."""

import pytest

from conftest import data_dir
from jobsight.plans import feed as FD
from jobsight.plans import postings as P


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [P.clean_postings, P.jobs_by_named_company, P.skill_demand_trimmed, P.skill_pairs, P.skill_token_quality, P.bar_series, P.experience_cohorts, FD.posting_revisions],
)
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = P.clean_postings(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Title), Not(EqualTo(Title,))" in text


def test_projection_is_pruned_for_feed_reports(spark):
    df = FD.late_arrivals(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:bigint,posting_ref:string,scraped_at:timestamp,received_at:timestamp" in text


def test_top_k_uses_take_ordered(spark):
    plan = plan_of(P.jobs_by_named_company(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_per_year_preview_limits_before_the_shuffle(spark):
    plan = plan_of(P.experience_cohorts(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_full_rankings_avoid_single_partition_windows(spark):
    df = P.jobs_by_company(spark, data_dir("sf0.001"))
    final = df._jdf.queryExecution().executedPlan().toString()
    # The only window left numbers partitions (one row per partition), never the keys.
    for line in final.splitlines():
        if "Window [" in line:
            assert "_pid" in line
