"""Laws the reports obey on whole tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jobsight.plans import postings as P


@pytest.fixture(scope="module")
def clean_rows(spark):
    return P.clean(spark, data_dir("sf0.01")).count()


@pytest.mark.parametrize(
    "job", [P.jobs_by_company, P.jobs_by_title, P.jobs_by_location, P.jobs_by_type, P.jobs_by_level, P.jobs_by_country, P.jobs_by_experience]
)
def test_rankings_sum_to_clean_rows_with_dense_positions(spark, clean_rows, job):
    df = job(spark, data_dir("sf0.01"))
    rows = df.collect()
    assert sum(r["count"] for r in rows) == clean_rows
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))


def test_ranking_order_follows_positions(spark):
    rows = sorted(P.jobs_by_company(spark, data_dir("sf0.01")).collect(), key=lambda r: r["position"])
    keys = [(-r["count"], r["Company"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_shares_sum_to_one(spark):
    for job in (P.pie_shares, P.company_charts, P.title_chart, P.location_chart, P.skills_chart):
        totals = job(spark, data_dir("sf0.01")).groupBy("series").agg(F.sum("share").alias("s")).collect()
        assert all(abs(t["s"] - 1.0) < 1e-9 for t in totals)


def test_skill_counts_sum_to_pieces(spark):
    tables = data_dir("sf0.01")
    total = P.skill_demand(spark, tables).agg(F.sum("count")).first()[0]
    per_posting = P.skills_per_posting(spark, tables).agg(F.sum(F.col("n") * F.col("postings"))).first()[0]
    assert total == per_posting


def test_cleaning_summary_balances(spark):
    s = P.cleaning_summary(spark, data_dir("odd")).first()
    assert s["raw_rows"] == s["incomplete_rows"] + s["duplicate_rows"] + s["clean_rows"]
    assert s["clean_rows"] == s["train_rows"] + s["test_rows"]
