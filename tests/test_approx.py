"""Approximate answers checked against exact counts on the same rows."""

import collections
import math

from pyspark.sql import functions as F

from conftest import data_dir
from jobsight.functions.skills import skill_tokens
from jobsight.operators.approx import heavy_hitters
from jobsight.plans import postings as P


def _exact_tokens(spark, tables):
    clean = P.clean(spark, tables)
    return collections.Counter(r["t"] for r in clean.select(F.explode(skill_tokens("Skills")).alias("t")).collect())


def test_heavy_hitters_guarantees(spark):
    tables = data_dir("sf0.01")
    exact = _exact_tokens(spark, tables)
    n = sum(exact.values())
    got = {r["Skills"]: r["estimate"] for r in P.approx_top_skills(spark, tables).collect()}
    for token, count in exact.items():
        if count >= 0.01 * n:
            assert token in got
    for token, est in got.items():
        assert exact[token] >= 0.005 * n
        assert abs(est - exact[token]) <= 0.001 * n


def test_heavy_hitters_with_few_tracked_tokens_stay_within_bound(spark):
    # made-up skewed stream: one hot token, a tail of rare ones, spread over partitions
    rows = [("hot",)] * 3000 + [(f"t{i % 997}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "s string").repartition(7)
    tracked = 200
    got = {r["s"]: r["estimate"] for r in heavy_hitters(df, "s", support=0.05, tracked=tracked).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 4 * 10000 / tracked


def test_heavy_hitters_run_without_python(spark):
    tokens = spark.createDataFrame([("a",), (None,)], "s string")
    assert "Python" not in heavy_hitters(tokens, "s")._jdf.queryExecution().toString()
    assert [tuple(r) for r in heavy_hitters(tokens, "s").collect()] == [("a", 1)]
    assert heavy_hitters(tokens.where("false"), "s").collect() == []


def test_distinct_estimates_within_five_percent(spark):
    tables = data_dir("sf0.01")
    clean = P.clean(spark, tables)
    exact = {
        "Title": clean.select("Title").distinct().count(),
        "Company": clean.select("Company").distinct().count(),
        "Location": clean.select("Location").distinct().count(),
        "Skills": len(_exact_tokens(spark, tables)),
    }
    for r in P.approx_distinct_counts(spark, tables).collect():
        assert abs(r["estimate"] - exact[r["field"]]) <= 0.05 * exact[r["field"]]


def test_quantiles_meet_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    years = sorted(r[0] for r in P.parsed(spark, tables).where(F.col("YearsExp").isNotNull()).select("YearsExp").collect())
    n = len(years)
    for r in P.approx_experience_quantiles(spark, tables).collect():
        v, q = r["value"], r["q"]
        below = sum(1 for y in years if y < v) / n
        at_most = sum(1 for y in years if y <= v) / n
        assert below <= q + 0.01 and at_most >= q - 0.01


def test_sample_is_reproducible_and_sized(spark):
    tables = data_dir("sf0.01")
    clean_rows = P.clean(spark, tables).count()
    a = {tuple(r) for r in P.sample_postings(spark, tables).collect()}
    b = {tuple(r) for r in P.sample_postings(spark, tables).repartition(5).collect()}
    assert a == b
    mean = 0.01 * clean_rows
    assert abs(len(a) - mean) <= 4 * math.sqrt(clean_rows * 0.01 * 0.99)
    other = {tuple(r) for r in P.sample_postings(spark, tables, seed=8).collect()}
    assert other != a


def test_row_ids_unique(spark):
    ids = P.assign_row_ids(spark, data_dir("sf0.01"))
    assert ids.select("row_id").distinct().count() == ids.count()
    assert ids.where(F.col("row_id").isNull()).count() == 0
