"""Model fixtures with known answers, and the laws the fitted models obey."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jobsight.operators import modeling
from jobsight.plans import models as M


def test_line_fit_recovers_slope_and_intercept(spark):
    rows = spark.createDataFrame([(x, 2.0 * x + 1.0) for x in range(10)], "x int, y double")
    fit = modeling.fit_line(rows, "x", "y").first()
    assert abs(fit["slope"] - 2.0) < 1e-9
    assert abs(fit["intercept"] - 1.0) < 1e-9
    assert fit["n_train"] == 10


def test_constant_feature_gives_zero_slope_and_mean(spark):
    rows = spark.createDataFrame([(3, 1.0), (3, 5.0), (3, 6.0), (None, 100.0)], "x int, y double")
    fit = modeling.fit_line(rows, "x", "y").first()
    assert fit["slope"] == 0.0
    assert abs(fit["intercept"] - 4.0) < 1e-12
    assert fit["n_train"] == 3


def test_rounding_is_half_up(spark):
    fit = spark.createDataFrame([(-2.5, 2.5, 7)], "slope double, intercept double, n_train bigint")
    row = modeling.formula_row(fit, "Title").first()
    assert (row["slope_rounded"], row["intercept_rounded"]) == (-2, 3)
    assert row["formula"] == "y = -2 * YearsExp + 3"


def test_two_groups_give_their_means(spark):
    rows = spark.createDataFrame([(x,) for x in (0, 1, 2, 100, 101, 102)], "x int")
    fit = modeling.fit_kmeans_1d(rows, "x", 2)
    assert [round(c, 9) for c in fit.centers] == [1.0, 101.0]
    assigned = fit.assign(rows).orderBy("x").collect()
    assert [r["Predicted"] for r in assigned] == [0, 0, 0, 1, 1, 1]


def test_k_below_two_is_an_error(spark):
    rows = spark.createDataFrame([(1,), (1,)], "x int")
    with pytest.raises(ValueError):
        modeling.fit_kmeans_1d(rows, "x", 1)


def test_nearest_centre_ties_go_to_lower_cluster(spark):
    clustering = modeling.OneDimClustering("x", [0.0, 2.0], None)
    row = spark.createDataFrame([(1,)], "x int").select(clustering.cluster_of(F.col("x")).alias("c")).first()
    assert row["c"] == 0


@pytest.mark.parametrize("job,feature", [(M.cluster_title, "TitleID"), (M.cluster_company, "CompanyID"), (M.cluster_experience, "YearsExp")])
def test_clusters_are_nearest_and_centres_are_means(spark, job, feature):
    out = job(spark, data_dir("sf0.01"))
    centres = sorted({(r["Predicted"], r["center"]) for r in out.select("Predicted", "center").distinct().collect()})
    numbers = [c for _, c in centres]
    assert numbers == sorted(numbers)
    stats = out.groupBy("Predicted", "center").agg(F.avg(feature).alias("m"), F.min(feature).alias("lo"), F.max(feature).alias("hi")).collect()
    for r in stats:
        assert abs(r["m"] - r["center"]) <= 1e-4
        # every member is at least as close to its own centre as to any other
        for value in (r["lo"], r["hi"]):
            own = abs(value - r["center"])
            assert all(own <= abs(value - c) + 1e-9 for c in numbers)


def test_centres_sizes_sum_to_training_rows(spark):
    tables = data_dir("sf0.01")
    centres = M.kmeans_centers(spark, tables)
    k = M.clustering_inputs(M._clean(spark, tables)).k
    n_train = M.cluster_experience(spark, tables).count()
    for model in ("title", "company", "experience"):
        part = centres.where(F.col("model") == model).collect()
        assert 1 <= len(part) <= k
        assert sum(r["size"] for r in part) == n_train


def test_split_is_disjoint_complete_and_partition_free(spark):
    tables = data_dir("sf0.01")
    split = M.split_postings(spark, tables)
    again = M.split_postings(spark, tables).repartition(3)
    a = {tuple(r) for r in split.collect()}
    b = {tuple(r) for r in again.collect()}
    assert a == b
    share = sum(1 for r in a if r[-1]) / len(a)
    assert 0.75 < share < 0.85


def test_codes_are_dense_from_zero(spark):
    codes = M.category_codes(spark, data_dir("sf0.01"))
    for field in ("Title", "Company"):
        got = sorted((r["value"], r["code"]) for r in codes.where(F.col("field") == field).collect())
        assert [c for _, c in got] == list(range(len(got)))


def test_cluster_quality_reports_three_models(spark):
    q = {r["model"]: r for r in M.cluster_quality(spark, data_dir("sf0.01")).collect()}
    assert set(q) == {"title", "company", "experience"}
    for r in q.values():
        assert r["wssse"] >= 0
        assert -1.0 <= r["silhouette"] <= 1.0


def test_prediction_report_holds_formulas_scored_postings_and_centres(spark, tables):
    report = M.prediction_report(spark, tables).collect()
    assert {(r.section, r.model) for r in report} == {
        *((s, m) for s in ("regression", "scored") for m in ("Title", "Company")), ("kmeans", "title"), ("kmeans", "company")
    }
    for field, job in {"Title": M.regress_title, "Company": M.regress_company}.items():
        scored = sorted((r.value, r.years or 0, r.code, round(r.prediction, 6)) for r in report if (r.section, r.model) == ("scored", field))
        expected = [(r[field], r.YearsExp or 0, r[f"{field}ID"], round(r.prediction, 6)) for r in job(spark, tables).collect()]
        assert scored == sorted(expected)
        summary = next(r for r in report if (r.section, r.model) == ("regression", field))
        assert summary.n_test == len(scored)
        assert summary.rmse == pytest.approx((sum((c - p) ** 2 for _, _, c, p in scored) / len(scored)) ** 0.5, rel=1e-6)
