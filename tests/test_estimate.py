"""Estimated years: as good as the data allow, and never led by test rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from jobsight.operators import estimate
from jobsight.operators.cleaning import clean_postings
from jobsight.plans import models
from jobsight.sources.tables import read_postings


@pytest.fixture(scope="module")
def clean(spark):
    return clean_postings(read_postings(spark, data_dir("sf0.01"))).withColumn("test", F.pmod(F.xxhash64("Title", "Company", "Skills"), F.lit(5)) == 0)


def _ratio(rows):
    train = rows.where("not test")
    scored = estimate.estimate_years(rows.where("test"), estimate.fit_years(train))
    errors = estimate.estimate_errors(scored, train.agg(F.avg("years")).first()[0]).first()
    return errors.rmse / errors.rmse_of_mean


def test_one_field_that_decides_is_found(clean):
    for field in ("Level", "Company"):
        assert _ratio(clean.withColumn("years", F.pmod(F.hash(field), F.lit(15)))) < 0.1


def test_skills_help_and_chance_does_not_hurt(clean):
    planning = F.when(F.lower("Skills").contains("planning"), 10).otherwise(0)
    assert _ratio(clean.withColumn("years", planning)) < 0.9
    assert _ratio(clean.withColumn("years", F.pmod(F.xxhash64(*clean.columns), F.lit(15)).cast("int"))) < 1.01


def test_job_reports_both_errors_and_ignores_test_rows(spark, tmp_path):
    found = models.predict_experience(spark, data_dir("sf0.01"), str(tmp_path / "a"))
    errors = spark.read.parquet(str(tmp_path / "a" / "errors")).first()
    assert errors.postings > 1000 and errors.rmse <= 1.05 * errors.rmse_of_mean
    assert found.where("predicted_years is null or isnan(predicted_years) or not (is_test or years is null)").isEmpty()
    split = models.split_postings(spark, data_dir("sf0.01"))
    assert found.count() == split.withColumn("y", models.parse_years("YearsExp")).where("not is_train or y is null").count()


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([("a",) * 8], ", ".join(f"`{c}` string" for c in [*models.POSTING_FIELDS])).withColumn("years", F.lit(None).cast("int"))
    assert estimate.fit_years(rows) is None
    assert estimate.estimate_years(rows, None).first().predicted_years is None
    one = estimate.fit_years(rows.withColumn("years", F.lit(3)))
    assert rows_of(estimate.estimate_years(rows, one).select("predicted_years")) == [(3.0,)]
