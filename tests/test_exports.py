"""Stored tables: reruns replace or add nothing, cohorts land one folder per year."""

import os

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from jobsight.functions.text import all_filled
from jobsight.plans import exports as X
from jobsight.schema import POSTING_FIELDS
from jobsight.sources.tables import read_feed


def test_clean_table_rerun_replaces(spark, tmp_path):
    out = str(tmp_path)
    first = rows_of(X.write_clean_table(spark, data_dir("sf0.01"), out_dir=out))
    second = rows_of(X.write_clean_table(spark, data_dir("sf0.01"), out_dir=out))
    assert first == second
    assert len(first) == len(set(first))


def test_cohorts_one_folder_per_year(spark, tmp_path):
    out = str(tmp_path)
    rows = X.cohort_export(spark, data_dir("sf0.01"), out_dir=out)
    folders = sorted(os.listdir(f"{out}/cohorts"))
    years = sorted({r["YearsExp"] for r in rows.select("YearsExp").distinct().collect()})
    assert [f for f in folders if f.startswith("YearsExp=")] == sorted(f"YearsExp={y}" for y in years)
    assert "YearsExp=__HIVE_DEFAULT_PARTITION__" not in folders
    three = spark.read.parquet(f"{out}/cohorts").where(F.col("YearsExp") == 3)
    assert three.count() == rows.where(F.col("YearsExp") == 3).count()


def test_quarantine_and_clean_are_stored_apart(spark, tmp_path):
    out = str(tmp_path)
    clean, quarantine = X.clean_with_quarantine(spark, data_dir("odd"), out_dir=out)
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "postings.parquet"))
    complete = raw.where(all_filled(POSTING_FIELDS))
    assert quarantine.count() + complete.count() == raw.count()
    assert clean.count() == complete.distinct().count()
    assert quarantine.where(F.size("missing_fields") == 0).count() == 0
