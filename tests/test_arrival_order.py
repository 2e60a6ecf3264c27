"""Streaming jobs give the same tables in whatever order crawl files arrive, and batches only add to stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from jobsight.plans import exports
from jobsight.schema import POSTING_FIELDS
from conftest import data_dir

HEADER = ",".join(POSTING_FIELDS)


def _lines(spark, *lines, name="a.csv"):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate((HEADER, *lines), 1)], "file_name string, line_no bigint, line string")


def _tables(spark, folder, posting, crawled):
    spark.createDataFrame([(posting,) * 8], ", ".join(f"`{f}` string" for f in POSTING_FIELDS)).write.parquet(f"{folder}/postings.parquet")
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "posting_feed.parquet")).limit(1)
    feed.withColumns({f: F.lit(crawled) for f in POSTING_FIELDS}).write.parquet(f"{folder}/posting_feed.parquet")
    return str(folder)


def test_a_second_batch_adds_to_the_stored_table(spark, tmp_path):
    first, second = _tables(spark, tmp_path / "1", "old", "new"), _tables(spark, tmp_path / "2", "ignored", "newer")
    for _ in range(2):
        for tables in (first, second):
            table = exports.incremental_clean_append(spark, tables, out_dir=str(tmp_path / "out"))
    assert sorted(r.Title for r in table.collect()) == ["new", "newer", "old"]


def test_cohorts_without_any_parsable_year(spark, tmp_path):
    tables = _tables(spark, tmp_path / "t", "no number", "x")
    assert exports.cohort_export(spark, tables, out_dir=str(tmp_path / "out")).count() == 0
