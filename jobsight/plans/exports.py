"""Jobs that store tables: the clean table, quarantine, cohort folders, appends.

Each job writes under ``out_dir``; when it is not given, a new folder for
the run is taken under the shared checkpoint folder.  Jobs return the stored
table read back, so the result is what a later reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.text import all_filled
from jobsight.operators import cleaning
from jobsight.operators.cleaning import clean_postings
from jobsight.operators.experience import parse_experience
from jobsight.operators.standard import standardize
from jobsight.schema import POSTING_FIELDS
from jobsight.session import path_exists, store, work_dir
from jobsight.sources.sinks import append_new_rows, read_table, write_table
from jobsight.sources.tables import read_feed, read_postings


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or work_dir(spark, job)).rstrip("/")


def write_clean_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean postings once (replacing any earlier version) and read them back."""
    path = f"{_out(spark, out_dir, 'clean')}/clean_postings"
    write_table(clean_postings(read_postings(spark, tables_dir)), path)
    return read_table(spark, path)


def standardize_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean postings in standard form (replacing any earlier version) and read them back.

    Spellings of one employer, title or place are merged, so that no report splits them.
    """
    path = f"{_out(spark, out_dir, 'standard')}/standard_postings"
    write_table(standardize(store(clean_postings(read_postings(spark, tables_dir)), "clean")), path)
    return read_table(spark, path)


def clean_with_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the clean table and, apart from it, the incomplete rows with their missing fields."""
    root = _out(spark, out_dir, "clean-quarantine")
    raw = read_postings(spark, tables_dir)
    write_table(clean_postings(raw), f"{root}/clean_postings")
    write_table(cleaning.quarantine_incomplete(raw), f"{root}/quarantine")
    return read_table(spark, f"{root}/clean_postings"), read_table(spark, f"{root}/quarantine")


def quarantine_incomplete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the incomplete rows with their missing fields apart from the clean table; return them."""
    return clean_with_quarantine(spark, tables_dir, out_dir)[1]


def cohort_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store parsed clean postings as one folder per year (NULL years left out).

    Readers filtering on ``YearsExp`` then read only that year's folder
    (partition pruning).  Rows come back in the field order of the postings.
    """
    path = f"{_out(spark, out_dir, 'cohorts')}/cohorts"
    parsed = parse_experience(clean_postings(read_postings(spark, tables_dir)))
    rows = parsed.where(F.col("YearsExp").isNotNull())
    # Written from the input partitions, so a hot year is spread over many tasks and files.
    write_table(rows, path, partition_by=["YearsExp"])
    # Without a parsable year there are no files to take the schema from.
    return spark.read.schema(rows.schema).parquet(path).select(*POSTING_FIELDS)


def incremental_clean_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the feed's new complete rows to the stored clean table.

    The batch is the eight posting fields of every feed row (redeliveries
    included).  The postings are cleaned and stored only if ``out_dir`` has no
    clean table yet; rows it holds already stay as they are, and applying the
    same batch again adds nothing.
    """
    path = f"{_out(spark, out_dir, 'incremental')}/clean_postings"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(clean_postings(read_postings(spark, tables_dir)), path)
    batch = read_feed(spark, tables_dir).select(*POSTING_FIELDS).where(all_filled(POSTING_FIELDS))
    append_new_rows(spark, batch, path, POSTING_FIELDS)
    return read_table(spark, path)
