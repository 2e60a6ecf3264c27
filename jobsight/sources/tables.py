"""Readers for the postings tables.

A folder of tables holds ``postings`` (one row per exported posting),
``posting_feed`` (crawl events in arrival order) and ``posting_lines`` (raw text
lines of export files), each as Parquet.  Readers only bind names; filters and
projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.schema import POSTING_FIELDS, require_columns

FEED_KEY_COLUMNS = ["event_id", "posting_ref", "scraped_at", "received_at", "source_file"]
FEED_COLUMNS = FEED_KEY_COLUMNS + POSTING_FIELDS
LINE_COLUMNS = ["file_name", "line_no", "line"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings table with its eight text fields, validated by name."""
    df = spark.read.parquet(table_path(tables_dir, "postings"))
    return require_columns(df, POSTING_FIELDS, "postings").select(*POSTING_FIELDS)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl feed as a batch table."""
    df = spark.read.parquet(table_path(tables_dir, "posting_feed"))
    return require_columns(df, FEED_COLUMNS, "posting_feed").select(*FEED_COLUMNS)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines: file name, 1-based line number, text."""
    df = spark.read.parquet(table_path(tables_dir, "posting_lines"))
    return require_columns(df, LINE_COLUMNS, "posting_lines").select(*LINE_COLUMNS)


def read_postings_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read postings export CSV files with Spark's CSV reader and its defaults.

    The header names the columns, every field is a nullable string, empty
    fields become NULL, short rows are padded and extra fields dropped.
    Columns are then checked and bound by name, never by position.  Extra
    reader options (``escape``, ``encoding`` ...) are passed through.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return require_columns(df, POSTING_FIELDS, path).select(*POSTING_FIELDS)
