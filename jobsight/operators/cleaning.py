"""Cleaning: complete rows, whole-row deduplication, quarantine and accounting.

A posting is complete when all eight fields are non-NULL and not the empty
string; white space and the text ``null`` count as filled.  The clean table is
the distinct complete rows, compared exactly.  Deduplication is one hash
aggregate over the eight fields with a map-side partial step, so a row repeated
millions of times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.sampling import is_train_row
from jobsight.functions.text import all_filled, is_filled
from jobsight.functions.years import parse_years
from jobsight.schema import POSTING_FIELDS, postings_view


def complete_rows(postings: DataFrame, fields: list[str] = POSTING_FIELDS) -> DataFrame:
    """Rows whose required fields are all filled; one filter, pushed into the scan."""
    return postings.where(all_filled(fields))


def clean_postings(postings: DataFrame) -> DataFrame:
    """Drop incomplete rows, then exact whole-row repeats.

    Never project before this step: deduplication needs all eight fields.
    """
    return complete_rows(postings_view(postings)).distinct()


def missing_fields(fields: list[str] = POSTING_FIELDS) -> Column:
    """Array of the names of the fields that are NULL or empty, in field order."""
    flagged = F.array(*[F.when(~is_filled(f), F.lit(f)) for f in fields])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_incomplete(postings: DataFrame) -> DataFrame:
    """Every incomplete row (repeats kept) with the names of its missing fields."""
    view = postings_view(postings)
    return view.where(~all_filled(POSTING_FIELDS)).withColumn("missing_fields", missing_fields())


def exact_duplicates(postings: DataFrame) -> DataFrame:
    """Complete rows that occur more than once, with their number of copies."""
    counted = complete_rows(postings_view(postings)).groupBy(*POSTING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def cleaning_summary(postings: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Row counts from raw export to model inputs, in one aggregation pass.

    Incomplete rows are folded into a single group (their fields are blanked),
    so only complete rows travel through the deduplicating shuffle.
    """
    view = postings_view(postings)
    complete = all_filled(POSTING_FIELDS)
    keyed = view.select(
        complete.alias("_complete"),
        *[F.when(complete, F.col(f)).alias(f) for f in POSTING_FIELDS],
    )
    groups = keyed.groupBy("_complete", *POSTING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    flags = groups.select(
        "_complete",
        "_n",
        F.when(F.col("_complete"), parse_years("YearsExp").isNull()).alias("_null_year"),
        F.when(F.col("_complete"), is_train_row(POSTING_FIELDS, seed, train_percent)).alias("_train"),
    )
    c = F.col("_complete")
    totals = flags.agg(
        F.sum("_n").alias("raw_rows"),
        F.sum(F.when(~c, F.col("_n")).otherwise(0)).alias("incomplete_rows"),
        F.sum(F.when(c, F.col("_n") - 1).otherwise(0)).alias("duplicate_rows"),
        F.count(F.when(c, True)).alias("clean_rows"),
        F.count(F.when(c & F.col("_null_year"), True)).alias("null_years"),
        F.count(F.when(c & F.col("_train"), True)).alias("train_rows"),
        F.count(F.when(c & ~F.col("_train"), True)).alias("test_rows"),
    )
    return totals.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in totals.columns])
