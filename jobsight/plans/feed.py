"""Batch jobs over the crawl feed (``posting_feed``) of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.years import parse_years
from jobsight.operators import feed as FD
from jobsight.operators import modeling
from jobsight.operators.cleaning import clean_postings
from jobsight.session import materialize
from jobsight.sources.tables import read_feed, read_postings


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crawl events: each redelivered event once."""
    return FD.distinct_events(read_feed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received over an hour after their crawl, or before it."""
    return FD.late_arrivals(events(spark, tables_dir))


def daily_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl day: first-seen postings, re-crawls and distinct employers."""
    return FD.daily_new_postings(events(spark, tables_dir))


def posting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per re-crawled posting and the fields that changed."""
    return FD.posting_revisions(events(spark, tables_dir))


def first_seen_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each employer first appears in the feed, by event time."""
    return FD.first_seen_companies(events(spark, tables_dir))


def daily_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned skill tokens per crawl day."""
    return FD.daily_top_skills(events(spark, tables_dir))


def skill_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill-token mentions per crawl month, to see which skills rise or fall."""
    return FD.monthly_skill_mentions(events(spark, tables_dir))


def score_feed_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the title-code regression fitted on postings to the feed's parsed years."""
    clean = materialize(clean_postings(read_postings(spark, tables_dir)))
    fit = modeling.regress_code_on_years(modeling.split_postings(clean), clean, "Title", "TitleID").fit
    scored_rows = (
        events(spark, tables_dir)
        .select("event_id", "posting_ref", parse_years("YearsExp").alias("YearsExp"))
        .where(F.col("YearsExp").isNotNull())
    )
    return modeling.score_line(scored_rows, fit, "YearsExp")
