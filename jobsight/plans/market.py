"""The job market as the crawl feed shows it: its size, its trends, and postings like each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.operators import feed as FD
from jobsight.operators import forecast
from jobsight.operators.closing import time_to_close as open_shares
from jobsight.operators.feed import utc_day
from jobsight.operators.similar import similar_postings as find_similar
from jobsight.session import store, work_dir
from jobsight.sources.sinks import read_table, write_table
from jobsight.sources.tables import read_feed


def open_postings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many postings were open on each day, and how many were first and last seen on it.

    A posting is open from the day of its first crawl to that of its last.  Each
    posting is reduced to these two days; after that only a row per day is left.
    """
    crawls = read_feed(spark, tables_dir).where(F.col("scraped_at").isNotNull())
    spans = crawls.groupBy("posting_ref").agg(F.min(utc_day("scraped_at")).alias("first"), F.max(utc_day("scraped_at")).alias("last"))
    ends = spans.selectExpr("first as day", "1 as up", "0 as down").union(spans.selectExpr("last", "0", "1"))
    seen = ends.groupBy("day").agg(F.sum("up").alias("opened"), F.sum("down").alias("last_seen"))
    days = seen.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    counts = days.join(seen, "day", "left").fillna(0, ["opened", "last_seen"])
    so_far = Window.orderBy("day")
    still_open = F.sum("opened").over(so_far) - F.sum("last_seen").over(so_far) + F.col("last_seen")
    return counts.select("day", still_open.alias("open"), "opened", "last_seen")


def skill_trend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills rise and fall: the change of their share of mentions from month to month."""
    return FD.monthly_skill_changes(FD.distinct_events(read_feed(spark, tables_dir)))


def similar_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five postings that ask for the most similar skills, for every crawled posting."""
    return find_similar(FD.current_postings(FD.distinct_events(read_feed(spark, tables_dir))))


def time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which jobs are hard to fill: the share of postings per title still open after some days."""
    return open_shares(read_feed(spark, tables_dir))


def forecast_skill_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New postings that will ask for each skill in the coming four weeks, beside forecasts of the last four.

    ``out_dir/forecasts`` keeps the result and ``out_dir/errors`` its error on past weeks
    next to that of repeating the latest mean.
    """
    root = (out_dir or work_dir(spark, "forecast-skill-demand")).rstrip("/")
    new = store(forecast.new_postings(read_feed(spark, tables_dir)), "new-postings")
    write_table(forecast.forecast_demand(new), f"{root}/forecasts")
    forecasts = read_table(spark, f"{root}/forecasts")
    write_table(forecast.forecast_errors(forecasts), f"{root}/errors")
    return forecasts.select("Skills", "week", "demand", "forecast")


#: Every day compared with every posting's first and last day.
OPEN_POSTINGS_SQL = """
WITH spans AS (
  SELECT posting_ref, min(CAST(scraped_at AS DATE)) AS first, max(CAST(scraped_at AS DATE)) AS last
  FROM posting_feed WHERE scraped_at IS NOT NULL GROUP BY posting_ref
), days AS (
  SELECT CAST(unnest(generate_series(min(first), max(last), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT day, count(*) FILTER (first <= day AND last >= day), count(*) FILTER (first = day), count(*) FILTER (last = day)
FROM days, spans GROUP BY day
"""
