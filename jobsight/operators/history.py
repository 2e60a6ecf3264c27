"""The versions that a posting went through, from its crawls in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.schema import POSTING_FIELDS

MICROS_PER_MONTH = 30 * 86_400_000_000
_CRAWL = ["scraped_at", "event_id"]


def _runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Merge neighbours with equal content: per run its first crawl, its content and the sum of ``crawls``."""
    in_time = Window.partitionBy(*group).orderBy(*_CRAWL)
    changed = ~F.lag("content").over(in_time).eqNullSafe(F.col("content"))
    numbered = rows.withColumn("changed", changed.cast("bigint")).withColumn("run", F.sum("changed").over(in_time))
    first = F.min(F.struct(*_CRAWL, "content")).alias("first")
    return numbered.groupBy(*group, "run").agg(first, F.sum("crawls").alias("crawls")).select(*group, "run", "first.*", "crawls")


def posting_versions(events: DataFrame) -> DataFrame:
    """``(posting_ref, version, valid_from, valid_to, crawls, <eight fields>)`` from crawl events.

    A version is a longest run of consecutive crawls of a posting with equal content, NULL
    equal to NULL.  Crawls stand in the order of ``scraped_at`` and ``event_id``; those
    without a time are left out, and redeliveries count once.  A version holds until the
    next one begins.

    Runs are first formed per posting and month, so a posting that is crawled all the time
    is spread over its months and arrives at the second step as few rows.
    """
    timed = events.where(F.col("scraped_at").isNotNull())
    month = F.floor(F.unix_micros("scraped_at") / F.lit(MICROS_PER_MONTH))
    crawls = timed.select("posting_ref", month.alias("month"), *_CRAWL, F.struct(*POSTING_FIELDS).alias("content"), F.lit(1).cast("bigint").alias("crawls"))
    once = crawls.repartition("posting_ref", "month").dropDuplicates(["posting_ref", "month", "event_id"])
    versions = _runs(_runs(once, ["posting_ref", "month"]).drop("run", "month"), ["posting_ref"])
    until = F.lead("scraped_at").over(Window.partitionBy("posting_ref").orderBy("run"))
    return versions.select(
        "posting_ref", F.col("run").alias("version"), F.col("scraped_at").alias("valid_from"), until.alias("valid_to"), "crawls", "content.*"
    )


#: A row per version: runs are numbered by counting the crawls that differ from the one before.
POSTING_HISTORY_SQL = """
WITH crawls AS (
  SELECT DISTINCT event_id, posting_ref, scraped_at, Title, Company, Location, Type, Level, YearsExp, Country, Skills
  FROM posting_feed WHERE scraped_at IS NOT NULL
), compared AS (
  SELECT *, row(Title, Company, Location, Type, Level, YearsExp, Country, Skills) AS content,
         lag(row(Title, Company, Location, Type, Level, YearsExp, Country, Skills)) OVER w IS DISTINCT FROM
         row(Title, Company, Location, Type, Level, YearsExp, Country, Skills) OR row_number() OVER w = 1 AS changed
  FROM crawls WINDOW w AS (PARTITION BY posting_ref ORDER BY scraped_at, event_id)
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY posting_ref ORDER BY scraped_at, event_id) AS version FROM compared
), versions AS (
  SELECT posting_ref, version, min(scraped_at) AS valid_from, count(*) AS crawls, any_value(content) AS c
  FROM numbered GROUP BY posting_ref, version
)
SELECT posting_ref, version::BIGINT, valid_from,
       lead(valid_from) OVER (PARTITION BY posting_ref ORDER BY version) AS valid_to, crawls,
       c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8]
FROM versions
"""
