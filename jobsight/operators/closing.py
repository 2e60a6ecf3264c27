"""How long postings stay open, allowing for those that are still open.

A posting lasts from the day of its first crawl to that of its last.  It counts as
closed once it wasn't seen for a month; an open one is known to last at least as long
as it did so far.  The share of postings still open after some days is the Kaplan-Meier
estimate: the product, over all lengths up to it, of the share that survived each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import is_filled
from jobsight.operators.feed import latest_key, utc_day

CLOSED_AFTER_DAYS = 30


def time_to_close(events: DataFrame, closed_after: int = CLOSED_AFTER_DAYS) -> DataFrame:
    """``(Title, days, at_risk, closed, open_share)`` per title and each length of a closed posting.

    ``at_risk`` counts the title's postings that lasted ``days`` or longer, ``closed`` those
    that closed then.  Postings go by their latest title.  Redelivered events change nothing,
    and postings are counted per title and length before any window, so a title's window
    holds at most a row per day of the feed.
    """
    timed = events.where(F.col("scraped_at").isNotNull()).withColumn("day", utc_day("scraped_at"))
    postings = timed.groupBy("posting_ref").agg(
        F.max_by("Title", latest_key()).alias("Title"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    end = timed.agg(F.max("day").alias("end"))  # one row
    days = F.date_diff("last", "first")
    closed = F.date_diff("end", "last") > closed_after
    lengths = postings.where(is_filled("Title")).join(F.broadcast(end)).groupBy("Title", days.alias("days"))
    counts = lengths.agg(F.count("*").alias("postings"), F.count_if(closed).alias("closed"))
    by_days = Window.partitionBy("Title").orderBy("days")
    at_risk = F.sum("postings").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    survived = counts.withColumn("at_risk", at_risk).where("closed > 0")
    return survived.select("Title", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days).alias("open_share"))


#: Every length of a title's closed postings compared with all postings of the title.
TIME_TO_CLOSE_SQL = """
WITH timed AS (
  SELECT posting_ref, event_id, scraped_at, Title FROM posting_feed WHERE scraped_at IS NOT NULL
), titles AS (
  SELECT DISTINCT posting_ref, first_value(Title) OVER (PARTITION BY posting_ref ORDER BY scraped_at DESC, event_id DESC) AS Title FROM timed
), spans AS (
  SELECT posting_ref, max(CAST(scraped_at AS DATE)) - min(CAST(scraped_at AS DATE)) AS days,
    (SELECT max(CAST(scraped_at AS DATE)) FROM timed) - max(CAST(scraped_at AS DATE)) > 30 AS is_closed
  FROM timed GROUP BY posting_ref
), named AS (
  SELECT * FROM spans JOIN titles USING (posting_ref) WHERE Title <> ''
), lengths AS (
  SELECT Title, days, count(*) AS closed FROM named WHERE is_closed GROUP BY ALL
), risks AS (
  SELECT l.Title, l.days, l.closed, count(*) AS at_risk FROM lengths l JOIN named n ON n.Title = l.Title AND n.days >= l.days GROUP BY ALL
)
SELECT a.Title, CAST(a.days AS INT), a.at_risk, a.closed, product(1 - b.closed / b.at_risk) AS open_share
FROM risks a JOIN risks b ON a.Title = b.Title AND b.days <= a.days GROUP BY ALL
"""
