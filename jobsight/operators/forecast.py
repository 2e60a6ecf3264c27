"""Demand for each skill in the coming weeks, and how good such forecasts were in past ones.

A forecast goes on from the mean of the last four weeks along the token's trend.  The
trend is a line through up to twelve weeks, shrunk by its own uncertainty: noise around
a level gives the level, a steady rise is followed in full.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import skill_tokens
from jobsight.operators.feed import utc_day

AHEAD = 4  # weeks to forecast, and past weeks to test on
RECENT = 4  # weeks whose mean is the level
TREND_WEEKS = 12  # weeks at most that a trend is drawn through
DOUBT = 9.0  # a slope under three standard errors counts as none
FREQUENT = 5  # new postings a week from which a token's forecasts are judged


def new_postings(events: DataFrame) -> DataFrame:
    """``(week, Skills)`` of every posting's first crawl; ``week`` is its Monday (UTC)."""
    timed = events.where(F.col("scraped_at").isNotNull())
    first = timed.groupBy("posting_ref").agg(
        F.min("scraped_at").alias("at"), F.min_by("Skills", F.struct("scraped_at", "event_id")).alias("Skills")
    )
    return first.select(F.trunc(utc_day("at"), "week").alias("week"), "Skills")


def _sums(last: int) -> Column:
    """Sums over the weeks up to number ``last`` that a line through them needs; absent weeks count as 0."""
    age = F.lit(last) - F.col("number")
    total = lambda value, weeks: F.sum(F.when(age.between(0, weeks - 1), value).otherwise(0.0))
    y = F.col("count").cast("double")
    return F.struct(
        (total(y, RECENT) / RECENT).alias("level"),
        total(y, TREND_WEEKS).alias("y"),
        total(y * age, TREND_WEEKS).alias("age_y"),
        total(y * y, TREND_WEEKS).alias("yy"),
    )


def _trend(sums: str, last: int) -> Column:
    """Slope a week, less its doubt."""
    weeks = min(last + 1, TREND_WEEKS)
    spread = weeks * (weeks * weeks - 1) / 12
    y = F.col(f"{sums}.y")
    slope = (y * ((weeks - 1) / 2) - F.col(f"{sums}.age_y")) / spread
    noise = F.greatest(F.col(f"{sums}.yy") - y * y / weeks - slope * slope * spread, F.lit(0.0)) / ((weeks - 2) * spread)
    return F.when(slope * slope > DOUBT * noise, slope - DOUBT * noise / slope).otherwise(0.0)


def forecast_demand(new: DataFrame) -> DataFrame:
    """``(Skills, week, demand, forecast, repeated_mean, frequent)``: eight weeks per token.

    ``new`` is read twice.  Only whole weeks count, those strictly between the first and the
    last of ``new``.  The last four of them are forecast from the weeks before, the next
    four, whose demand is NULL, from all.  Fewer than eight whole weeks give no rows.  ``repeated_mean``
    is the plain alternative: the mean of the four weeks before.  ``frequent`` marks tokens
    with enough earlier demand to judge a forecast by.
    """
    first, last = new.agg(F.min("week"), F.max("week")).first()
    whole = 0 if first is None else (last - first).days // 7 - 1
    weeks = max(whole, 2 * AHEAD)
    token = F.explode(F.array_distinct(skill_tokens("Skills", trim=True))).alias("Skills")
    number = (F.date_diff("week", F.lit(first).cast("date")) / 7 - 1).cast("int")
    counts = new.select(number.alias("number"), token).groupBy("Skills", "number").count()
    counts = counts.where(F.col("number").between(0, weeks - 1) & F.lit(whole == weeks))
    tested, known = weeks - 1 - AHEAD, weeks - 1  # last week that each forecast may use
    actual = [F.sum(F.when(F.col("number") == tested + h, F.col("count")).otherwise(0)).alias(f"week_{h}") for h in range(1, AHEAD + 1)]
    earlier = F.sum(F.when(F.col("number") <= tested, F.col("count")).otherwise(0))
    series = counts.groupBy("Skills").agg(
        _sums(tested).alias("before"), _sums(known).alias("now"), *actual, (earlier >= FREQUENT * (tested + 1)).alias("frequent")
    )
    series = series.withColumns({"before_trend": _trend("before", tested), "now_trend": _trend("now", known)})

    def week(sums: str, last: int, h: int, demand: Column) -> Column:
        level = F.col(f"{sums}.level")
        monday = None if first is None else first + timedelta(weeks=last + 1 + h)
        return F.struct(
            F.lit(monday).cast("date").alias("week"),
            demand.cast("bigint").alias("demand"),
            F.greatest(level + F.col(f"{sums}_trend") * (h + (RECENT - 1) / 2), F.lit(0.0)).alias("forecast"),
            level.alias("repeated_mean"),
        )

    ahead = range(1, AHEAD + 1)
    rows = [week("before", tested, h, F.col(f"week_{h}")) for h in ahead] + [week("now", known, h, F.lit(None)) for h in ahead]
    return series.select("Skills", "frequent", F.inline(F.array(*rows))).select("Skills", "week", "demand", "forecast", "repeated_mean", "frequent")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Summed absolute error on the test weeks, next to that of the repeated mean, over frequent tokens."""
    error = lambda guess: F.coalesce(F.sum(F.abs(F.col("demand") - F.col(guess))), F.lit(0.0))
    return forecasts.where("demand is not null and frequent").agg(
        F.count_distinct("Skills").alias("tokens"), error("forecast").alias("forecast_error"), error("repeated_mean").alias("repeated_mean_error")
    )
