"""Experience reports over parsed postings.

``parse_experience`` replaces the ``YearsExp`` text by its integer lower bound;
rows that become equal are all kept.  Cohorts are produced in one pass with a
window partitioned by year (one task per year, streaming through sorted
rows), never one scan per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.years import parse_years
from jobsight.operators.ranking import by_count_then_key, count_by, with_position
from jobsight.schema import POSTING_FIELDS, require_columns

YEARS = "YearsExp"


def parse_experience(clean: DataFrame) -> DataFrame:
    """The rows with ``YearsExp`` as int: 'null' gives 0, unparsable text NULL."""
    require_columns(clean, [YEARS])
    return clean.withColumn(YEARS, parse_years(YEARS))


def jobs_by_experience(parsed: DataFrame) -> DataFrame:
    """``(position, YearsExp, count)`` in year order, NULL year first."""
    counts = count_by(parsed, YEARS)
    ranked = with_position(counts, [F.col(YEARS).asc_nulls_first()])
    return ranked.select(F.col("position").cast("bigint"), YEARS, "count")


def experience_cohorts(parsed: DataFrame, size: int = 20) -> DataFrame:
    """The first ``size`` rows of every non-NULL year, ordered by the other fields.

    A hot year is split across the sort of its own task only; the per-year
    top-``size`` keeps at most ``size`` rows per year in the output.
    """
    others = [f for f in POSTING_FIELDS if f != YEARS]
    w = Window.partitionBy(YEARS).orderBy(*[F.col(c).asc() for c in others])
    ranked = parsed.where(F.col(YEARS).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= size).select("rank", *POSTING_FIELDS)


def postings_for_year(parsed: DataFrame, year: int | None) -> DataFrame:
    """Parsed rows whose year equals ``year`` (typed literal); NULL selects nothing."""
    if year is None:
        return parsed.where(F.lit(False))
    return parsed.where(F.col(YEARS) == F.lit(int(year)).cast("int"))


def kmeans_k(parsed: DataFrame) -> DataFrame:
    """One row: k (distinct years, NULL counted once) and the sorted non-NULL years."""
    years = parsed.select(YEARS).distinct()
    return years.agg(
        F.count(F.lit(1)).cast("bigint").alias("k"),
        F.sort_array(F.collect_list(YEARS)).alias("years"),
    )


def unparsable_years(clean: DataFrame) -> DataFrame:
    """Experience texts of clean rows that parse to NULL, ranked by rows."""
    bad = clean.where(parse_years(YEARS).isNull())
    counts = count_by(bad, YEARS)
    ranked = with_position(counts, by_count_then_key(YEARS))
    return ranked.select(F.col("position").cast("bigint"), YEARS, "count")


def experience_by(parsed: DataFrame, key: str) -> DataFrame:
    """Per key value: rows, rows with a year, and min, max and mean year."""
    y = F.col(YEARS)
    return parsed.groupBy(key).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(y).alias("with_years"),
        F.min(y).alias("min_years"),
        F.max(y).alias("max_years"),
        F.avg(y).alias("avg_years"),
    )


def approx_experience_quantiles(
    parsed: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of parsed years (NULLs left out), one row per q.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; its rank error is at most ``1 / accuracy``.
    """
    qs = [float(q) for q in quantiles]
    values = parsed.agg(F.percentile_approx(F.col(YEARS), qs, accuracy).alias("_v"))
    pairs = values.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("q"),
                F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast("int"), len(qs))).alias("value"),
            )
        )
    )
    return pairs.select(F.col("q").cast("double"), F.col("value").cast("int"))
