"""Approximate answers with bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few
  kilobytes of registers per group, merged across partitions.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): a bounded
  number of tokens with their counts, merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators.skills import skill_mentions


def approx_distinct_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct Title, Company, Location and skill-token values.

    Relative standard deviation ``rsd``; the default keeps estimates within a
    few percent.  Skill tokens come from one explode in the same scan.
    """
    fields = clean.agg(
        F.approx_count_distinct("Title", rsd).alias("Title"),
        F.approx_count_distinct("Company", rsd).alias("Company"),
        F.approx_count_distinct("Location", rsd).alias("Location"),
    )
    tokens = skill_mentions(clean).agg(F.approx_count_distinct("Skills", rsd).alias("Skills"))
    rows = fields.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("estimate")) for c in ("Title", "Company", "Location")])
        )
    )
    skills = tokens.select(F.lit("Skills").alias("field"), F.col("Skills").cast("double").alias("estimate"))
    return rows.unionByName(skills)


def heavy_hitters(tokens: DataFrame, column: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Tokens with about ``support`` of all mentions or more, with estimated counts.

    ``column`` holds one token per row.  A sketch of at most ``tracked`` tokens goes through
    the data.  With N mentions and an error of e = 4 N / ``tracked``, every token with
    ``support * N`` mentions is reported, none with less than ``support * N - 2 e``,
    and estimates are within e of the true count.
    """
    most = int(2 / support) + 1  # more tokens can't have half the support
    found = tokens.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"), F.count(column).alias("n")).select("n", F.inline("top"))
    enough = F.col("count") >= (F.lit(support) - F.lit(4.0 / tracked)) * F.col("n")
    return found.where(enough).select(F.col("item").alias(column), F.col("count").alias("estimate"))


def heavy_hitter_skills(clean: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Skill tokens (lower-cased, untrimmed) with at least ``support`` of all mentions."""
    return heavy_hitters(skill_mentions(clean), "Skills", support, tracked)
