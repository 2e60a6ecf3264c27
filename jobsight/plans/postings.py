"""Report jobs over a folder of tables holding ``postings``.

Each function takes ``(spark, tables_dir)``, reads the postings table, and
returns the report as a DataFrame without running it, unless the report needs
a stored intermediate (positions, models).  Composite jobs that show several
reports compute the clean table once and reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.sampling import bernoulli_pick
from jobsight.functions.text import normalize_spacing_and_case
from jobsight.operators import charts, cleaning, experience, profiling, ranking, skills
from jobsight.operators.approx import approx_distinct_counts as _approx_distinct, heavy_hitter_skills
from jobsight.schema import HIDDEN_COMPANY, POSTING_FIELDS
from jobsight.sources.tables import read_postings


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_postings(read_postings(spark, tables_dir))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.parse_experience(clean(spark, tables_dir))


# Cleaning -----------------------------------------------------------------


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete postings: the base table of every report."""
    return clean(spark, tables_dir)


def quarantine_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete postings with the names of their missing fields."""
    return cleaning.quarantine_incomplete(read_postings(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete postings that occur more than once, with their copies."""
    return cleaning.exact_duplicates(read_postings(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting from raw export to train and test rows."""
    return cleaning.cleaning_summary(read_postings(spark, tables_dir))


# Profiles -----------------------------------------------------------------


def profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types, row count and per-column statistics of the raw postings."""
    return profiling.profile_raw(read_postings(spark, tables_dir))


def profile_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column statistics of the clean postings."""
    return profiling.column_statistics(clean(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability before and after years parsing."""
    raw = read_postings(spark, tables_dir)
    rows = profiling.schema_rows(raw, "raw") + profiling.schema_rows(experience.parse_experience(raw), "parsed")
    schema = "stage string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty raw postings in field order, long cells shortened."""
    return profiling.preview_rows(read_postings(spark, tables_dir))


# Rankings -----------------------------------------------------------------


def jobs_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Company")


def jobs_by_named_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten employers once the hidden-employer sentinel is removed."""
    return ranking.top_by_count(clean(spark, tables_dir), "Company", 10, exclude=HIDDEN_COMPANY)


def jobs_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Title")


def jobs_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Location")


def jobs_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Type")


def jobs_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Level")


def jobs_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_count(clean(spark, tables_dir), "Country")


def confidential_share_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: postings, those with a hidden employer, and their share."""
    hidden = F.col("Company") == F.lit(HIDDEN_COMPANY)
    counts = clean(spark, tables_dir).groupBy("Location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(hidden, True)).alias("confidential"),
    )
    return counts.withColumn("share", F.col("confidential") / F.col("postings"))


def company_title_matrix(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Clean postings per (company, title) for the ``k`` employers with most postings.

    The top-``k`` list has at most ``k`` rows, so it is broadcast to filter
    the clean rows before the second count.
    """
    c = clean(spark, tables_dir)
    top = ranking.top_by_count(c, "Company", k).select("Company", F.col("position").alias("company_rank"))
    pairs = c.join(F.broadcast(top), "Company").groupBy("company_rank", "Company", "Title").agg(
        F.count(F.lit(1)).alias("count")
    )
    return pairs.select(F.col("company_rank").cast("int"), "Company", "Title", F.col("count").cast("bigint"))


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that differ only in case or spacing from another title.

    Counting per exact title first keeps the second aggregation to one row
    per distinct title.
    """
    per_title = ranking.count_by(clean(spark, tables_dir), "Title")
    keyed = per_title.withColumn("normalized", normalize_spacing_and_case("Title"))
    shared = keyed.groupBy("normalized").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return keyed.join(shared, "normalized", "left_semi").select("normalized", "Title", "count")


# Skills -------------------------------------------------------------------


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill tokens ranked by mentions, lower-cased and untrimmed."""
    return skills.skill_demand(clean(spark, tables_dir))


def skill_demand_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill tokens ranked by mentions, with surrounding white space removed."""
    return skills.skill_demand(clean(spark, tables_dir), trim=True)


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_pairs(clean(spark, tables_dir))


def skill_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills go together beyond their popularity: support, confidence and lift per pair."""
    return skills.skill_pair_lift(clean(spark, tables_dir))


def skill_token_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_token_quality(clean(spark, tables_dir))


def skills_per_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skills_per_posting(clean(spark, tables_dir))


def skills_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skills_by_experience(parsed(spark, tables_dir))


def skills_by_location(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Skill-token mentions per location for the ``k`` locations with most clean postings.

    The top-``k`` location list (at most ``k`` rows) is broadcast to keep only
    those postings before tokens are counted.
    """
    c = clean(spark, tables_dir)
    top = ranking.top_by_count(c, "Location", k).select("Location", F.col("position").alias("location_rank"))
    mentions = skills.skill_mentions(c.join(F.broadcast(top), "Location"), keep=["location_rank", "Location"])
    counts = ranking.count_by(mentions, ["location_rank", "Location", "Skills"])
    return counts.select(F.col("location_rank").cast("int"), "Location", "Skills", F.col("count").cast("bigint"))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter skill tokens (at least 1% of mentions) with bounded memory per task."""
    return heavy_hitter_skills(clean(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct titles, companies, locations and skill tokens."""
    return _approx_distinct(clean(spark, tables_dir))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean posting with a unique 64-bit ``row_id`` (values and gaps follow the partitioning)."""
    return clean(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id())


def sample_postings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of clean postings, chosen by content hash.

    Each clean row is kept independently with probability ``fraction``; the
    same seed and input give the same rows on any partitioning.
    """
    c = clean(spark, tables_dir)
    return c.where(bernoulli_pick(POSTING_FIELDS, fraction, seed))


# Experience ---------------------------------------------------------------


def parse_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed(spark, tables_dir)


def jobs_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.jobs_by_experience(parsed(spark, tables_dir))


def experience_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.experience_cohorts(parsed(spark, tables_dir))


def kmeans_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.kmeans_k(parsed(spark, tables_dir))


def unparsable_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.unparsable_years(clean(spark, tables_dir))


def postings_for_year(spark: SparkSession, tables_dir: str, year: int | None = 3) -> DataFrame:
    """Clean postings requiring exactly ``year`` years (3 by default)."""
    return experience.postings_for_year(parsed(spark, tables_dir), year)


def experience_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.experience_by(parsed(spark, tables_dir), "Title")


def experience_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.experience_by(parsed(spark, tables_dir), "Company")


def experience_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required experience per career level: rows, rows with years, min, max and mean years."""
    return experience.experience_by(parsed(spark, tables_dir), "Level")


def approx_experience_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.approx_experience_quantiles(parsed(spark, tables_dir))


# Charts -------------------------------------------------------------------


def bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean(spark, tables_dir)
    return charts.bar_series(c, experience.parse_experience(c))


def pie_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.pie_shares(clean(spark, tables_dir))


def company_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.company_chart(clean(spark, tables_dir))


def title_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.report_chart(clean(spark, tables_dir), "Title")


def location_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.report_chart(clean(spark, tables_dir), "Location")


def skills_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.skills_chart(clean(spark, tables_dir))


def experience_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The experience report: the year-ordered bar series and the cohort previews.

    Both read one parsed table; ``YearsExp`` is validated by name on read.
    """
    p = parsed(spark, tables_dir)
    return charts.experience_chart(p), experience.experience_cohorts(p)


def experience_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience_report(spark, tables_dir)[0]

