"""The building blocks of the reports, each shown on the postings table.

Every function takes ``(spark, tables_dir)`` and applies one step of the
batch reports (a projection, a filter, a cast, an aggregate, a model stage)
to the postings table or the clean table derived from it, so each step
can be inspected and tested on its own.  The reports in ``postings``,
``models`` and ``report`` compose the same steps.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.sampling import is_train_row
from jobsight.functions.skills import skill_pieces
from jobsight.functions.years import lenient_int, replace_no_years, split_years, years_head
from jobsight.operators import cleaning, experience, modeling, profiling, ranking
from jobsight.plans import models as M
from jobsight.schema import HIDDEN_COMPANY, POSTING_FIELDS
from jobsight.sources.tables import read_postings


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_postings(read_postings(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.parse_experience(_clean(spark, tables_dir))


# Projections and filters -------------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows' Title, Company and Location (projection after cleaning)."""
    return _clean(spark, tables_dir).select("Title", "Company", "Location")


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with ``YearsExp`` replaced in place by its parsed lower bound."""
    return _parsed(spark, tables_dir)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pairs renamed by position, then the summed column renamed by name."""
    pairs = token_pairs(spark, tables_dir).toDF("Skills", "mentions")
    return pairs.groupBy("Skills").agg(F.sum("mentions")).withColumnsRenamed({"sum(mentions)": "count"})


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose eight fields are all non-NULL and non-empty (repeats kept)."""
    return cleaning.complete_rows(read_postings(spark, tables_dir))


def exclude_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows without the exact hidden-employer sentinel."""
    return _clean(spark, tables_dir).where(F.col("Company") != F.lit(HIDDEN_COMPANY))


def filter_equals(spark: SparkSession, tables_dir: str, year: int = 0) -> DataFrame:
    """Parsed clean rows of one year, compared with a typed integer literal."""
    return experience.postings_for_year(_parsed(spark, tables_dir), year)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed clean rows without any NULL (only unparsable years can be NULL here)."""
    return _parsed(spark, tables_dir).na.drop("any")


# Aggregates, sorts and limits ------------------------------------------------------


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw table, the clean table and the two splits, in one pass."""
    return cleaning.cleaning_summary(read_postings(spark, tables_dir)).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("stage"), F.col(f"{n}_rows").alias("rows"))
                    for n in ("raw", "clean", "train", "test")
                ]
            )
        )
    )


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max per column of the clean table."""
    return profiling.column_statistics(_clean(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact whole-row deduplication of the complete rows."""
    return cleaning.complete_rows(read_postings(spark, tables_dir)).distinct()


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per company (unordered)."""
    return ranking.count_by(_clean(spark, tables_dir), "Company")


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per lower-cased token, summing the (token, 1) pairs."""
    return token_pairs(spark, tables_dir).groupBy("Skills").agg(F.sum("count").alias("count"))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct parsed years in ascending order, NULL first, numbered."""
    years = _parsed(spark, tables_dir).select("YearsExp").distinct()
    return ranking.with_position(years, [F.col("YearsExp").asc_nulls_first()])


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ordered by count, largest first, ties by name."""
    return ranking.rank_by_count(_clean(spark, tables_dir), "Company")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year histogram ordered by year, NULL first."""
    return experience.jobs_by_experience(_parsed(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent titles."""
    return ranking.top_by_count(_clean(spark, tables_dir), "Title", k)


# Scalar functions -----------------------------------------------------------


def split_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience texts split at '-', '+' and spaces."""
    return _clean(spark, tables_dir).select("YearsExp", split_years("YearsExp").alias("parts"))


def split_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill lists split at commas, empty pieces kept, case unchanged."""
    return _clean(spark, tables_dir).select("Skills", skill_pieces("Skills", lower=False).alias("pieces"))


def array_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first piece of each split experience text."""
    return _clean(spark, tables_dir).select("YearsExp", years_head("YearsExp").alias("head"))


def replace_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first piece with the word 'null' replaced by '0'."""
    return _clean(spark, tables_dir).select("YearsExp", replace_no_years(years_head("YearsExp")).alias("head"))


def lenient_int_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first piece cast leniently to int: fractions cut, bad text NULL."""
    head = replace_no_years(years_head("YearsExp"))
    return _clean(spark, tables_dir).select("YearsExp", lenient_int(head).alias("years"))


def label_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year histogram with each year as a text label, after sorting."""
    hist = experience.jobs_by_experience(_parsed(spark, tables_dir))
    return hist.select("position", F.col("YearsExp").cast("string").alias("label"), "count")


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill lists lower-cased."""
    return _clean(spark, tables_dir).select("Skills", F.lower("Skills").alias("lower"))


def row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids after giving each clean row a 64-bit id."""
    ids = _clean(spark, tables_dir).select(F.monotonically_increasing_id().alias("id"))
    return ids.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))


def round_half_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and intercept of both regressions rounded half up."""
    return M.regression_formula(spark, tables_dir).select("target", "slope", "slope_rounded", "intercept", "intercept_rounded")


# Token steps -----------------------------------------------------------------


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated piece of each clean skill list (empty pieces included)."""
    return _clean(spark, tables_dir).select(F.explode(skill_pieces("Skills", lower=False)).alias("token"))


def drop_empty_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of length zero removed; a lone space stays."""
    return explode_tokens(spark, tables_dir).where(F.length("token") > 0)


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty piece as (lower-cased token, 1)."""
    return drop_empty_tokens(spark, tables_dir).select(F.lower("token").alias("Skills"), F.lit(1).cast("long").alias("count"))


# Model stages ------------------------------------------------------------------


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows per content hash (seed 42, 80 percent)."""
    clean = _clean(spark, tables_dir)
    flagged = clean.withColumn("is_train", is_train_row(POSTING_FIELDS))
    return flagged.groupBy("is_train").agg(F.count(F.lit(1)).alias("rows"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows with non-NULL years and their one-element feature vector (shown as a number)."""
    rows = _parsed(spark, tables_dir).na.drop("any")
    vectors = VectorAssembler(inputCols=["YearsExp"], outputCol="features").transform(rows)
    return vectors.select(*POSTING_FIELDS, vector_to_array("features")[0].alias("feature"))


def linreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope, intercept and training rows of the title-code regression."""
    clean = _clean(spark, tables_dir)
    reg = modeling.regress_code_on_years(modeling.split_postings(clean), clean, "Title", "TitleID")
    return reg.fit


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted experience clustering: k requested and the centres found, in order."""
    inputs = M.clustering_inputs(_clean(spark, tables_dir))
    fit = modeling.fit_kmeans_1d(inputs.rows, "YearsExp", inputs.k)
    rows = [(inputs.k, i, c) for i, c in enumerate(fit.centers)]
    return spark.createDataFrame(rows, "k int, cluster int, center double")


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows assigned to the nearest experience centre."""
    return M.cluster_experience(spark, tables_dir)
