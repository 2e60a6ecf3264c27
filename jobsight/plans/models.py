"""Model jobs: codes, split, regressions, clusterings and the prediction report.

Every job reads the postings table from ``tables_dir``.  Jobs that fit
several models store the clean table once in the shared checkpoint folder and
reuse it, so the deduplicating shuffle runs once per job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.years import parse_years
from jobsight.operators import estimate, experience, modeling
from jobsight.operators.cleaning import clean_postings
from jobsight.schema import POSTING_FIELDS
from jobsight.session import materialize, run_concurrently, store, work_dir
from jobsight.sources.sinks import read_table, write_table
from jobsight.sources.tables import read_postings

YEARS = "YearsExp"
# Code columns of the two regression and clustering targets.
TARGET_IDS = {"Title": "TitleID", "Company": "CompanyID"}


def _clean(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    df = clean_postings(read_postings(spark, tables_dir))
    return materialize(df) if reuse else df


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based alphabetical codes of every distinct clean title and company."""
    return modeling.category_codes(_clean(spark, tables_dir))


def split_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings with a reproducible ``is_train`` flag (about 80% true)."""
    return modeling.split_postings(_clean(spark, tables_dir))


def _regression(spark: SparkSession, tables_dir: str, field: str, clean: DataFrame | None = None) -> modeling.CodeRegression:
    """The code-on-years regression of ``field``; the clean table is stored once for its three reads."""
    clean = clean if clean is not None else _clean(spark, tables_dir, reuse=True)
    return modeling.regress_code_on_years(modeling.split_postings(clean), clean, field, TARGET_IDS[field])


def regress_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title code regressed on parsed years; scored test rows."""
    return _regression(spark, tables_dir, "Title").scored


def regress_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company code regressed on parsed years; scored test rows."""
    return _regression(spark, tables_dir, "Company").scored


def regression_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and intercept of both regressions, raw and rounded half up."""
    clean = _clean(spark, tables_dir, reuse=True)
    parts = [modeling.formula_row(_regression(spark, tables_dir, f, clean).fit, f) for f in TARGET_IDS]
    return parts[0].unionByName(parts[1])


def evaluate_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of both regressions on their test rows."""
    clean = _clean(spark, tables_dir, reuse=True)
    parts = [
        modeling.regression_metrics(_regression(spark, tables_dir, f, clean).scored, TARGET_IDS[f], f)
        for f in TARGET_IDS
    ]
    return parts[0].unionByName(parts[1])


# Literal variants: row ids and seeded random sampling -------------------------------


def random_split_literal(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Clean postings split 80/20 by ``randomSplit`` with ``seed``; ``is_train`` marks the part.

    The clean table is stored first, so both parts are drawn from the same
    rows; which rows land where still depends on the table's partitioning.
    """
    clean = _clean(spark, tables_dir, reuse=True)
    train, test = clean.randomSplit([0.8, 0.2], seed)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


def regress_row_id_literal(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The literal regression: target is a per-row id, split by seeded random sampling.

    ``TitleID`` comes from ``monotonically_increasing_id`` and so reflects the
    partition layout, not the title.  Fitted with an MLlib pipeline
    (``VectorAssembler`` and ``LinearRegression``) on the training part and
    applied to the test part, rows with unparsable years dropped.
    """
    parsed = experience.parse_experience(_clean(spark, tables_dir))
    with_ids = materialize(parsed.withColumn("TitleID", F.monotonically_increasing_id()))
    train, test = with_ids.randomSplit([0.8, 0.2], seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[YEARS], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="TitleID"),
        ]
    )
    model = pipeline.fit(train.na.drop())
    return model.transform(test.na.drop()).select(*POSTING_FIELDS, "TitleID", "prediction")


# Clustering ------------------------------------------------------------------


@dataclass
class ClusteringInputs:
    """Parsed training rows with non-NULL years, their codes, and k."""

    rows: DataFrame
    k: int


def clustering_inputs(clean: DataFrame, codes: dict[str, DataFrame] | None = None) -> ClusteringInputs:
    """Training rows (hash split on the unparsed row) with parsed years, codes and k.

    k is the number of distinct parsed years over all clean rows, NULL
    counted once; it is the only value brought to the driver.  ``codes``
    maps a field to its :func:`~jobsight.operators.modeling.value_codes`
    table when already computed.
    """
    parsed_all = experience.parse_experience(clean)
    # k and the two code tables are independent jobs; run them side by side.
    tasks = {"k": lambda: experience.kmeans_k(parsed_all).first()["k"]}
    for field in TARGET_IDS:
        if not codes or field not in codes:
            tasks[field] = lambda field=field: modeling.value_codes(clean, field)
    done = run_concurrently(tasks)
    k = done["k"]
    split = modeling.split_postings(clean)
    rows = experience.parse_experience(split).where(F.col("is_train") & F.col(YEARS).isNotNull()).drop("is_train")
    for field, name in TARGET_IDS.items():
        table = codes[field] if codes and field in codes else done[field]
        rows = modeling.with_code(rows, table, field, name)
    return ClusteringInputs(rows, int(k))


# Model name -> feature column.
CLUSTER_FEATURES = {"title": "TitleID", "company": "CompanyID", "experience": YEARS}


def _clustered(inputs: ClusteringInputs, model: str) -> tuple[modeling.OneDimClustering, DataFrame]:
    feature = CLUSTER_FEATURES[model]
    fit = modeling.fit_kmeans_1d(inputs.rows, feature, inputs.k)
    keep = POSTING_FIELDS + ([feature] if feature != YEARS else [])
    return fit, fit.assign(inputs.rows.select(*keep))


def cluster_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training postings clustered on their title code; k from the distinct years."""
    return _clustered(clustering_inputs(_clean(spark, tables_dir, reuse=True)), "title")[1]


def cluster_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training postings clustered on their company code; k from the distinct years."""
    return _clustered(clustering_inputs(_clean(spark, tables_dir, reuse=True)), "company")[1]


def cluster_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training postings clustered on parsed years, k the number of distinct years."""
    return _clustered(clustering_inputs(_clean(spark, tables_dir, reuse=True)), "experience")[1]


def _fit_all(inputs: ClusteringInputs, models: tuple[str, ...]) -> dict[str, modeling.OneDimClustering]:
    """Fit the clusterings side by side (their many small jobs overlap)."""
    return run_concurrently(
        {m: (lambda m=m: modeling.fit_kmeans_1d(inputs.rows, CLUSTER_FEATURES[m], inputs.k)) for m in models}
    )


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres and sizes of the title, company and experience clusterings."""
    inputs = clustering_inputs(_clean(spark, tables_dir, reuse=True))
    inputs.rows = materialize(inputs.rows)
    out = None
    for model, fit in _fit_all(inputs, tuple(CLUSTER_FEATURES)).items():
        part = modeling.cluster_sizes(fit, model)
        out = part if out is None else out.unionByName(part)
    return out


def cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares and mean silhouette of the three clusterings."""
    inputs = clustering_inputs(_clean(spark, tables_dir, reuse=True))
    inputs.rows = materialize(inputs.rows)
    fits = _fit_all(inputs, tuple(CLUSTER_FEATURES))
    scored = run_concurrently({m: (lambda m=m: modeling.cluster_quality(fits[m], m)) for m in fits})
    out = None
    for part in scored.values():
        out = part if out is None else out.unionByName(part)
    return out


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse years, choose k, fit both regressions and both code clusterings.

    One long table; ``section`` says what a row holds, unused columns are NULL:

    * ``regression``: a model's formula and its error on test postings;
    * ``scored``: a test posting's title or company (``value``), its ``years``, ``code`` and ``prediction``;
    * ``kmeans``: a cluster's centre and size.
    """
    clean = _clean(spark, tables_dir, reuse=True)
    parts = []
    for field, code in TARGET_IDS.items():
        reg = _regression(spark, tables_dir, field, clean)
        scored = store(reg.scored.select(F.col(field).alias("value"), F.col(YEARS).alias("years"), F.col(code).alias("code"), "prediction"), "scored")
        errors = modeling.regression_metrics(scored, "code", field)
        summary = modeling.formula_row(reg.fit, field).join(errors, "target").withColumnRenamed("target", "model")
        parts.append(summary.select(F.lit("regression").alias("section"), "model", "formula", "slope", "intercept", "n_train", "n_test", "rmse"))
        parts.append(scored.select(F.lit("scored").alias("section"), F.lit(field).alias("model"), "*"))
    inputs = clustering_inputs(clean)
    inputs.rows = materialize(inputs.rows)
    for model, fit in _fit_all(inputs, ("title", "company")).items():
        parts.append(modeling.cluster_sizes(fit, model).select(F.lit("kmeans").alias("section"), "model", "cluster", "center", "size"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# Estimated years ---------------------------------------------------------------


def predict_experience(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the years of postings that state none, and of the test postings.

    Learned from training postings with a number.  ``out_dir/predictions`` keeps the
    result and ``out_dir/errors`` the error on test postings next to that of the mean.
    """
    root = (out_dir or work_dir(spark, "predict-experience")).rstrip("/")
    split = modeling.split_postings(_clean(spark, tables_dir)).withColumn("years", parse_years(YEARS))
    split = store(split.withColumn("is_test", ~F.col("is_train")).drop("is_train"), "split")
    train = split.where(~F.col("is_test"))
    wanted = split.where(F.col("is_test") | F.col("years").isNull())
    write_table(estimate.estimate_years(wanted, estimate.fit_years(train)), f"{root}/predictions")
    predictions = read_table(spark, f"{root}/predictions")
    mean = train.agg(F.avg("years")).first()[0]
    write_table(estimate.estimate_errors(predictions.where("is_test"), mean), f"{root}/errors")
    return predictions
