"""Models over parsed postings: category codes, split, regression, k-means.

* Codes: a value's zero-based rank among the distinct values of its field in
  code-point order, numbered with a range-partitioned sort (never a window
  over the whole table) and joined back by value.  Adaptive execution
  broadcasts the code table when it is small and splits the hot
  hidden-employer key when it is not.
* Split: a content hash of the clean row, so it does not depend on
  partitioning or order.
* Regression: ordinary least squares with one feature and an intercept, the
  same solution ``pyspark.ml.regression.LinearRegression`` gives without
  regularisation, computed as one aggregate (``regr_slope`` and
  ``regr_intercept``).  Only the two parameters reach the driver.
* K-means: the feature is one number, so the model is fitted on the weighted
  histogram of distinct feature values (``KMeans`` with ``weightCol``),
  which is as exact as fitting on the rows and much smaller.  Rows are then
  assigned to the nearest centre with one array expression over the k
  centres, inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.sampling import is_train_row
from jobsight.operators.ranking import with_position
from jobsight.schema import POSTING_FIELDS

YEARS = "YearsExp"


# Category codes -------------------------------------------------------------


def value_codes(clean: DataFrame, field: str) -> DataFrame:
    """``(value, code, rows)``: zero-based code of each distinct value, in code-point order."""
    counts = clean.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    coded = with_position(counts, [F.col("value").asc_nulls_first()], "code")
    return coded.select("value", (F.col("code") - 1).cast("bigint").alias("code"), F.col("rows").cast("bigint"))


def category_codes(clean: DataFrame, fields: tuple[str, ...] = ("Title", "Company")) -> DataFrame:
    """``(field, value, code, rows)`` for every distinct value of each field."""
    out = None
    for f in fields:
        part = value_codes(clean, f).select(F.lit(f).alias("field"), "value", "code", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def with_code(df: DataFrame, codes: DataFrame, field: str, name: str) -> DataFrame:
    """Add ``name``: the code of the row's ``field`` value from a ``value_codes`` table."""
    lookup = codes.select(F.col("value").alias(field), F.col("code").alias(name))
    return df.join(lookup, field, "left").select(*df.columns, name)


# Split ---------------------------------------------------------------------


def split_postings(clean: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """The clean rows with ``is_train`` from the content hash of the unparsed row."""
    return clean.withColumn("is_train", is_train_row(POSTING_FIELDS, seed, train_percent))


# Regression ------------------------------------------------------------------


def fit_line(train: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(slope, intercept, n_train)`` of least squares y = slope * x + intercept.

    Rows with a NULL x or y are left out.  When all x are equal the slope is 0
    and the intercept is the mean of y.
    """
    used = train.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    fit = used.agg(
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"),
        F.avg(ys).alias("_mean"),
        F.count(F.lit(1)).alias("n_train"),
    )
    return fit.select(
        F.coalesce(F.col("_slope"), F.when(F.col("n_train") > 0, F.lit(0.0))).alias("slope"),
        F.coalesce(F.col("_intercept"), F.col("_mean")).alias("intercept"),
        F.col("n_train").cast("bigint"),
    )


def score_line(rows: DataFrame, fit: DataFrame, x: str, name: str = "prediction") -> DataFrame:
    """Add ``slope * x + intercept`` with the parameters of a one-row fit.

    The two parameters are brought to the driver (as a fitted MLlib model
    would hold them) and enter the scoring projection as literals.
    """
    params = fit.select("slope", "intercept").first()
    slope = F.lit(params["slope"]).cast("double")
    intercept = F.lit(params["intercept"]).cast("double")
    return rows.withColumn(name, slope * F.col(x).cast("double") + intercept)


def half_up(c: Column) -> Column:
    """Round to a whole number with halves towards positive infinity (-2.5 gives -2)."""
    return F.floor(c + F.lit(0.5)).cast("bigint")


def formula_row(fit: DataFrame, target: str, feature: str = YEARS) -> DataFrame:
    """``(target, slope, intercept, slope_rounded, intercept_rounded, formula, n_train)``."""
    return fit.select(
        F.lit(target).alias("target"),
        "slope",
        "intercept",
        half_up(F.col("slope")).alias("slope_rounded"),
        half_up(F.col("intercept")).alias("intercept_rounded"),
        F.format_string(f"y = %d * {feature} + %d", half_up(F.col("slope")), half_up(F.col("intercept"))).alias("formula"),
        "n_train",
    )


def regression_metrics(scored: DataFrame, label: str, target: str, prediction: str = "prediction") -> DataFrame:
    """``(target, n_test, rmse, mae, r2)``; r2 is NULL when the label is constant."""
    err = F.col(prediction) - F.col(label).cast("double")
    m = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ssr"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    return m.select(
        F.lit(target).alias("target"),
        F.col("n_test").cast("bigint"),
        "rmse",
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_ssr") / F.col("_sst")).alias("r2"),
    )


@dataclass
class CodeRegression:
    """A code-on-years regression: its one-row fit and its test rows."""

    target: str
    fit: DataFrame
    test: DataFrame

    @property
    def scored(self) -> DataFrame:
        """Test rows with ``prediction`` (runs the fit)."""
        return score_line(self.test, self.fit, YEARS)


def regress_code_on_years(
    split: DataFrame, clean: DataFrame, field: str, id_name: str, codes: DataFrame | None = None
) -> CodeRegression:
    """Fit ``<field> code = slope * years + intercept`` on training rows; score test rows.

    ``split`` is the output of :func:`split_postings` (unparsed years);
    codes come from all clean rows (``codes`` when already computed).
    """
    from jobsight.operators.experience import parse_experience

    parsed = parse_experience(split).where(F.col(YEARS).isNotNull())
    codes = codes if codes is not None else value_codes(clean, field)
    coded = with_code(parsed, codes, field, id_name)
    fit = fit_line(coded.where("is_train"), YEARS, id_name)
    test = coded.where(~F.col("is_train")).select(*POSTING_FIELDS, id_name)
    return CodeRegression(field, fit, test)


# K-means ---------------------------------------------------------------------


@dataclass
class OneDimClustering:
    """Sorted cluster centres on one feature, and the rows assigned to them."""

    feature: str
    centers: list[float]
    histogram: DataFrame

    def cluster_of(self, x: Column) -> Column:
        """Zero-based number of the nearest centre (ties go to the lower number)."""
        dist = F.array(*[F.abs(x.cast("double") - F.lit(c)) for c in self.centers])
        return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")

    def center_of(self, cluster: Column) -> Column:
        return F.element_at(F.array(*[F.lit(c) for c in self.centers]), cluster + 1)

    def assign(self, rows: DataFrame, predicted: str = "Predicted", center: str = "center") -> DataFrame:
        c = self.cluster_of(F.col(self.feature))
        return rows.withColumn(predicted, c).withColumn(center, self.center_of(F.col(predicted)))


def fit_kmeans_1d(
    rows: DataFrame, feature: str, k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> OneDimClustering:
    """K-means (squared Euclidean) on one numeric column, fitted on its weighted histogram.

    Clusters are renumbered by ascending centre; identical centres are merged,
    so there can be fewer than ``k``.
    """
    if k < 2:
        raise ValueError(f"k-means needs k >= 2, got {k}")
    hist = rows.where(F.col(feature).isNotNull()).groupBy(feature).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    vectors = VectorAssembler(inputCols=[feature], outputCol="features").transform(hist)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, weightCol="weight", featuresCol="features").fit(vectors)
    centers = sorted({float(c[0]) for c in model.clusterCenters()})
    return OneDimClustering(feature, centers, hist)


def cluster_sizes(clustering: OneDimClustering, model: str) -> DataFrame:
    """``(model, cluster, center, size)`` from the weighted histogram."""
    assigned = clustering.assign(clustering.histogram, "cluster", "center")
    sizes = assigned.groupBy("cluster", "center").agg(F.sum("weight").cast("bigint").alias("size"))
    return sizes.select(F.lit(model).alias("model"), F.col("cluster").cast("int"), "center", "size")


def cluster_quality(clustering: OneDimClustering, model: str) -> DataFrame:
    """``(model, k, n, wssse, silhouette)``: within-cluster squared error and mean silhouette.

    Both are weighted over the histogram, which equals computing them over the
    rows.  The silhouette is MLlib's squared-Euclidean silhouette.
    """
    assigned = clustering.assign(clustering.histogram, "prediction", "_center")
    sq = (F.col(clustering.feature).cast("double") - F.col("_center")) ** 2
    sums = assigned.agg(
        F.sum(F.col("weight")).cast("bigint").alias("n"),
        F.sum(sq * F.col("weight")).alias("wssse"),
    )
    vectors = VectorAssembler(inputCols=[clustering.feature], outputCol="features").transform(assigned)
    if len(clustering.centers) >= 2:
        sil = ClusteringEvaluator(
            featuresCol="features", predictionCol="prediction", weightCol="weight", metricName="silhouette",
            distanceMeasure="squaredEuclidean",
        ).evaluate(vectors)
    else:
        sil = None
    return sums.select(
        F.lit(model).alias("model"),
        F.lit(len(clustering.centers)).cast("int").alias("clusters"),
        "n",
        "wssse",
        F.lit(sil).cast("double").alias("silhouette"),
    )
