"""Estimating the years of experience that a posting asks for from its other fields.

The estimate is the mean of all postings plus an effect per value of every field and per
skill.  Effects are learned one field after the other from what is left unexplained.  How
far a value's own mean is trusted follows from the data: the more values differ beyond
chance and the more rows a value has, the further.  A field whose values differ by chance
alone is left out, so the estimates are never much worse than the mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import skill_tokens
from jobsight.session import store

FIELDS = ["Level", "Type", "Country", "Location", "Title", "Company"]  # from few values to many
MOST_YEARS = 60  # larger numbers are typing errors and count as this many


@dataclass
class YearsModel:
    """The mean, and ``(value, effect)`` per field that says something.

    The summed effects of a posting's skills count by ``skill_share``, as skills that come
    together say the same twice.
    """

    mean: float
    effects: dict[str, DataFrame] = field(default_factory=dict)
    skills: DataFrame | None = None
    skill_share: float = 0.0


def value_effects(rows: DataFrame) -> DataFrame | None:
    """``(value, effect)`` from ``(value, rest)``, or ``None`` if values differ by chance alone.

    Splits the variance of ``rest`` into that between values and that within them, and
    shrinks each value's mean by their ratio over its number of rows.
    """
    groups = store(rows.groupBy("value").agg(F.count("*").alias("n"), F.avg("rest").alias("mean"), F.var_pop("rest").alias("spread")), "groups")
    sums = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * F.col("mean")).alias("total"), F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("means"),
    ).first()
    if sums.k < 2 or sums.n == sums.k:
        return None
    within = sums.within / (sums.n - sums.k)
    between = (sums.means - sums.total**2 / sums.n) / (sums.k - 1)
    variance = (between - within) / ((sums.n - sums.squares / sums.n) / (sums.k - 1))
    if variance <= 1e-12:
        return None
    apart = F.col("mean") - F.lit(sums.total / sums.n)
    return groups.select("value", (apart * F.col("n") / (F.col("n") + F.lit(within / variance))).alias("effect"))


def _effect(rows: DataFrame, name: str, effects: DataFrame) -> DataFrame:
    """Add ``effect`` of the value in column ``name`` (0 for values never seen)."""
    joined = rows.join(effects, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
    return joined.withColumn("effect", F.coalesce("effect", F.lit(0.0)))


def _skill_sum(rows: DataFrame, effects: DataFrame) -> DataFrame:
    """``(row, effect)``: the summed effects of each row's skills; rows without known skills are absent."""
    listed = rows.select("row", F.explode("tokens").alias("value"))
    return listed.join(effects, "value").groupBy("row").agg(F.sum("effect").alias("effect"))


def _numbered(postings: DataFrame) -> DataFrame:
    """Stored with a number per row, which then stays the same at every read."""
    tokens = F.array_distinct(skill_tokens("Skills", trim=True))
    return store(postings.withColumns({"tokens": tokens, "row": F.monotonically_increasing_id()}), "numbered")


def fit_years(postings: DataFrame, years: str = "years") -> YearsModel | None:
    """Learn ``years`` from the other fields; ``None`` if no row has a number."""
    known = postings.where(F.col(years).isNotNull()).withColumn("rest", F.least(years, F.lit(MOST_YEARS)).cast("double"))
    rows = _numbered(known.select(*FIELDS, "Skills", "rest")).drop("Skills")
    mean = rows.agg(F.avg("rest")).first()[0]
    if mean is None:
        return None
    model = YearsModel(mean)
    rows = rows.withColumn("rest", F.col("rest") - F.lit(mean))
    for name in FIELDS:
        effects = value_effects(rows.select(F.col(name).alias("value"), "rest"))
        if effects is not None:
            model.effects[name] = effects
            rows = _effect(rows, name, effects).withColumn("rest", F.col("rest") - F.col("effect")).drop("effect", name)
            rows = store(rows, "rest")
    model.skills = value_effects(rows.select(F.explode("tokens").alias("value"), "rest"))
    if model.skills is not None:
        sums = rows.select("row", "rest").join(_skill_sum(rows, model.skills), "row", "left").fillna(0.0, ["effect"])
        line = sums.agg(F.regr_slope("rest", "effect").alias("slope"), F.avg("rest").alias("rest"), F.avg("effect").alias("effect")).first()
        model.skill_share = max(line.slope or 0.0, 0.0)
        model.mean += line.rest - model.skill_share * line.effect
    return model


def estimate_years(postings: DataFrame, model: YearsModel | None) -> DataFrame:
    """Add ``predicted_years``, at least 0; NULL without a model."""
    if model is None:
        return postings.withColumn("predicted_years", F.lit(None).cast("double"))
    rows = _numbered(postings).withColumn("predicted_years", F.lit(model.mean))
    for name, effects in model.effects.items():
        rows = _effect(rows, name, effects).withColumn("predicted_years", F.col("predicted_years") + F.col("effect")).drop("effect")
    if model.skills is not None:
        rows = rows.join(_skill_sum(rows, model.skills), "row", "left")
        rows = rows.withColumn("predicted_years", F.col("predicted_years") + F.lit(model.skill_share) * F.coalesce("effect", F.lit(0.0)))
    return rows.select(*postings.columns, F.greatest("predicted_years", F.lit(0.0)).alias("predicted_years"))


def estimate_errors(scored: DataFrame, mean: float | None, years: str = "years") -> DataFrame:
    """One row: number of postings with known years, root mean squared error of the estimates and of always saying ``mean``."""
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col(years) - guess, F.lit(2.0))))
    known = scored.where(F.col(years).isNotNull())
    return known.agg(F.count("*").alias("postings"), rmse(F.col("predicted_years")).alias("rmse"), rmse(F.lit(mean).cast("double")).alias("rmse_of_mean"))
