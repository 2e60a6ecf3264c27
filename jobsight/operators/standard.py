"""Postings in one standard form: one spelling per value, years as numbers, skills as lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import SKILL_SEPARATOR, skill_tokens
from jobsight.functions.text import normalize_spacing_and_case, tidy
from jobsight.functions.years import parse_years
from jobsight.session import store

NAMED = ["Title", "Company", "Location", "Type", "Level", "Country"]


def respelled(clean: DataFrame, columns: list[str] = NAMED) -> DataFrame:
    """``(column, spelling, usual)`` for every tidied spelling that isn't the usual one of its value.

    Spellings that differ only in case are one value; its usual spelling is the one of most
    rows (ties: first by code point).
    """
    cells = clean.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), tidy(c).alias("spelling")) for c in columns])))
    counts = cells.where(F.col("spelling") != "").groupBy("column", "spelling").agg(F.count("*").alias("rows"))
    value = normalize_spacing_and_case("spelling").alias("value")
    usual = counts.groupBy("column", value).agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("first"), F.collect_set("spelling").alias("all"))
    spellings = usual.where(F.size("all") > 1).select("column", F.explode("all").alias("spelling"), F.col("first.spelling").alias("usual"))
    return spellings.where("spelling <> usual")


def standardize(clean: DataFrame) -> DataFrame:
    """Clean postings with usual spellings, parsed years and a sorted list of skills.

    White space alone becomes NULL.  Rows that are then equal are merged; ``postings``
    counts the clean rows behind each.  Only spellings that change are joined, so the
    tables of spellings stay small.  Skills are one text while rows are merged, which is
    about half as long as a list.
    """
    changes = store(respelled(clean), "spellings")
    rows = clean.select(
        *[F.nullif(tidy(c), F.lit("")).alias(c) for c in NAMED],
        parse_years("YearsExp").alias("YearsExp"),
        F.array_join(F.sort_array(F.array_distinct(skill_tokens("Skills", trim=True))), SKILL_SEPARATOR).alias("Skills"),
    )
    for column in NAMED:
        own = changes.where(F.col("column") == column).select(F.col("spelling").alias("_from"), F.col("usual").alias("_to"))
        rows = rows.join(own, F.col(column) == F.col("_from"), "left").withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
    fields = [*NAMED[:5], "YearsExp", "Country", "Skills"]
    merged = rows.groupBy(*fields).agg(F.count("*").alias("postings"))
    skills = F.when(F.col("Skills") == "", F.array().cast("array<string>")).otherwise(F.split("Skills", SKILL_SEPARATOR, -1))
    return merged.withColumn("Skills", skills)
