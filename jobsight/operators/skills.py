"""Skill demand and skill-list quality.

Tokens come from ``explode`` over a built-in split, so tokenising stays inside
generated code; counts aggregate map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import skill_pieces, skill_tokens
from jobsight.functions.text import has_edge_white_space, has_non_ascii, is_blank, strip_white_space
from jobsight.operators.ranking import by_count_then_key, count_by, with_position

SKILLS = "Skills"


def skill_mentions(clean: DataFrame, trim: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per token mention (``Skills`` holds the token), plus ``keep`` columns.

    Pieces are exploded and empty ones filtered as rows, so the step stays in
    generated code (no per-element lambdas).
    """
    keep = keep or []
    pieces = clean.select(*keep, F.explode(skill_pieces(SKILLS)).alias(SKILLS))
    if trim:
        pieces = pieces.withColumn(SKILLS, strip_white_space(SKILLS))
    return pieces.where(F.length(SKILLS) > 0)


def skill_counts(clean: DataFrame, trim: bool = False) -> DataFrame:
    """``(Skills, count)``: mentions per token."""
    return count_by(skill_mentions(clean, trim), SKILLS)


def skill_demand(clean: DataFrame, trim: bool = False) -> DataFrame:
    """``(position, Skills, count)`` over all tokens, most mentioned first."""
    ranked = with_position(skill_counts(clean, trim), by_count_then_key(SKILLS))
    return ranked.select(F.col("position").cast("bigint"), SKILLS, "count")


def skills_by_experience(parsed: DataFrame) -> DataFrame:
    """Mentions per (parsed year, token) among rows with a year."""
    mentions = skill_mentions(parsed.where(F.col("YearsExp").isNotNull()), keep=["YearsExp"])
    return count_by(mentions, ["YearsExp", SKILLS])


def skills_per_posting(clean: DataFrame) -> DataFrame:
    """How many postings list n tokens (repeats counted), per n."""
    sizes = clean.select(F.size(skill_tokens(SKILLS)).cast("int").alias("n"))
    return count_by(sizes, "n", "postings")


def skill_pairs(clean: DataFrame) -> DataFrame:
    """Postings per unordered pair of different tokens listed together.

    Each posting's distinct tokens are sorted; every token is exploded with
    its index and paired with the tokens after it, so pairs are generated
    inside the row that holds them (two code-generated explodes, no join)
    and counted with a partial aggregate.
    """
    tokens = clean.select(F.array_sort(F.array_distinct(skill_tokens(SKILLS))).alias("_t"))
    firsts = tokens.select("_t", F.posexplode("_t").alias("_i", "skill_a"))
    rest = F.slice("_t", F.col("_i") + 2, F.size("_t") - F.col("_i") - 1)
    pairs = firsts.select("skill_a", F.explode(rest).alias("skill_b"))
    return count_by(pairs, ["skill_a", "skill_b"], "postings")


def skill_pair_lift(clean: DataFrame) -> DataFrame:
    """Pairs of tokens with support, confidence both ways, and lift.

    ``support``: share of clean postings listing both; ``confidence_ab``:
    share of postings with ``skill_a`` that also list ``skill_b`` (and the
    reverse); ``lift``: how much more often the pair occurs than if the two
    tokens were independent.  Token posting counts join the pair table twice;
    both sides are bounded by the skill vocabulary.
    """
    pairs = skill_pairs(clean)
    per_token = clean.select(F.explode(F.array_distinct(skill_tokens(SKILLS))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("token_postings")
    )
    total = clean.agg(F.count(F.lit(1))).scalar()
    a = per_token.select(F.col("token").alias("skill_a"), F.col("token_postings").alias("postings_a"))
    b = per_token.select(F.col("token").alias("skill_b"), F.col("token_postings").alias("postings_b"))
    joined = pairs.join(a, "skill_a").join(b, "skill_b")
    return joined.select(
        "skill_a",
        "skill_b",
        "postings",
        (F.col("postings") / total).alias("support"),
        (F.col("postings") / F.col("postings_a")).alias("confidence_ab"),
        (F.col("postings") / F.col("postings_b")).alias("confidence_ba"),
        (F.col("postings") * total / (F.col("postings_a") * F.col("postings_b"))).alias("lift"),
    )


ISSUES = ["empty", "blank", "padded", "non_ascii"]


def skill_token_quality(clean: DataFrame) -> DataFrame:
    """Pieces and postings per kind of untidiness in raw skill lists.

    Pieces are split at every comma with empty ones kept and case unchanged.
    ``no_comma_list`` counts postings whose list uses ';' and no comma.  Each
    row is scored with array functions and one global aggregate follows, so
    the job makes a single pass with no shuffle of pieces.
    """
    pieces = skill_pieces(SKILLS, lower=False)
    tests = {
        "empty": lambda p: F.length(p) == 0,
        "blank": is_blank,
        "padded": lambda p: ~is_blank(p) & (F.length(p) > 0) & has_edge_white_space(p),
        "non_ascii": has_non_ascii,
    }
    per_row = clean.select(
        *[F.size(F.filter(pieces, test)).alias(issue) for issue, test in tests.items()],
        (F.col(SKILLS).contains(";") & ~F.col(SKILLS).contains(",")).cast("int").alias("no_comma_list"),
    )
    totals = per_row.agg(
        *[F.sum(i).alias(f"{i}_pieces") for i in ISSUES + ["no_comma_list"]],
        *[F.count(F.when(F.col(i) > 0, True)).alias(f"{i}_postings") for i in ISSUES + ["no_comma_list"]],
    )
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("issue"),
                        F.coalesce(F.col(f"{i}_pieces"), F.lit(0)).cast("bigint").alias("pieces"),
                        F.col(f"{i}_postings").cast("bigint").alias("postings"),
                    )
                    for i in ISSUES + ["no_comma_list"]
                ]
            )
        )
    )
    return stacked
