"""Mixing sources to target weights by weighted fair queueing.

Each source is shuffled, and every document gets a virtual finish time: the
words of its source up to and including it, divided by the source's target.  In
order of that time all sources progress at the pace of their targets, so cutting
the sorted table at the total budget leaves each source near its target.  A
source whose target exceeds its size goes through the queue twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.totals import with_running_total

WEIGHTS = (3, 1, 2)
SHARE = 1.5
PASSES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(source, source_size, target)``: how many words each source should give.

    Sources in order (null last) take ``weights`` in turn and split ``share``
    times all words by weight.  No source gives more than twice its size; what
    it can't give goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number - 1) % len(weights) + 1))
    weighted = weighted.withColumn("most", F.col("source_size") * PASSES)
    # Sources reach their limit in order of limit / weight.  The common level that spends the whole budget
    # is the largest one found by taking that many of them as full.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - full) / open_weight
    return weighted.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(every)).alias("target")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = 7) -> DataFrame:
    """How often each document enters the mix: ``(id_col, size, source_size, target, taken, copies)``, a row per document.

    ``size`` counts words (null text: 0), ``taken`` the words of all ``copies``
    in the mix, 0 to 2.  Documents are taken whole.  Those without words take no
    part of the budget and come once.  The shuffle depends on ids and ``seed``
    only, so reruns agree; rows that share an id keep their own place.
    Null sources form one source.  Further columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = docs.select(F.col(id_col).alias("id"), "source", words.alias("size"))
    sizes = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))  # equal rows go through the queue as one
    everything = sizes.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = source_targets(everything, weights, share).withColumnRenamed("source", "source_t")
    queue = sizes.join(targets, F.expr("source <=> source_t")).drop("source_t")
    passes = F.when(F.col("target") > F.col("source_size"), F.sequence(F.lit(1), F.lit(PASSES))).otherwise(F.array(F.lit(1)))
    queue = queue.withColumn("pass", F.explode(passes)).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    order = [F.col("pass"), F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("size"), F.col("row")]
    queue = with_running_total(queue, "size", order, within="source", name="finish")
    queue = queue.withColumn("finish", F.when(F.col("size") > 0, F.col("finish") / F.col("target")).otherwise(F.lit(0.0)))
    queue = with_running_total(queue, "size", [F.col("finish"), F.col("source"), *order], name="spent")
    budget = everything.agg((share * F.sum("size")).alias("budget"))
    queue = queue.crossJoin(F.broadcast(budget))  # one row
    taken = (F.col("spent") <= F.col("budget")) & ((F.col("size") > 0) | (F.col("pass") == 1))
    per_row = queue.groupBy("id", "source", "size", "row", "source_size", "target").agg(F.sum(taken.cast("int")).alias("copies"))
    return per_row.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )
