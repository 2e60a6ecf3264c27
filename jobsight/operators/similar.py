"""Postings that ask for similar skills, without comparing all pairs.

A random order of all skills puts every posting's skills in a row, and sorting the postings
by these rows makes neighbours of postings that begin alike.  Two postings begin alike the
more often, the more skills they share.  Each of several random orders gives every posting
its nearest neighbours on both sides; the most similar of them are kept.

However frequent a skill or a whole list of skills is, a posting meets a fixed number of
others, and the sorted table is cut into equal parts.  Each part is read once in its order,
and every pair of neighbours is compared once for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.skills import skill_tokens
from jobsight.session import store

ORDERS = 12
REACH = 4  # neighbours looked at on each side
WIDE = 24  # skills of a posting that are compared in one table; longer lists are compared one by one


def _common(tokens: pa.ListArray, step: int) -> np.ndarray:
    """How many skills each list has in common with the one ``step`` places after it."""
    values, sizes = tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy().astype(int)
    starts, width = np.cumsum(sizes) - sizes, min(int(sizes.max()), WIDE)
    filled = np.arange(width) < sizes[:, None]
    table = np.zeros((len(sizes), width), np.int64)
    table[filled] = values[(starts[:, None] + np.arange(width))[filled]]
    one, other = table[:-step], table[step:]
    both = sum(np.count_nonzero((one == other[:, [j]]) & filled[:-step] & filled[step:, [j]], axis=1) for j in range(width))
    for i in np.flatnonzero(np.maximum(sizes[:-step], sizes[step:]) > width):
        a, b = (values[starts[at] : starts[at] + sizes[at]] for at in (i, i + step))
        both[i] = len(np.intersect1d(a, b))
    return both


def _neighbours(reach: int, k: int):
    """Compare sorted postings with the ``reach`` next ones; per posting up to ``k`` of them, the nearest first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            seen = 0 if last is None else len(last)
            last = rows.slice(max(0, len(rows) - reach))
            ids, order, tokens = rows["id"].to_numpy(), rows["order"].to_numpy(), rows["tokens"]
            sizes = tokens.value_lengths().to_numpy()
            distance, other = np.full((len(rows), 2 * reach), np.inf), np.zeros((len(rows), 2 * reach), np.int64)
            for step in range(1, min(reach, len(rows) - 1) + 1):
                common = _common(tokens, step)
                new = (common > 0) & (order[:-step] == order[step:]) & (np.arange(step, len(rows)) >= seen)
                apart = np.where(new, -common / (sizes[:-step] + sizes[step:] - common), np.inf)
                distance[:-step, step - 1], other[:-step, step - 1] = apart, ids[step:]
                distance[step:, reach + step - 1], other[step:, reach + step - 1] = apart, ids[:-step]
            best = np.lexsort((other, distance), axis=1)[:, :k]
            distance, other = np.take_along_axis(distance, best, 1), np.take_along_axis(other, best, 1)
            found = np.isfinite(distance)
            some = found.any(axis=1)
            ends = np.concatenate([[0], np.cumsum(np.count_nonzero(found[some], axis=1))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[found])) for x in (distance, other)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), *lists], ["id", "distance", "other"])

    return compare


def similar_postings(postings: DataFrame, k: int = 5, orders: int = ORDERS, reach: int = REACH) -> DataFrame:
    """``(posting_ref, rank, similar_ref, similarity)``: up to ``k`` similar postings for each.

    ``similarity`` is the share of common skills among all skills of the two postings,
    exact for every pair returned; close postings may be missed.  Case, order and repeats
    of skills don't count.  Postings without skills take no part.
    """
    tokens = F.transform(F.array_distinct(skill_tokens("Skills", trim=True)), lambda t: F.xxhash64(t))
    lists = postings.select("posting_ref", tokens.alias("tokens")).where(F.size("tokens") > 0)
    # Numbers in the order of the references stand for them until the neighbours are known.
    lists = store(lists.orderBy("posting_ref").withColumn("id", F.monotonically_increasing_id()), "skills")
    ordered = lists.select("id", "posting_ref", "tokens", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("order"))
    begin = F.slice(F.sort_array(F.transform("tokens", lambda t: F.xxhash64(t, F.col("order")))), 1, 8)
    ordered = ordered.withColumn("begin", begin)
    # Order and first skill in one number, which sorts faster than a list.
    place = F.shiftleft(F.col("order").cast("bigint"), 56) + F.shiftright(F.col("begin")[0], 8)
    ordered = ordered.withColumn("place", place).withColumn("tie", F.xxhash64("posting_ref", "order"))  # equal lists meet others in each order
    parts = ordered.drop("posting_ref").repartitionByRange("place", "begin", "tie").sortWithinPartitions("place", "begin", "tie")
    found = parts.select("id", "order", "tokens").mapInArrow(_neighbours(reach, k), "id bigint, distance array<double>, other array<bigint>")
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("distance", "other"))))
    merged = found.groupBy("id").agg(F.slice(F.sort_array(pairs), 1, k).alias("near"))
    ranked = merged.select("id", F.posexplode("near").alias("rank", "near"))
    names = lists.select("id", "posting_ref")
    ranked = ranked.join(names, "id").join(names.select(F.col("id").alias("other"), F.col("posting_ref").alias("similar_ref")), F.col("near.other") == F.col("other"))
    return ranked.select("posting_ref", (F.col("rank") + 1).alias("rank"), "similar_ref", (-F.col("near.distance")).alias("similarity"))
