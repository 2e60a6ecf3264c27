"""Exact top-k inner products by the three-phase uniform threshold method.

Vectors are cut into slices, and each slice scores on its own: for a query, a
slice has a list of partial scores whose sum over the slices is the inner product.

1. Every list gives its best entries.  The exact totals of these rows yield a
   cutoff: the k-th best total can't be lower.
2. A row that reaches the cutoff must reach its share of it, cutoff / slices, in at
   least one list.  The cutoffs go to all tasks, which give just those entries.
3. Entries of a row are added up, with the share as upper bound for missing ones.
   Rows that may still reach the cutoff get their exact totals.

Scores are integers throughout, so no rounding can drop a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.vectors import distinct_vectors, matrix, usable
from jobsight.session import release, store

SLICES = 2
BLOCK = 2048  # queries searched in one pass over the table, and sent to all tasks
EXACT = 2**22  # components up to here: products of 512 of them are exact in double precision


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, rows by queries; in double precision where that is exact."""
    width = min(rows.shape[1], queries.shape[1])
    rows, queries = rows[:, :width], queries[:, :width]
    small = max(np.abs(rows).max(initial=0), np.abs(queries).max(initial=0)) <= EXACT and width <= 512
    return (rows.astype(float) @ queries.T.astype(float)).astype(np.int64) if small else rows @ queries.T


def _cut(x: np.ndarray, part: int, width: int) -> np.ndarray:
    return x[:, part * width : (part + 1) * width]


def _entries(query: np.ndarray, node: np.ndarray, part: int, score: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(query, pa.int32()), pa.array(node, pa.int64()), pa.array(np.full(len(query), part), pa.int32()), pa.array(score, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["query", "node", "part", "score"])


ENTRY = "query int, node bigint, part int, score bigint"


def top_scores(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner products for each query.

    ``rows`` holds ``vec_id`` and ``embedding``; each component x becomes
    floor(``scale`` * x).  Queries are the rows where ``is_query`` holds, candidates all
    rows but the query's own.  Ties go to the smaller id; fewer candidates give fewer
    ranks.  Null or empty vectors and those with null or non-finite components take no
    part; of vectors of unequal length the shorter counts as filled up with zeros.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    vectors = rows.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    # One more than k, as a query's own row is dropped at the end.
    table = store(distinct_vectors(vectors.select("vec_id", "vector"), k + 1), "distinct-vectors")
    asked = vectors.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    asked = store(asked.join(table.select("vector", "node"), "vector").select("query_id", F.col("node").alias("query_node")), "queries")
    queries = store(table.join(asked.select(F.col("query_node").alias("node")).distinct(), "node", "left_semi").select("node", "vector"), "query-vectors")
    blocks = -(-queries.count() // BLOCK)
    width = -(-(table.agg(F.max(F.size("vector"))).first()[0] or 1) // SLICES)
    best = None
    for block in range(blocks):
        ask = queries.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).toArrow()
        if ask.num_rows:
            found = store(_search(table, ask, k + 1, width), "best")
            best = found if best is None else best.union(found)
    release(queries)
    if best is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    near = best.join(table.select("node", "ids"), "node").select("query_node", F.explode("ids").alias("vec_id"), "score")
    near = asked.join(near, "query_node").where("vec_id <> query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(table: DataFrame, ask: pa.Table, k: int, width: int) -> DataFrame:
    """``(query_node, node, score)``: a block of queries' ``k`` best distinct vectors and all that tie with the last."""
    spark = table.sparkSession
    nodes = ask["node"].to_numpy()
    sent = spark.sparkContext.broadcast(matrix(ask["vector"].combine_chunks(), np.int64))

    def best_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, node = matrix(batch.column("vector"), np.int64), batch.column("node").to_numpy()
            for part in range(SLICES):
                score = _products(_cut(x, part, width), _cut(sent.value, part, width))
                at = np.argpartition(-score, min(k, len(x)) - 1, axis=0)[:k]
                query = np.broadcast_to(np.arange(score.shape[1]), at.shape)
                yield _entries(query.ravel(), node[at].ravel(), part, np.take_along_axis(score, at, 0).ravel())

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, query = matrix(batch.column("vector"), np.int64), batch.column("query").to_numpy()
            width = min(x.shape[1], sent.value.shape[1])
            score = np.einsum("ij,ij->i", x[:, :width], sent.value[query, :width])
            yield _entries(query, batch.column("node").to_numpy(), 0, score)

    def exact(wanted: DataFrame) -> DataFrame:
        return wanted.join(table.select("node", "vector"), "node").select("query", "node", "vector").mapInArrow(totals, ENTRY).drop("part")

    top_of_list = F.row_number().over(Window.partitionBy("query", "part").orderBy(F.desc("score"), "node"))
    lists = table.select("node", "vector").mapInArrow(best_entries, ENTRY).withColumn("place", top_of_list).where(F.col("place") <= k)
    first = exact(lists.select("query", "node").distinct())
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = np.full(len(nodes), np.iinfo(np.int64).min // 4)
    for row in first.withColumn("place", place).where(F.col("place") == k).select("query", "score").collect():
        cutoffs[row.query] = row.score
    share = spark.sparkContext.broadcast(-(-cutoffs // SLICES))  # rounded up: integers below it are too low

    def sufficient_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, node = matrix(batch.column("vector"), np.int64), batch.column("node").to_numpy()
            for part in range(SLICES):
                score = _products(_cut(x, part, width), _cut(sent.value, part, width))
                at, query = np.nonzero(score >= share.value)
                yield _entries(query, node[at], part, score[at, query])

    bounds = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(nodes)), pa.int32()), "cutoff": cutoffs, "share": share.value, "query_node": nodes}))
    bounds = F.broadcast(bounds)  # a row per query of the block
    seen = table.select("node", "vector").mapInArrow(sufficient_entries, ENTRY)
    seen = seen.groupBy("query", "node").agg(F.sum("score").alias("score"), F.count("*").alias("parts")).join(bounds, "query")
    hopeful = seen.where(F.col("score") + (SLICES - F.col("parts")) * (F.col("share") - 1) >= F.col("cutoff"))
    hopeful = store(hopeful.select("query", "node", "score", "parts", "cutoff", "query_node"), "hopeful")
    resolved = hopeful.where(F.col("parts") == SLICES).select("query", "node", "score")
    resolved = resolved.union(exact(hopeful.where(F.col("parts") < SLICES).select("query", "node")).select("query", "node", "score"))
    return resolved.join(bounds, "query").where("score >= cutoff").select("query_node", "node", "score")
