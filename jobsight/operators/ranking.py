"""Frequency tables, global positions and top-k.

Counting uses ``groupBy().count()``, whose partial aggregation absorbs hot keys
(the hidden-employer sentinel holds about a tenth of all rows) before the
shuffle.  Positions over a whole ranking never use a window without a
partition: the ranking is range-partitioned by its sort order, numbered within
each partition and shifted by the sizes of the partitions before it (a table
with one row per partition, broadcast).  Top-k reports use ``orderBy().limit``,
which Spark runs as a per-partition top-k followed by a merge of k rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import materialize

COUNT = "count"


def by_count_then_key(key: str, count_col: str = COUNT) -> list[Column]:
    """Largest count first; ties by key ascending (code point order)."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_first()]


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows of ``df`` in ``order``.

    ``order`` must be a total order.  The sorted rows are stored once in the
    shared checkpoint folder so that the partition boundaries seen by the
    counting pass and the numbering pass are the same.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = ordered.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local + F.lit(1))
    return numbered.drop("_pid", "_mid", "_offset")


def count_by(df: DataFrame, key: str | list[str], count_col: str = COUNT) -> DataFrame:
    """Rows per key value (NULL is a key of its own)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def rank_by_count(df: DataFrame, key: str) -> DataFrame:
    """``(position, key, count)`` over all key values, largest count first."""
    counts = count_by(df, key)
    ranked = with_position(counts, by_count_then_key(key))
    return ranked.select(F.col("position").cast("bigint"), key, COUNT)


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based int position.

    The window numbers at most ``k`` rows, after the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_by_count(df: DataFrame, key: str, k: int = 10, exclude: str | None = None) -> DataFrame:
    """``(position, key, count)`` for the ``k`` most frequent keys.

    ``exclude`` drops one exact key value before the limit, so the report
    still has ``k`` rows when a sentinel would have taken a place.  The
    sentinel is removed from the top ``k + 1`` rather than from the counts,
    which keeps the plan identical to the unfiltered ranking so that Spark
    reuses its exchanges when both are shown together.
    """
    counts = count_by(df, key)
    order = by_count_then_key(key)
    if exclude is None:
        return top_rows(counts, order, k).select("position", key, COUNT)
    spare = counts.orderBy(*order).limit(k + 1)
    kept = spare.where(F.col(key).isNull() | (F.col(key) != F.lit(exclude)))
    return top_rows(kept, order, k).select("position", key, COUNT)
