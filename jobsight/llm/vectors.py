"""Shared steps of the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty and all its components are finite numbers."""
    x = vector.cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(x, finite)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """``(node, vector, ids)`` per distinct vector of ``rows`` (``vec_id``, ``vector``).

    ``ids`` are its ``keep`` smallest ids and ``node`` the first of them.  Of equal vectors, a
    search for fewer than ``keep`` neighbours with ties to the smaller id never needs more.
    The ranking is cut to ``keep`` before the shuffle, so a vector held by very many rows is
    no larger than others.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("rank", rank).where(F.col("rank") <= keep)
    return few.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """Rows of a list column as a matrix; shorter rows are filled up with zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if not len(sizes) or (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max()), dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out
