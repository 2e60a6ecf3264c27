"""Running totals over sorted tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import store


def with_running_total(df: DataFrame, value: str, order: list[Column], within: str | None = None, name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows up to and including this one, per value of ``within``.

    ``order`` must be a total order.  Rows are range-partitioned by ``within``
    and ``order``, so one large group spreads over many tasks; each task sums
    its own rows and adds the totals of the partitions before it, of which
    there is one row per partition and group.
    """
    group = F.col(within) if within else F.lit(0)
    keyed = df.withColumn("_group", group)
    placed = store(keyed.orderBy("_group", *order).withColumn("_part", F.spark_partition_id()), "sorted")
    own = Window.partitionBy("_part", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_group", "_part").agg(F.sum(value).alias("_sum"))
    sums = sums.select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    rows = placed.withColumn("_own", F.sum(value).over(own))
    rows = rows.join(sums, F.expr("_part = _p and _group <=> _g"))
    return rows.withColumn(name, F.col("_own") + F.col("_before")).drop("_group", "_part", "_own", "_g", "_p", "_before")
