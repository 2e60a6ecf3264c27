"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.session import release, store


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (columns ``a``, ``b``): the smallest node it is connected to.

    Alternates two steps until every node links to its root alone: every node hands its larger
    neighbours to its smallest one, then every node links itself and its
    smaller neighbours to its smallest one.  Both are a grouped minimum and a
    join on the node, so a node with very many links is summed map-side and
    its join partition can be split; no neighbour list is ever gathered.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        after = store(small, "links")
        release(links)
        links = after
        ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("v", F.lit(0), F.lit(1)))
        ends = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up + down > 1").isEmpty():  # every node links to one root, and no root links on
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)
