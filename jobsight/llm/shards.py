"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of each document's hash.  It starts
with one bucket; a bucket over the byte limit splits on the next bit, and only
that one, until every shard fits.  Splitting needs the sizes alone, so the
directory is worked out on a table of byte counts per hash prefix, many levels at
a time, and the texts move once, when the shards are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.totals import with_running_total
from jobsight.session import store

LIMIT_BYTES = 8 << 20
LEVELS = 12  # bits looked at in one pass over the pending documents
BITS = 60


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, bytes, shard, depth, shard_bytes)`` for every row.

    ``shard`` is the hash prefix of the row's bucket as text of 0 and 1, and
    ``depth`` its number of bits.  ``bytes`` is the length of the text in UTF-8
    (null: 0).  No shard exceeds ``limit_bytes``, except one that holds a single
    document larger than that.  Rows whose ids are equal share all bits: if they
    are too many for one shard, they go to overflow pages ``<bits>.<page>``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("bytes"))
    bits = F.lpad(F.conv(F.hex(F.shiftrightunsigned(F.xxhash64("id"), 64 - BITS)), 16, 2), BITS, "0")
    pending = store(rows.withColumn("bits", bits), "hashed")
    done, depth = None, 0
    while depth < BITS:
        deeper = min(depth + LEVELS, BITS)
        cells = pending.groupBy(F.substring("bits", 1, deeper).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        buckets = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deeper))))
        buckets = buckets.groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fits = buckets.where((F.col("shard_bytes") <= limit_bytes) | (F.col("rows") == 1)).drop("rows")
        # The shard of a cell is the shortest of its prefixes that fits.
        prefixes = cells.select("cell", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("depth"))
        directory = prefixes.withColumn("shard", F.expr("substring(cell, 1, depth)")).join(fits, ["shard", "depth"])
        directory = directory.groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("at"))
        placed = store(pending.withColumn("cell", F.substring("bits", 1, deeper)).join(directory, "cell", "left").drop("cell"), "placed")
        ready = placed.where("at is not null").select("id", "bytes", "at.shard", "at.depth", "at.shard_bytes")
        done = ready if done is None else done.union(ready)
        pending, depth = placed.where("at is null").drop("at"), deeper
        if pending.isEmpty():
            return done.withColumnRenamed("id", id_col)
    return done.union(_overflow_pages(pending, limit_bytes)).withColumnRenamed("id", id_col)


def _overflow_pages(rows: DataFrame, limit_bytes: int) -> DataFrame:
    """Pages for rows that no bit separates, each at most ``limit_bytes`` or one row."""
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # A page starts anew at every multiple of half the limit, so that rows up to half the limit never overfill it.
    large = F.col("bytes") > limit_bytes // 2
    small = with_running_total(store(rows.where(~large), "small"), "bytes", [F.col("row")], within="bits", name="end")
    small = small.withColumn("page", F.concat(F.lit("p"), F.floor((F.col("end") - F.col("bytes")) / (limit_bytes // 2))))
    paged = small.drop("end").union(rows.where(large).withColumn("page", F.concat(F.lit("r"), F.col("row"))))
    paged = store(paged.withColumn("shard", F.concat_ws(".", "bits", "page")), "pages")
    sizes = paged.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return paged.join(sizes, "shard").select("id", "bytes", "shard", F.lit(BITS).alias("depth"), "shard_bytes")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<bits>`` per shard; ids must be unique."""
    placed = docs.join(shards.select(id_col, F.concat(F.lit("b"), "shard").alias("shard")), id_col)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
