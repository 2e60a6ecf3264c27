"""The history of postings as a stored table that late crawls may still rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from jobsight.operators.history import posting_versions
from jobsight.session import path_exists, release, store, work_dir
from jobsight.sources.keyed_table import BUCKETS, KeyedTable, bucket_of
from jobsight.streaming.feed import FEED_SCHEMA, batch_folder, read_feed_stream, run_batches

_KEY = ["posting_ref"]


class PostingHistory:
    """Crawl events and the versions made from them, under ``root``.

    ``events`` keeps every crawl once, since a late crawl can split a version;
    ``history`` holds the versions.  Both are divided by posting, so a batch reads
    only the buckets of its postings and rebuilds these postings alone.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.events_dir, self.buckets = spark, f"{root}/events", buckets
        self.table = KeyedTable(spark, f"{root}/history", [*_KEY, "version"], buckets, bucket_by=_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of crawl events; events that are already stored change nothing."""
        bucket = bucket_of(_KEY, self.buckets)
        fresh = batch.where(F.col("scraped_at").isNotNull()).dropDuplicates(["event_id"]).withColumn("bucket", bucket)
        earlier = self._stored(batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select("event_id", "bucket"), ["event_id", "bucket"], "left_anti")
        fresh = store(fresh.select(*FEED_SCHEMA.names, "bucket"), "fresh")
        fresh.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(self.events_dir, batch_id))
        crawls = fresh
        if earlier is not None:
            touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]  # at most one row per bucket
            known = earlier.where(F.col("bucket").isin(touched)).join(fresh.select(*_KEY).distinct(), _KEY, "left_semi")
            crawls = fresh.unionByName(known.select(*fresh.columns))
        self.table.merge(posting_versions(crawls), batch_id, replaces=_KEY)
        release(fresh)

    def _stored(self, before: int) -> DataFrame | None:
        """Events of earlier batches; filters on ``bucket`` prune folders."""
        if not path_exists(self.spark, self.events_dir):
            return None
        schema = StructType([*FEED_SCHEMA.fields, StructField("batch_id", LongType()), StructField("bucket", IntegerType())])
        return self.spark.read.schema(schema).parquet(self.events_dir).where(F.col("batch_id") < before)


def posting_history(spark: SparkSession, source_dir: str, out_dir: str | None = None, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Every version of every crawled posting with the time it held.

    Crawl files may arrive in any order and be cut into any batches; the stored table is the
    same.  ``out_dir`` keeps it between runs, and a rerun reads new files only.
    """
    root = (out_dir or work_dir(spark, "posting-history")).rstrip("/")
    history = PostingHistory(spark, root)
    run_batches(read_feed_stream(spark, source_dir, max_files_per_trigger=max_files), history.apply, f"{root}/_checkpoint", trigger=trigger)
    stored = history.table.read()
    return stored if stored is not None else posting_versions(spark.createDataFrame([], FEED_SCHEMA))
