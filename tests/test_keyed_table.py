"""Tables merged batch by batch, and the posting history kept in one."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows, rows_of
from jobsight.operators.history import POSTING_HISTORY_SQL
from jobsight.schema import POSTING_FIELDS
from jobsight.sources.tables import read_feed
from jobsight.streaming.feed import FEED_SCHEMA
from jobsight.streaming.history import PostingHistory, posting_history


def _naive(rows):
    return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in rows), key=repr)


def test_history_is_the_same_for_any_batches(spark, tmp_path):
    feed = read_feed(spark, data_dir("sf0.001"))
    want = _naive(duck_rows(POSTING_HISTORY_SQL, data_dir("sf0.001")))
    for name, order in {"newest": F.col("event_id") < F.lit(0), "mixed": F.lit(True)}.items():
        part = F.pmod(F.xxhash64("event_id", F.lit(name)), F.lit(3))
        history = PostingHistory(spark, str(tmp_path / name), buckets=4)
        for batch in (0, 1, 1, 2):  # batch 1 comes again after a failure
            history.apply(feed.where(part == batch), batch)
        history.apply(feed.where(order), 3)  # nothing new
        assert _naive(rows_of(history.table.read())) == want


def test_late_crawl_splits_a_version(spark, tmp_path):
    def crawl(event, day, title, ref="jp-1"):
        return spark.createDataFrame([(event, ref, None, None, "f", title, *[None] * 7)], FEED_SCHEMA).withColumn(
            "scraped_at", F.to_timestamp(F.lit(f"2026-01-{day:02d} 00:00:00"))
        )

    history = PostingHistory(spark, str(tmp_path), buckets=2)
    shown = lambda: [(r.version, r.Title, r.crawls, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.table.read().orderBy("posting_ref", "version").collect()]
    history.apply(crawl(1, 1, "a").union(crawl(3, 9, "a")), 0)
    assert shown() == [(1, "a", 2, 1, None)]
    history.apply(crawl(2, 5, "b"), 1)
    assert shown() == [(1, "a", 1, 1, 5), (2, "b", 1, 5, 9), (3, "a", 1, 9, None)]
    history.apply(crawl(4, 5, "a"), 2)
    assert shown() == [(1, "a", 1, 1, 5), (2, "b", 1, 5, 5), (3, "a", 2, 5, None)]


def test_history_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "posting_feed.parquet"))
    assert posting_history(spark, str(tmp_path)).columns[-8:] == POSTING_FIELDS
