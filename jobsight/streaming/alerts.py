"""Alerts for saved searches: which newly crawled postings match them, each posting once.

A search is a set of title words and a place.  A posting matches if its title has all
the words, perhaps more, and its place is equal.  Every search is filed under the rarest of
its words, so a posting is compared only with searches whose rarest word it has, and
common words like "senior" bring no candidates of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.text import WHITE_SPACE, all_filled, lower, strip_white_space
from jobsight.schema import POSTING_FIELDS
from jobsight.session import release, store, work_dir
from jobsight.sources.tables import read_postings
from jobsight.streaming.feed import read_feed_stream, run_file_sink

ALERT = ["words", "place", "posting_ref"]


def title_words(title: Column | str) -> Column:
    """The different words of a title in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.filter(F.split(lower(title), f"[{WHITE_SPACE}]+"), lambda w: w != "")))


def place_of(location: Column | str) -> Column:
    return strip_white_space(lower(location))


def searches_like(postings: DataFrame) -> DataFrame:
    """``(words, place)``: one search for each kind of complete posting, by title words and place."""
    pairs = postings.where(all_filled(POSTING_FIELDS)).select(title_words("Title").alias("words"), place_of("Location").alias("place"))
    return pairs.where("size(words) > 0 and place <> ''").distinct()


def by_rarest_word(searches: DataFrame) -> DataFrame:
    """Add ``word``: the one of the search's words that fewest searches have."""
    listed = searches.select("words", "place", F.explode("words").alias("word"))
    counts = listed.groupBy("word").agg(F.count("*").alias("n"))
    return listed.join(counts, "word").groupBy("words", "place").agg(F.min_by("word", F.struct("n", "word")).alias("word"))


def matches(events: DataFrame, searches: DataFrame) -> DataFrame:
    """``(words, place, posting_ref)`` for every event and search that match; ``searches`` come :func:`by_rarest_word`."""
    titles = events.select("posting_ref", title_words("Title").alias("title"), place_of("Location").alias("place"))
    found = titles.withColumn("word", F.explode("title")).join(searches, ["place", "word"])
    found = found.where(F.size(F.array_except("words", "title")) == 0)
    return found.select(F.array_join("words", " ").alias("words"), "place", "posting_ref")


def job_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Write one alert per saved search and matching posting, as crawl files arrive.

    The searches are those of the postings table.  ``out_dir/alerts`` gets each alert once,
    whatever is delivered or crawled again: the state keeps every alert written.  A run
    with the same ``out_dir`` goes on where the last one stopped.
    """
    root = (out_dir or work_dir(spark, "job-alerts")).rstrip("/")
    searches = store(by_rarest_word(searches_like(read_postings(spark, source_dir))), "searches")
    alerts = matches(read_feed_stream(spark, source_dir), searches).dropDuplicates(ALERT)
    run_file_sink(alerts, f"{root}/alerts", f"{root}/_checkpoint", trigger)
    release(searches)
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")
