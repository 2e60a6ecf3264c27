"""The crawl feed as a Structured Streaming source, and restart-safe sinks.

Crawl files land in a folder; the stream picks up every file matching a
pattern.  Redeliveries are exact copies of an event and are dropped by their
``event_id``.  The state keeps every id seen, one number per event, and has no
watermark: files may arrive in any order, and a watermark would discard all
events behind it, not only copies.

Sinks are exactly-once across restarts:

* files written by the file sink are committed through its metadata log;
* ``foreachBatch`` sinks write each micro-batch to its own
  ``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure
  replaces its own output instead of adding a second copy;
* running aggregates are kept in the state store; the rows that a micro-batch
  changed are merged into a stored table at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from jobsight.schema import POSTING_FIELDS
from jobsight.sources.keyed_table import KeyedTable

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("posting_ref", StringType(), True),
        StructField("scraped_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
    + [StructField(f, StringType(), True) for f in POSTING_FIELDS]
)

FEED_FILES = "posting_feed*.parquet"
# State kept by the streaming jobs (distinct rows, per-key aggregates) grows with
# the data, so by default it lives in RocksDB on local disk instead of the JVM heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(
    spark: SparkSession, source_dir: str, pattern: str = FEED_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the crawl files in ``source_dir`` whose names match ``pattern``, folders of Parquet files included."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def distinct_event_stream(stream: DataFrame) -> DataFrame:
    """Each event once, in whatever order files arrive."""
    return stream.dropDuplicates(["event_id"])


def _start(spark: SparkSession, writer, trigger: dict | None):
    """Start a query; RocksDB state unless the session names a state store provider.

    The provider is read when the query starts (and kept in its checkpoint),
    so the session setting is restored right after.
    """
    trigger = trigger or {"availableNow": True}
    if spark.conf.get(STATE_STORE_CONF, None):
        return writer.trigger(**trigger).start()
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.unset(STATE_STORE_CONF)


def run_file_sink(stream: DataFrame, sink_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append the stream to Parquet files at ``sink_dir`` (exactly once) and wait for the run to end."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    query = _start(stream.sparkSession, writer.option("path", sink_dir), trigger)
    query.awaitTermination()


def run_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append", trigger: dict | None = None
) -> None:
    """Run ``handle(batch, batch_id)`` for every micro-batch and wait for the run to end."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = _start(stream.sparkSession, writer, trigger)
    query.awaitTermination()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_upserts(changes: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Merge a streaming aggregation into ``table``, micro-batch by micro-batch, and return the table.

    ``changes`` has the newest row of every key that a batch touched (update mode).  The
    stored table is current after each batch and can be read while the job runs.
    """
    run_batches(changes, table.merge, checkpoint, mode="update", trigger=trigger)
    stored = table.read()
    return stored if stored is not None else changes.sparkSession.createDataFrame([], changes.schema)


def latest_changes(spark: SparkSession, log_dir: str, keys: list[str], upto_batch: int | None = None) -> DataFrame:
    """The newest row per key of a change log (the current result table).

    With ``upto_batch`` the table is as it stood after that micro-batch.
    """
    log = spark.read.parquet(log_dir)
    if upto_batch is not None:
        log = log.where(F.col("batch_id") <= upto_batch)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
