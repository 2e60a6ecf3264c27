"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or store results use the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a local master with nothing configured a fresh
temporary folder is used, so notebooks and tests work without setup; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="jobsight-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/jobsight-work/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not change between
    reads (sorted ranges, model inputs).  Survives executor loss, unlike a
    cache of local blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it back.

    Like ``materialize`` this cuts the lineage and survives lost executors;
    later reads also take only the columns they need.  ``release`` removes the
    files; otherwise they go when the Spark application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    folder, files = _folder(spark, path)
    files.deleteOnExit(folder)
    back = spark.read.schema(df.schema).parquet(path)
    back._stored_at = path
    return back


def release(*frames: DataFrame) -> None:
    """Remove the files behind DataFrames that ``store`` returned; nothing may read them afterwards."""
    for df in frames:
        path = getattr(df, "_stored_at", None)
        if path is not None:
            folder, files = _folder(df.sparkSession, path)
            files.delete(folder, True)
            df._stored_at = None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; storage errors are raised, not taken for absence."""
    folder, files = _folder(spark, path)
    return files.exists(folder)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent actions (``name -> zero-argument callable``) from several threads.

    Spark schedules jobs from different threads side by side, so many small
    jobs (report writes, model fits) keep the cluster busy instead of
    running one after another.  Returns ``name -> result``; the first error
    is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
