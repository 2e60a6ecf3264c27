"""A corpus pipeline: reject toxic documents, drop near copies, mix the sources, encode as tokens.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
stores what a stage returns as Parquet in the shared checkpoint folder and
hands it to the next one.  Every stage takes an empty table, and columns of any name beside
``doc_id``, ``text`` and ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.mixing import mix
from jobsight.llm.near_duplicates import near_duplicate_classes
from jobsight.llm.pieces import encode_documents
from jobsight.llm.toxicity import fit_toxicity, score_toxicity, training_rows
from jobsight.session import store
from jobsight.sources.tables import table_path


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number per row, and its column's name: a stored table gives the same ones at every read."""
    name = "_row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject.

    Null and empty texts stay.  Rows that share an id, or have none, are judged one by one.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_toxicity(training_rows(docs, labels))
    rows, row = _numbered(docs)
    toxic = score_toxicity(rows, model, id_col=row).where("predicted = 1").select(row)
    return rows.join(toxic, row, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first row.

    Texts without words are copies of nothing, so all of them stay.
    """
    rows, row = _numbered(docs)
    first = near_duplicate_classes(rows, id_col=row).where(F.col(row) == F.col("class_id")).select(row)
    return rows.join(first, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; one that the mix takes twice is there twice.

    Texts without words take nothing of the budget and come once; a null source is a source.
    """
    rows, row = _numbered(docs)
    copies = mix(rows, id_col=row).where("copies > 0").select(row, F.explode(F.expr("sequence(1, copies)")))
    return rows.join(copies, row).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the text they decode to (both null for a null text)."""
    return encode_documents(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
