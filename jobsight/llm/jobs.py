"""The operators as jobs over a folder of tables: ``(spark, tables_dir)`` -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import middle, mixing, neighbours, packing, pieces, recurrent_lm, shards, top_scores, toxicity, url_filter
from jobsight.llm.near_duplicates import near_duplicate_classes
from jobsight.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other? One row per document with its class."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, found in groups that a graph links."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, with the text that decoding gives back."""
    return pieces.encode_documents(_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document? Scores of a recurrent language model beside those of word counts."""
    return recurrent_lm.score_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shard does each document go to, so that none exceeds its byte limit?"""
    return shards.assign_shards(_table(spark, tables_dir, "documents"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact five best matches of every fiftieth vector."""
    return top_scores.top_scores(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages do the URL rules allow?"""
    return url_filter.judge_urls(spark, _table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document? Learned from the labels that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(toxicity.training_rows(docs, _table(spark, tables_dir, "labels")))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document does the mix of sources take?"""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests that show it can be restored."""
    return middle.middle_digests(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which place in which training sequence does each document get, so that few places stay empty?"""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer).drop("ids")
