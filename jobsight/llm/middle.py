"""Fill-in-the-middle examples: a document's lines are cut in three and the middle goes last.

A language model trained on such texts learns to write what stands between two given
parts.  One regular expression matches a whole text as a repeated group and keeps every
repetition, so the ends of all lines, and with them both cuts, come from a single match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = r"[^\n]*+\n|[^\n]++"  # possessive: a line is never read twice
_MARK = regex.compile("<[PSM]>")


def _draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on ``seed`` and ``key`` alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINE, percent: int = 100, suffix_first: int = 50, seed: int = 7
) -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    A text of ``n`` units is cut after two random numbers of units.  ``form`` is ``psm``
    (``<P>`` prefix ``<S>`` suffix ``<M>`` middle) or, for ``suffix_first`` percent of
    the documents, ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle).  The text stays
    as it is, with form ``plain`` and no lengths, if it is empty or null, holds one of the
    markers, or isn't among the ``percent`` of documents to transform.  Draws depend on
    ``seed`` and id, so rows that share an id (or have none) share them; further columns
    are ignored.  ``unit`` must match every text when repeated.
    """
    units = f"({unit})*+"

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = regex.compile(units)
        for batch in batches:
            rows = [_cut(whole, text or "", _draws(seed, key), percent, suffix_first) for key, text in zip(batch[0].to_pylist(), batch[1].to_pylist())]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], *(pa.array(c, t) for c, t in zip(columns, types))], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = pairs.schema["id"].dataType.simpleString()
    done = pairs.mapInArrow(transform, f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return done.withColumnRenamed("id", id_col)


def _cut(whole: regex.Pattern, text: str, draws: list[int], percent: int, suffix_first: int) -> tuple:
    ends = [0, *whole.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= percent or _MARK.search(text):
        return n, "plain", None, None, text
    first, second = sorted(ends[d % (n + 1)] for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restore(output: Column, form: Column) -> Column:
    """The document that ``output`` was made from."""
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def middle_digests(docs: DataFrame) -> DataFrame:
    """``fill_in_middle`` with SHA-256 digests of the output and of the text restored from it."""
    done = fill_in_middle(docs)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
