"""Packing documents into training sequences of a fixed length, by best fit in rounds.

Documents are turned into token ids; those longer than a sequence are cut.  Every task
packs its own pieces by best fit.  Sequences that are full or nearly so are finished.  The
others come together in fewer tasks, where each is one item of the next round.  Only
lengths and places move between rounds, never texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsight.session import store

CAPACITY = 4096
END = 1  # id that closes a document
NEARLY_FULL = 4  # a sequence with at most this many free places is finished
ROWS = 1 << 19  # pieces that one task packs at once
CHUNK_TEXTS = 4096
REMEMBERED = 8 << 20  # characters of words whose ids a worker keeps
TOGETHER = 1024  # new words encoded in one text
MARK = "\0"  # stands between them


class WordIds:
    """Token ids of texts, looked up word by word.

    For tokenizers that drop white space and case, so that words between ASCII white space
    never affect each other's ids.  Each distinct word is encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.ids = np.zeros(0, np.uint32)
        self.begin = np.zeros(1, np.int64)  # word k has the ids begin[k] to begin[k + 1]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text: a mark between them shows where each one's ids end."""
        all_ids, all_sizes = [self.ids], [np.diff(self.begin)]
        for first in range(0, len(words), TOGETHER):
            group = words[first : first + TOGETHER]
            ids = self._encoded([f" {MARK} ".join(group)])[0]
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(group) - 1:
                sizes = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
                ids = np.delete(ids, ends)
            else:  # a word holds the mark
                each = self._encoded(group)
                sizes, ids = np.array([len(i) for i in each]), np.concatenate(each)
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
            self.characters += sum(map(len, group))
            all_ids.append(ids)
            all_sizes.append(sizes)
        self.ids = np.concatenate(all_ids)
        self.begin = np.concatenate([[0], np.cumsum(np.concatenate(all_sizes))])

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (null: none)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Fewer words differ in lower case and without the punctuation after them.  Capitals stay where
        # lowering them first could change ids: before combining marks and in names of special tokens.
        texts = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?])", r"\1 \2")
        texts = pc.if_else(pc.match_substring_regex(texts, r"[A-Z]\pM|<\|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if self.characters > REMEMBERED:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        size = np.diff(self.begin)[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[number] - ends[:-1], size)]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """The lookup of this worker process, kept from task to task."""
    return WordIds(path)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for every item: the largest first, each into the fullest bin that still takes it."""
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    available = 0  # bit f is set if a bin has f free places
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = available >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_free[free].pop()
            if not by_free[free]:
                available ^= 1 << free
        else:
            free, bin_, opened = capacity, opened, opened + 1
        bins[item], places[item] = bin_, capacity - free
        if free > size:
            by_free[free - size].append(bin_)
            available |= 1 << (free - size)
    return bins, places


def _cut(path: str, capacity: int, keep_ids: bool) -> Callable:
    """Pieces of documents, each in a sequence of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        tokenizer = _word_ids(path)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                part = batch.slice(at, CHUNK_TEXTS)
                rows, kept = [], []
                for row, ids in enumerate(tokenizer.encode(part[1])):
                    ids = np.append(ids, np.uint32(END))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity].astype("<u4")
                        rows.append((row, piece, start, len(own), zlib.crc32(own)))
                        kept.append(own.astype(np.int32) if keep_ids else None)
                row, piece, start, length, crc = np.array(rows, np.int64).T
                columns = [part[0].take(pa.array(row)), piece.astype(np.int32), start, length, crc, pa.array(kept, pa.list_(pa.int32()))]
                yield pa.table([*columns, np.arange(len(row)), np.zeros(len(row), np.int64)], names=_COLUMNS)

    return cut


_COLUMNS = ["id", "piece", "start", "length", "ids_crc32", "ids", "sequence", "place"]


def _chunks(tables: Iterator[pa.Table], sorted_: bool) -> Iterator[pa.Table]:
    """Tables of about ``ROWS`` rows that never part the rows of one sequence."""
    held: list[pa.Table] = []
    for table in tables:
        held.append(table)
        if sum(t.num_rows for t in held) >= ROWS:
            whole = pa.concat_tables(held)
            last = whole.num_rows
            if sorted_:  # the last sequence may go on
                sequence = whole["sequence"].to_numpy()
                last = int(np.searchsorted(sequence, sequence[-1]))
            yield whole.slice(0, last)
            held = [whole.slice(last)]
    if sum(t.num_rows for t in held):
        yield pa.concat_tables(held)


def _pack(capacity: int, round_: int, cut: Callable | None = None) -> Callable:
    """One round within a task: sequences become the items of new sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cut(batches) if cut else (pa.Table.from_batches([b]) for b in batches)
        first = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        for chunk in _chunks(tables, sorted_=cut is None):
            length, place = chunk["length"].to_numpy(), chunk["place"].to_numpy()
            item = np.arange(chunk.num_rows) if cut else np.unique(chunk["sequence"].to_numpy(), return_inverse=True)[1]
            bins, places = best_fit(np.bincount(item, length).astype(np.int64), capacity)
            used = np.bincount(bins[item], length).astype(np.int64)
            columns = [chunk[c] for c in _COLUMNS[:6]] + [first + bins[item], place + places[item], used[bins[item]]]
            yield from pa.table(columns, names=[*_COLUMNS, "used"]).to_batches(max_chunksize=1 << 16)
            first += len(used)

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, ids, sequence_id, offset)``, a row per piece of a document.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  A document
    is its ids and a closing id, so an empty or null text has one.  Only documents longer
    than ``capacity`` are cut.  ``start`` counts the document's ids before the piece,
    ``offset`` the ids before it in its sequence; sequences have no gaps.  ``ids`` is null
    unless ``keep_ids``.  Rows that share an id, or have none, are packed one by one; further
    columns are ignored.

    Rounds end when all open sequences fit in one task, or when a round hardly joins any.
    """
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>, sequence bigint, place bigint, used bigint"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = store(texts.mapInArrow(_pack(capacity, 0, _cut(tokenizer, capacity, keep_ids)), schema), "packed")
    is_open = F.col("used") < capacity - NEARLY_FULL
    finished, before, round_ = packed.where(~is_open), None, 1
    while True:
        rest = packed.where(is_open)
        pieces, sequences = rest.agg(F.count("*"), F.count_if(F.col("place") == 0)).first()
        tasks = -(-pieces // ROWS)
        if tasks == 0 or before is not None and (before[0] == 1 or sequences > 0.98 * before[1]):
            break
        items = rest.drop("used").repartition(tasks, "sequence").sortWithinPartitions("sequence")
        packed = store(items.mapInArrow(_pack(capacity, round_), schema), "packed")
        finished, before, round_ = finished.union(packed.where(~is_open)), (tasks, sequences), round_ + 1
    placed = finished.union(rest)
    return placed.select(F.col("id").alias(id_col), *_COLUMNS[1:6], F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))


def fill_sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences themselves, from pieces that kept their ids."""
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("rows"))
    return rows.select("sequence_id", F.flatten("rows.ids").alias("ids"))
