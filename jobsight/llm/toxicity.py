"""Toxicity of texts: a lexicon trie met by Levenshtein automata, weighed by context.

The lexicon is learned from labelled documents: word stems that are far more
common in toxic than in other documents.  A word of a text matches a stem that it
begins with, with at most one letter changed, added or left out.  The automata of
all stems run together over the trie as one deterministic automaton, built
as words come in, so most words are dismissed after two or three letters.

A match inside quotation marks or near a word of reporting counts as quotation,
any other as abuse.  How much each kind of match weighs is fitted on the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 12_000  # labelled documents at most that the lexicon and the weights are fitted on
THRESHOLD = 0.3
STEM = (4, 14)  # letters
FUZZY = 5  # stems of fewer letters match exactly only
WINDOW = 6  # words on each side that may mark a quotation
REMEMBERED = 400_000
#: Words of reporting speech in English, German, French and Spanish.
REPORTING = frozenset("said says called quote quoted wrote sagte nannte zitat schrieb dit appelé citation écrit dijo llamó cita escribió".split())
_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»‹›]")


class StemAutomaton:
    """Which stem a word begins with, exactly or with one edit."""

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.final: list[int] = [0]  # length of the stem that ends at the node, else 0
        for stem in stems:
            at = 0
            for char in stem:
                if char not in self.children[at]:
                    self.children[at][char] = len(self.children)
                    self.children.append({})
                    self.final.append(0)
                at = self.children[at][char]
            self.final[at] = len(stem)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.found: list[int] = []  # 2: a stem was read exactly, 1: with an edit, 0: none yet
        self._state(frozenset())  # state 0: nothing can match any more
        self.start = self._state(self._closed({(0, 0)}))

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """``places`` (trie node, edits) with those that leaving out a letter reaches."""
        return frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})

    def _state(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.sets)
            self.sets.append(places)
            self.moves.append({})
            kinds = [2 - edits for node, edits in places if self.final[node] and (not edits or self.final[node] >= FUZZY)]
            self.found.append(max(kinds, default=0))
        return self.states[places]

    def _move(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after |= {(child, 1) for child in self.children[node].values()}  # another letter
        self.moves[state][char] = out = self._state(self._closed(after))
        return out

    def match(self, word: str) -> int:
        """2 if ``word`` begins with a stem, 1 if it does but for one edit, else 0."""
        state, best = self.start, 0
        for char in word:
            after = self.moves[state].get(char)
            state = self._move(state, char) if after is None else after
            if not state:
                break
            if self.found[state] > best:
                best = self.found[state]
                if best == 2:
                    break
        return best


class ToxicityModel(NamedTuple):
    stems: list[str]
    weights: list[float]  #: bias, then abuse and quotation, each for exact and edited matches


def _counts(text: str | None, automaton: StemAutomaton, memory: dict[str, int]) -> list[float]:
    """Matches in ``text``: exact abuse, edited abuse, exact quotation, edited quotation."""
    out = [0.0] * 4
    if not text:
        return out
    words = text.lower()
    hits = {}
    for word in set(_WORD.findall(words)):
        kind = memory.get(word)
        if kind is None:
            if len(memory) >= REMEMBERED:
                memory.clear()
            kind = memory[word] = automaton.match(word)
        if kind:
            hits[word] = kind
    if hits:
        spans = list(_WORD.finditer(words))
        for n, span in enumerate(spans):
            if kind := hits.get(span[0]):
                near = spans[max(0, n - WINDOW) : n + WINDOW + 1]
                before, after = words[near[0].start() : span.start()], words[span.end() : near[-1].end()]
                quoted = any(w[0] in REPORTING for w in near) or (len(_QUOTES.findall(before)) % 2 and _QUOTES.search(after))
                out[2 * bool(quoted) + (kind == 1)] += 1
    return out


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.minimum(counts, 5)])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a batch hold a word with each beginning."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({w[:n] for w in words for n in range(STEM[0], min(len(w), STEM[1]) + 1)})
        stems = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()), pa.array([counts[0][s] for s in stems], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "other"])


def _settings(stems: set[str]):
    """Each of ``stems`` with every word that stands before it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                words = _WORD.findall((text or "").lower())
                for before, word in zip(["", *words], words, strict=False):
                    found |= {(word[:n], before) for n in range(STEM[0], min(len(word), STEM[1]) + 1) if word[:n] in stems}
            columns = list(zip(*found, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["stem", "before"])

    return find


def _choose_stems(rows: list, settings: dict[str, int], toxic_share: float, tried: int) -> list[str]:
    """Stems too common in toxic documents for chance; of nested ones the longest that loses hardly any evidence.

    A stem counts once per word that it follows, so the rare words of one toxic text with many copies don't pass.
    """
    kept = {}
    for r in rows:
        toxic = min(r.toxic, settings.get(r.stem, 0))
        n = toxic + r.other
        evidence = toxic * math.log(toxic / n / toxic_share) if toxic else 0.0
        if r.other:
            evidence += r.other * math.log(r.other / n / (1 - toxic_share))
        if evidence > math.log(tried) + 2:  # as many stems were tried, some would look toxic by chance
            kept[r.stem] = evidence
    shortened = {s[:-1] for s in kept if kept[s] >= 0.95 * kept.get(s[:-1], math.inf)}
    best = kept.keys() - shortened
    return sorted(s for s in best if not any(s[:n] in best for n in range(STEM[0], len(s))))


def _evidence(toxic: Column, other: Column, toxic_share: float) -> Column:
    """How much better a stem's own share of toxic documents explains its counts than the share of all."""
    part = lambda n, share: F.when(n > 0, n * F.log(n / (toxic + other) / share)).otherwise(0.0)
    return part(toxic, toxic_share) + part(other, 1 - toxic_share)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``labelled`` (``text``, ``toxic`` 0 or 1), as ``training_rows`` gives them.

    Without toxic or without other rows nothing can be learned: every text then scores 0.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    spark_rows = rows.repartition(12).persist()
    n = {r.toxic: r["count"] for r in spark_rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        spark_rows.unpersist()
        return ToxicityModel([], [-20.0, 0.0, 0.0, 0.0, 0.0])
    found = spark_rows.mapInArrow(_stem_counts, "stem string, toxic bigint, other bigint")
    found = found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 0").persist()
    share, tried = n[1] / (n[0] + n[1]), found.count()
    leaning = F.col("toxic") / n[1] > 2 * F.col("other") / n[0]
    # A stem that fails here fails below too, where repeated settings count once.
    top = found.where(leaning & (_evidence(F.col("toxic"), F.col("other"), share) > math.log(tried) + 2)).collect()
    toxic_rows = spark_rows.where("toxic = 1").select("text")
    settings = toxic_rows.mapInArrow(_settings({r.stem for r in top}), "stem string, before string").distinct().groupBy("stem").count()
    stems = _choose_stems(top, dict(map(tuple, settings.collect())), share, tried)
    found.unpersist()
    counted = spark_rows.mapInArrow(_counter(stems, ["toxic"]), "toxic int, counts array<double>").toPandas()
    spark_rows.unpersist()
    return ToxicityModel(stems, _fit_weights(_features(np.stack(counted["counts"])), counted["toxic"].to_numpy(float)))


def _counter(stems: list[str], keep: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, memory = StemAutomaton(stems), {}
        for batch in batches:
            counts = [_counts(t, automaton, memory) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(counts, pa.list_(pa.float64()))], [*keep, "counts"])

    return count


def _fit_weights(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method; the ridge keeps matches never seen at weight 0."""
    ridge = np.diag([1e-3, *[0.05] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    return w.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, score, predicted)`` for every row, from the text alone.

    ``score`` is the probability of being toxic; a null or empty text has that of a
    text without matches.  ``predicted`` is 1 from a score of 0.3.
    """
    count = _counter(model.stems, ["id"])
    weights = np.array(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count(batches):
            counts = np.array(batch.column("counts").to_pylist()).reshape(-1, 4)
            p = 1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))], ["id", "score", "predicted"])

    rows = docs.selectExpr(f"`{id_col}` as id", "text")
    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double, predicted int").withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts with their labels, without the held-out ones: at most ``sample`` ids, chosen by their hash.

    Ids are chosen before any text is read, and the few chosen ones go to the texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
