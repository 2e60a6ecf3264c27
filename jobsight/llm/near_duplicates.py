"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

Each text is a weighted set: its runs of five words, weighted by how often they
occur.  The likeness of two texts is the probability Jaccard similarity of these
sets, which for texts without repeated runs is the ordinary Jaccard similarity.

ProbMinHash lets every element of a set arrive again and again as a Poisson
process whose rate is the element's weight; each arrival falls into a random
slot, and a slot keeps its first arrival.  Two texts share a slot's element with
a probability equal to their likeness.  Arrivals later than the time by which
all slots are full can be skipped, so long texts cost little more than reading.

Texts that agree in all slots of a band meet in a bucket.  Buckets name
candidates only: pairs whose signatures differ too much are dropped, and every
link is verified on the whole texts.  A bucket doesn't yield all of its pairs.
First, its first member is compared with the others, which connects most groups
of copies.  Buckets with members that verified links don't connect go on with a
finer signature, compared in blocks of bounded size inside the tasks.  These verify
every likely pair that isn't connected yet and return only links that connect
something, so their number grows with the texts and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.graphs import components
from jobsight.llm.words import scramble, shingles, words_of
from jobsight.session import release, store

BANDS, ROWS = 20, 5  # a pair at similarity 0.8 meets in some band with probability 0.9996
LIKELY = 62 / 100  # share of equal slots; at similarity 0.8 fewer agree in about ten of a million pairs
FINE_SLOTS, FINE_LIKELY = 512, 0.72  # the same for the finer signature
BLOCK, BLOCK_BYTES = 512, 4 << 20  # texts on each side of a comparison, and bytes of their runs of words
PARTS = 8  # elements that each run of words counts as there: likeness stays the same, short texts need fewer arrivals each
BROADCAST_ROWS = 500_000
_U = np.uint64


def band_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket key per text and band, and a byte per text and slot; texts without words get zeros."""
    out, sketch = np.zeros((len(texts), BANDS), np.uint64), np.zeros((len(texts), BANDS * ROWS), np.uint8)
    for words in words_of(texts):
        found = words.per_text() > 0
        slots = _signatures(*shingles(words), words.last - words.first)
        keys = np.zeros((len(slots), BANDS), np.uint64)
        for j in range(ROWS):
            keys = scramble(keys ^ slots[:, j * BANDS : (j + 1) * BANDS])
        out[words.first : words.last] = np.where(found[:, None], scramble(keys + np.arange(BANDS, dtype=np.uint64)), _U(0))
        sketch[words.first : words.last] = slots >> _U(56)
    return out, sketch


def _signatures(shingle: np.ndarray, text: np.ndarray, n: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures: for each text and slot the element that arrives first."""
    sig = np.zeros((n, slots), np.uint64)
    _, at, weight = np.unique(shingle ^ scramble(text.astype(np.uint64)), return_index=True, return_counts=True)
    element, text = shingle[at], text[at]
    horizon = slots * (np.log(slots) + 2) / np.maximum(np.bincount(text, weight, n), 1)
    while len(element):
        part, full = _first_arrivals(element, text, weight, horizon, slots)
        sig[full] = part[full]
        left = ~full[text]  # in these texts a slot is still empty: wait longer
        element, text, weight = element[left], text[left], weight[left]
        horizon *= 3
    return sig


def _first_arrivals(element, text, weight, horizon, slots) -> tuple[np.ndarray, np.ndarray]:
    """Each slot's first element among the arrivals before each text's horizon, and which texts have no empty slot."""
    n = len(horizon)
    first, sig = np.full(n * slots, np.inf), np.zeros(n * slots, np.uint64)
    time, until, base, draw = np.zeros(len(element)), horizon[text], text * slots, scramble(element)
    while True:  # one arrival of every element that still has one in time
        time = time - np.log1p((draw >> _U(11)) * -(2.0**-53)) / weight
        live = np.flatnonzero(time <= until)
        if not len(live):
            break
        time, until, base, draw, weight, element = (x[live] for x in (time, until, base, draw, weight, element))
        draw = scramble(draw)
        where = base + (draw % _U(slots)).astype(np.int64)
        np.minimum.at(first, where, time)
        won = first[where] == time
        sig[where[won]] = element[won]
    return sig.reshape(n, slots), ~np.isinf(first.reshape(n, slots)).any(axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets of shingle hashes."""
    return _likeness(np.unique(a, return_counts=True), np.unique(b, return_counts=True))


def _likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    (a, x), (b, y) = one, other
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    # Elements in order of the ratio x/y; for a shared one, those above it count by x and those below by y.
    both_x, both_y = x[i].astype(float), y[j].astype(float)
    ratio, at = np.unique(both_x / both_y, return_inverse=True)
    sum_x, sum_y = np.bincount(at, both_x), np.bincount(at, both_y)
    above = np.cumsum(sum_x[::-1])[::-1] + (x.sum() - both_x.sum())
    below = np.cumsum(sum_y) - sum_y + (y.sum() - both_y.sum())
    return float(np.sum(1 / (above[at] / both_x + below[at] / both_y)))


def _alike(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in ("a", "b"):  # a text in several pairs is read once
                _, first, pair = np.unique(batch.column(side).to_numpy(), return_index=True, return_inverse=True)
                sets = [np.unique(x, return_counts=True) for x in _shingles_by_text(batch.column(f"text_{side}").take(pa.array(first)))]
                sides.append([sets[i] for i in pair])
            keep = [_likeness(x, y) >= threshold for x, y in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def _shingles_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in words_of(texts):
        hashes, text = shingles(words)
        yield from np.split(hashes, np.searchsorted(text, np.arange(1, words.last - words.first)))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sketch = band_keys(batch.column("text"))
        keys = keys.view(np.int64)
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), bands, pa.array([x.tobytes() for x in sketch], pa.binary())], ["id", "digest", "bands", "sketch"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough slots."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= LIKELY))


def _fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finer signature of each text, a byte per slot, and its runs of words: their hashes, then their counts."""
    for batch in batches:
        for words in words_of(batch.column("text")):
            for first in range(words.first, words.last, BLOCK):
                n = min(first + BLOCK, words.last) - first
                inside = (words.text >= first - words.first) & (words.text < first - words.first + n)
                hashes, text = shingles(words._replace(hashes=words.hashes[inside], text=words.text[inside] - (first - words.first), first=first, last=first + n))
                sets = [np.unique(x, return_counts=True) for x in np.split(hashes, np.searchsorted(text, np.arange(1, n)))]
                parts = scramble(hashes[:, None] + np.arange(PARTS, dtype=np.uint64)).ravel()
                sketch = (_signatures(parts, np.repeat(text, PARTS), n, FINE_SLOTS) >> _U(56)).astype(np.uint8)
                runs = [x.tobytes() + count.astype(np.int64).tobytes() for x, count in sets]
                columns = [batch.column("node")[first : first + n], pa.array([x.tobytes() for x in sketch], pa.binary()), pa.array(runs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "fine", "runs"])


class _Block:
    """Texts of one side of a comparison."""

    def __init__(self, rows: pa.ListScalar):
        node, label, bands, fine, runs = rows.values.flatten()
        self.node, self.label = node.to_numpy(), label.to_numpy().copy()
        self.bands = bands.flatten().to_numpy().reshape(-1, BANDS)
        self.fine = np.frombuffer(b"".join(fine.to_pylist()), np.uint8).reshape(-1, FINE_SLOTS)
        self.runs = [(np.frombuffer(x, np.uint64, len(x) // 16), np.frombuffer(x, np.int64, offset=len(x) // 2)) for x in runs.to_pylist()]


def _links_between(one: _Block, other: _Block, bucket: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect texts with different labels; a pair is compared in the first bucket that it shares."""
    same_block = np.array_equal(one.node, other.node)
    for i, node in enumerate(one.node):
        apart = np.flatnonzero((other.label != one.label[i]) & (other.node > node if same_block else True))
        equal = np.count_nonzero(other.fine[apart] == one.fine[i], axis=1)
        likely = apart[np.argsort(-equal, kind="stable")[: np.count_nonzero(equal >= FINE_LIKELY * FINE_SLOTS)]]
        shared = np.argmax(other.bands[likely] == one.bands[i], axis=1)
        for j in likely[one.bands[i][shared] == bucket]:
            mine, its = one.label[i], other.label[j]
            if mine != its and _likeness(one.runs[i], other.runs[j]) >= threshold:
                one.label[one.label == its] = mine
                other.label[other.label == its] = mine
                yield int(node), int(other.node[j])


def _linked_blocks(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, rows, others in zip(batch.column("bucket").to_pylist(), batch.column("rows"), batch.column("others"), strict=True):
                found = np.array(list(_links_between(_Block(rows), _Block(others), bucket, threshold)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return compare


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(id_col, class_id)`` for every row: the smallest id among the texts its text is linked to.

    Two texts are linked if their likeness is ``threshold`` or more; a class is
    everything that links connect.  Equal texts are always in one class, also
    when ids repeat.  A null or blank text has no words to compare, so its
    row is a class of its own.  Other columns are ignored.
    """
    key_type = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.when(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5(text_col))).alias("digest"),
        F.col(text_col).alias("text"),
    )
    keyed = texts.where("digest is not null").mapInArrow(_keyed, f"id {key_type}, digest binary, bands array<bigint>, sketch binary")
    keyed = store(keyed.withColumn("node", F.monotonically_increasing_id()), "signatures")
    distinct = keyed.groupBy("digest").agg(F.min("node").alias("node"), F.min("id").alias("lowest"))
    distinct = store(distinct, "distinct-texts")

    members = keyed.join(distinct.select("node"), "node", "left_semi").select("node", F.explode("bands").alias("bucket"))
    heads = members.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = store(members.join(heads, "bucket"), "buckets")
    pairs = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    pairs = store(_promising(pairs, keyed), "pairs")
    links = store(_verified(pairs, texts, keyed, threshold), "links")
    labels = store(components(links), "labels")
    apart = store(_unconnected(members, labels), "unconnected")
    fine = store(_texts_of(apart.select("node").distinct(), texts, keyed).mapInArrow(_fine, "node bigint, fine binary, runs binary"), "signatures")
    blocks = store(_blocks(apart, fine.join(keyed.select("node", "bands"), "node")), "blocks")
    found = store(_side_by_side(blocks).mapInArrow(_linked_blocks(threshold), "a bigint, b bigint"), "links")
    links = links.union(found)
    used = [keyed, distinct, members, pairs, labels, apart, fine, blocks]

    classes = distinct.join(components(links), "node", "left").withColumn("root", F.coalesce("label", "node"))
    classes = classes.join(classes.groupBy("root").agg(F.min("lowest").alias("class_id")), "root")
    classes = store(classes.select("digest", "class_id"), "classes")
    plain = texts.select("id", "digest")
    out = plain.where("digest is not null").join(classes, "digest").select("id", "class_id")
    out = out.union(plain.where("digest is null").select("id", F.col("id").alias("class_id")))
    release(*used)
    return out.withColumnRenamed("id", id_col)


def _small(side: DataFrame) -> DataFrame:
    """``side``, to be broadcast if it has few rows."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def _promising(pairs: DataFrame, keyed: DataFrame) -> DataFrame:
    """The pairs of nodes whose signatures are alike."""
    pairs = store(pairs, "candidates")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sketches = _small(store(keyed.select("node", "sketch").join(nodes, "node", "left_semi"), "sketches"))
    both = pairs.join(sketches.selectExpr("node as a", "sketch as sketch_a"), "a").join(sketches.selectExpr("node as b", "sketch as sketch_b"), "b")
    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_likely, "a bigint, b bigint")


def _unconnected(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, but for the first, of buckets in which links don't connect all of these; ``other``: not connected to the first."""
    labels = _small(labels)
    known = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    known = known.join(labels.select(F.col("node").alias("head"), F.col("label").alias("main")), "head", "left")
    known = known.where("node <> head").withColumn("other", F.col("label") != F.coalesce("main", "head"))
    sizes = known.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    return known.select("bucket", "node", "label", "other").join(sizes.where("lo <> hi").drop("lo", "hi"), "bucket")


def _blocks(apart: DataFrame, fine: DataFrame) -> DataFrame:
    """Members of each bucket in blocks, those connected to the first member before the others.

    Members fall into blocks by a hash, so a block holds about ``BLOCK`` of them or ``BLOCK_BYTES``
    at most, and a large bucket spreads over many tasks.
    """
    share = F.greatest(F.lit(1 / BLOCK), F.length("runs") / BLOCK_BYTES)
    shares = apart.join(fine.select("node", share.alias("share")), "node").groupBy("bucket")
    counts = shares.agg(*(F.ceil(F.coalesce(F.sum(F.when(side, F.col("share"))), F.lit(0.0))).alias(name) for name, side in (("mains", ~F.col("other")), ("others", F.col("other")))))
    count = F.greatest(F.when(F.col("other"), F.col("others")).otherwise(F.col("mains")), F.lit(1))
    place = F.pmod(F.xxhash64("node"), count) + F.when(F.col("other"), F.col("mains")).otherwise(0)
    rows = apart.join(counts, "bucket").withColumn("place", place).join(fine, "node")
    return rows.groupBy("bucket", "place", "other").agg(F.collect_list(F.struct("node", "label", "bands", "fine", "runs")).alias("rows"))


def _side_by_side(blocks: DataFrame) -> DataFrame:
    """Each block of others beside those up to itself; connected members needn't be compared with each other."""
    left = blocks.where("other").select("bucket", F.explode(F.expr("sequence(0, place)")).alias("place"), "rows")
    return left.join(blocks.select("bucket", "place", F.col("rows").alias("others")), ["bucket", "place"]).select("bucket", "rows", "others")


def _texts_of(nodes: DataFrame, texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """``(node, text)`` for each of ``nodes``."""
    wanted = keyed.select("node", F.col("id").alias("id_n"), F.col("digest").alias("digest_n")).join(nodes, "node", "left_semi")
    wanted = _small(store(wanted, "wanted"))
    return texts.join(wanted, F.expr("digest = digest_n and id <=> id_n")).select("node", "text").dropDuplicates(["node"])


def _verified(pairs: DataFrame, texts: DataFrame, keyed: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes whose whole texts reach ``threshold``."""
    full = store(_texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts, keyed), "candidates")
    both = pairs.join(full.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(full.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_alike(threshold), "a bigint, b bigint")
