"""Log-likelihood of whole documents by a gated recurrent language model.

Two models share one vocabulary of word hashes.  The base model is the words'
relative frequency over all training documents.  The recurrent model reads a
document word by word and predicts the class of the next one from everything
before it.  The most frequent words form classes of equal size, in which the
state also predicts the word; all other words fall into groups by their first
letters, in which a word's share is its frequency.  Every word, also a new one, so
has a probability, and they sum to one.

The network is trained in numpy by backpropagation through windows of a few
words; the state is carried from window to window, in training and in scoring.
It gets its first weights from a few documents.  Then all training documents are
read, in rounds: every task goes on from the shared weights with its own
documents, and the weights are averaged, each task's by its number of words.  Frequent words' counts are sent to all tasks; the rare words of a
document find theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm.words import scramble, words_of
from jobsight.session import store

CLASS = 32  # words per class, and number of classes: the network knows their product, 1024 words
GROUPS = 64  # groups of all other words
HIDDEN = 32
SENT = 200_000  # words whose counts go to all tasks
LEADING = 18  # bits of a hash that lead to its place among them
SAMPLE = 3000  # documents at most that the first weights come from
SAMPLE_WORDS = 1_500_000  # and words of these, at about three microseconds each
ROUNDS = 3  # parts of the training documents, after each of which weights are averaged
RATE = 0.01  # of learning in the first round
WINDOW = 16
LANES = 128  # documents read side by side for the first weights
MORE_LANES = 512  # and for all documents
ABREAST = 1024  # texts read side by side for their scores
SCORED = 8192  # words at least whose probabilities are computed together
END = np.uint64(0)  # stands for the end of a document
KNOWN = CLASS * CLASS
_LN10 = np.log(10.0)


class Network(NamedTuple):
    """Weights, all float32; ``inputs`` has the three gates' inputs for each known word and group."""

    inputs: np.ndarray  # (KNOWN + GROUPS, 3 * HIDDEN)
    recur: np.ndarray  # (HIDDEN, 3 * HIDDEN)
    to_class: np.ndarray  # (HIDDEN + 1, CLASS + GROUPS), last row: bias
    to_word: np.ndarray  # (CLASS, HIDDEN + 1, CLASS)


def group_of(lead: np.ndarray) -> np.ndarray:
    return (scramble(lead.astype(np.uint64)) % np.uint64(GROUPS)).astype(np.int64)


# States, logits and gradients have a column per word or document.  In memory a state's numbers lie together, apart for each
# gate, so that picking words copies whole runs; logits lie the other way, so that sums over classes add long rows.


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """View of ``(rows, 3 * HIDDEN)`` as ``(3, rows, HIDDEN)``."""
    return weights.reshape(len(weights), 3, HIDDEN).swapaxes(0, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, as the functions below: new arrays cost about as much as the arithmetic."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _step(net: Network, x: np.ndarray, h: np.ndarray):
    """One word of several documents, given as its gates' inputs: the new states, and what backpropagation needs."""
    x = x.reshape(3, HIDDEN, -1)
    a = (h.T @ _by_gate(net.recur)).swapaxes(1, 2)
    keep, reset = _sigmoid(x[:2] + a[:2])
    new = reset * a[2]
    new += x[2]
    np.tanh(new, out=new)
    after = h - new
    after *= keep
    after += new
    return after, (keep, reset, new, a[2])


def _logits(weights: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The last row of ``weights`` is the bias."""
    out = weights[:-1].T @ h
    out += weights[-1][:, None]
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log of the softmax at row ``chosen`` of each column; overwrites ``logits``."""
    logits -= logits.max(axis=0)
    picked = logits[chosen, np.arange(len(chosen))]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=0))


def _classes(token: np.ndarray) -> np.ndarray:
    """Class of a known word, or CLASS + group."""
    return np.where(token < KNOWN, token // CLASS, token - KNOWN + CLASS)


def _sorted(values: np.ndarray, limit: int) -> np.ndarray:
    """Order of small numbers, by a radix sort."""
    return np.argsort(values.astype(np.min_scalar_type(limit)), kind="stable")


def _known_by_class(kind: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Where the known words are, class by class, and each class's part of that."""
    order = _sorted(kind, CLASS + GROUPS)
    edges = np.searchsorted(kind[order], np.arange(CLASS + 1))
    return order[: edges[-1]], [slice(*pair) for pair in pairwise(edges)]


def log_probability(net: Network, h: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class or group, and of the word within its class."""
    kind = _classes(token)
    out = _log_share(_logits(net.to_class, h), kind).astype(float)
    known, classes = _known_by_class(kind)
    h, place = h.T.take(known, axis=0).T, token[known] % CLASS
    for weights, at in zip(net.to_word, classes, strict=True):
        out[known[at]] += _log_share(_logits(weights, h[:, at]), place[at])
    return out


def train(texts: list[np.ndarray], frequency: np.ndarray, most_words: int = SAMPLE_WORDS, seed: int = 5) -> Network:
    """First weights, from documents given as token arrays; ``frequency`` per token sets the first biases."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    net = Network(draw(KNOWN + GROUPS, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN + 1, CLASS + GROUPS) / 10, draw(CLASS, HIDDEN + 1, CLASS) / 10)
    known = np.log(frequency[:KNOWN] + 1.0).reshape(CLASS, CLASS)
    net.to_word[:, -1] = known
    net.to_class[-1] = np.log(np.concatenate([frequency[:KNOWN].reshape(CLASS, CLASS).sum(axis=1), frequency[KNOWN:]]) + 1.0)
    texts = [t for t in texts if len(t)]
    if texts:
        lanes = _lanes(texts, rng)
        steps = max(1, most_words // (len(lanes) * WINDOW))
        rates = (0.01 * (1 - 0.9 * turn / steps) for turn in range(1, steps + 1))
        _descend(net, rates, chain.from_iterable(_windows(lanes) for _ in count()))
    return net


def _lanes(texts: list[np.ndarray], rng: np.random.Generator, most: int = LANES) -> np.ndarray:
    """All texts in random order, cut into lines of equal length; the first words fill up the last line."""
    line = np.concatenate([texts[i] for i in rng.permutation(len(texts))])
    lanes = min(most, max(1, len(line) // WINDOW))
    return np.resize(line, (lanes, -(-len(line) // lanes)))


def _windows(lanes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """One pass: the words given, those wanted, and whether the pass begins."""
    given = np.column_stack([np.zeros(len(lanes), np.int64), lanes[:, :-1]])
    for at in range(0, lanes.shape[1], WINDOW):
        yield given[:, at : at + WINDOW], lanes[:, at : at + WINDOW], at == 0


def _descend(net: Network, rates: Iterable[float], windows: Iterable[tuple[np.ndarray, np.ndarray, bool]]) -> None:
    """Improve ``net`` in place, by Adam, until rates or windows end."""
    moments, h = [(np.zeros_like(w), np.zeros_like(w)) for w in net], None
    for turn, (rate, (given, wanted, begins)) in enumerate(zip(rates, windows, strict=False), 1):
        if begins:
            h = np.zeros((HIDDEN, len(given)), np.float32)
        grads, h = _backpropagate(net, given, wanted, h)
        rate *= min(1, turn / 20)
        for w, g, (m, v) in zip(net, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-6)


def _add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the tasks' weights times their words, and of the words."""
    sums: dict[int, list] = {}
    for batch in batches:
        for part, weights, words in zip(*(batch.column(c) for c in ("part", "weights", "words")), strict=True):
            total = sums.setdefault(part.as_py(), [0.0, 0])
            total[0] = total[0] + np.frombuffer(weights.as_py())
            total[1] += words.as_py()
    columns = [pa.array([w.tobytes() for w, _ in sums.values()], pa.binary()), pa.array(list(sums), pa.int64()), pa.array([n for _, n in sums.values()], pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["weights", "part", "words"])


def train_on_all(net: Network, texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """Go on training with every row of ``texts`` (``id``, ``text``), each read once."""
    schema = "weights binary, part bigint, words bigint"
    for turn in range(ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast((net, vocabulary))

        def fit(batches: Iterator[pa.RecordBatch], sent=sent, rate=RATE / (turn + 1)) -> Iterator[pa.RecordBatch]:
            shared, vocabulary = sent.value
            own, rng, read = Network(*(w.copy() for w in shared)), np.random.default_rng(5), [0]

            def windows():
                for _, words, lead, sizes in _joined(chunk for batch in batches for chunk in _with_ends(batch.column("text"))):
                    read[0] += len(words)
                    yield from _windows(_lanes(np.split(vocabulary.look_up(words, lead)[0], np.cumsum(sizes)[:-1]), rng, MORE_LANES))

            _descend(own, repeat(rate), windows())
            if read[0]:
                columns = [pa.array([(w.astype(float) * read[0]).tobytes() for w in own], pa.binary()), pa.array(range(len(own)), pa.int64()), pa.array(read * len(own), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["weights", "part", "words"])

        some = texts.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("text")
        sums = some.mapInArrow(fit, schema).repartition("part").mapInArrow(_add_weights, schema).collect()
        if sums:
            weights = [np.frombuffer(r.weights) / r.words for r in sorted(sums, key=lambda r: r.part)]
            net = Network(*(w.reshape(old.shape).astype(np.float32) for w, old in zip(weights, net, strict=True)))
        sent.unpersist()
    return net


def _softmax_gradient(weights: np.ndarray, grad: np.ndarray, h: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the states, for the loss of choosing ``chosen``; that of the weights is added to ``grad``."""
    p = _softmax(_logits(weights, h))
    p[chosen, np.arange(len(chosen))] -= 1
    grad[:-1] += h @ p.T
    grad[-1] += p.sum(axis=1)
    return (p.T @ weights[:-1].T).T


def _backpropagate(net: Network, given: np.ndarray, wanted: np.ndarray, h: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients over one window, and the state after it.  A state is empty where a document begins."""
    n, length = given.shape
    given, target = given.T.ravel(), wanted.T.ravel()
    grads = [np.zeros_like(w) for w in net]
    inputs, recur = np.ascontiguousarray(_by_gate(net.inputs)), _by_gate(net.recur)
    kind, goes_on = _classes(target), (given != 0).astype(inputs.dtype)
    before, states = np.empty((2, n * length, HIDDEN), inputs.dtype).swapaxes(1, 2)
    steps, past = [slice(t * n, t * n + n) for t in range(length)], []
    for at in steps:
        before[:, at] = h * goes_on[at]
        h, parts = _step(net, inputs.take(given[at], axis=1).swapaxes(1, 2), before[:, at])
        states[:, at] = h
        past.append(parts)
    # All outputs at once.
    back = _softmax_gradient(net.to_class, grads[2], states, kind)
    known, classes = _known_by_class(kind)
    x, place = states.T.take(known, axis=0).T, target[known] % CLASS
    within = np.empty_like(x)
    for weights, grad, at in zip(net.to_word, grads[3], classes, strict=True):
        within[:, at] = _softmax_gradient(weights, grad, x[:, at], place[at])
    back.T[known] += within.T
    # Back through the states; the inputs' gradients are summed per word at the end.
    d_x, d_a = np.empty((2, 3, n * length, HIDDEN), inputs.dtype)
    carried = np.zeros_like(h)
    for at, (keep, reset, new, a) in zip(reversed(steps), reversed(past), strict=True):
        d = back[:, at] + carried
        kept = d * keep
        d_new = (d - kept) * (1 - new * new)
        through = d_new * reset
        d_x[0, at] = (kept * (1 - keep) * (before[:, at] - new)).T
        d_x[1, at] = (through * a * (1 - reset)).T
        d_x[2, at] = d_new.T
        d_a[:2, at] = d_x[:2, at]
        d_a[2, at] = through.T
        carried = (kept + (d_a[:, at] @ recur.swapaxes(1, 2)).sum(axis=0).T) * goes_on[at]
    _by_gate(grads[1])[:] = before @ d_a
    order = _sorted(given, KNOWN + GROUPS)
    first = np.flatnonzero(np.diff(given[order], prepend=-1))
    _by_gate(grads[0])[:, given[order[first]]] = np.add.reduceat(d_x.take(order, axis=1), first, axis=1)
    for g in grads:
        g /= n * length
        np.clip(g, -1, 1, out=g)
    return grads, h


class Vocabulary(NamedTuple):
    """Frequent words in order of their hash, with their counts and tokens; the last entry stands for no word."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray  # below KNOWN: the network's word; -1: by its group
    starts: np.ndarray  # first entry whose hash has these leading bits, or a later one

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> Vocabulary:
        order = np.argsort(hashes)
        hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        starts = np.searchsorted(hashes, np.arange(1 << LEADING, dtype=np.uint64) << np.uint64(64 - LEADING))
        return cls(hashes, np.append(counts[order], -1), np.append(tokens[order], -1), starts.astype(np.int32))

    def look_up(self, hashes: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token and count of each word; the count of a word that isn't here is -1."""
        at = self.starts[(hashes >> np.uint64(64 - LEADING)).astype(np.int64)]
        before = np.flatnonzero(self.hashes[at] < hashes)
        while len(before):
            at[before] += 1
            before = before[self.hashes[at[before]] < hashes[before]]
        here = self.hashes[at] == hashes
        token = np.where(here, self.tokens[at], -1)
        return np.where(token >= 0, token, KNOWN + group_of(lead)), np.where(here, self.counts[at], -1)


def _with_ends(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, leads and lengths of whole texts, each closed by END, in chunks; first the number of the first text."""
    for words in words_of(texts):
        sizes = words.per_text()
        ends = np.cumsum(sizes)
        yield words.first, np.insert(words.hashes, ends, END), np.insert(words.lead, ends, 0), sizes + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a batch's words, with their groups."""
    for batch in batches:
        chunks = [(h, lead) for _, h, lead, _ in _with_ends(batch.column("text"))]
        if chunks:
            hashes, lead = map(np.concatenate, zip(*chunks, strict=True))
            unique, at, n = np.unique(hashes, return_index=True, return_counts=True)
            columns = [pa.array(unique.view(np.int64)), pa.array(group_of(lead[at]), pa.int32()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "group", "n"])


def _likelihoods(net: Network, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum over each text of its tokens' log probabilities, by reading texts of similar length side by side."""
    order, begin, out = np.argsort(-sizes, kind="stable"), np.cumsum(sizes) - sizes, np.zeros(len(sizes))
    for at in range(0, len(sizes), ABREAST):
        texts = order[at : at + ABREAST]
        out[texts] = _read(net, tokens, begin[texts], sizes[texts])
    return out


def _read(net: Network, tokens: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The sums for texts that begin at ``begin``, long ones first."""
    total = np.zeros(len(size))
    h, given = np.zeros((len(size), HIDDEN), np.float32).T, np.zeros(len(size), np.int64)
    inputs = np.ascontiguousarray(_by_gate(net.inputs))
    t, n = 0, len(size)
    while n:
        # When few texts go on, the words of many steps are scored together.
        states, wanted, whose, words = [], [], [], 0
        while n and words < SCORED:
            h, _ = _step(net, inputs.take(given[:n], axis=1).swapaxes(1, 2), h[:, :n])
            given = tokens[begin[:n] + t]
            states.append(h.T)
            wanted.append(given)
            whose.append(np.arange(n))
            t, words = t + 1, words + n
            n = int(np.searchsorted(-size, -t, "left"))  # texts longer than t
        score = log_probability(net, np.concatenate(states).T, np.concatenate(wanted))
        total += np.bincount(np.concatenate(whose), score, len(total))
    return total


def in_test(doc_id: Column) -> Column:
    """Whether a document is held out: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Tokens are the words and one end.  Scores are log10 probabilities of the whole text: of
    the word frequencies, with half a count added for each word and for new ones
    (``base_score``), and of the recurrent model (``score``).  A null text has only its end.
    ``n_known`` counts the tokens that occur in training documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), in_test(F.col(id_col)).alias("held_out"), "text")
    counted = rows.where("not held_out").select("text").mapInArrow(_count_words, "word bigint, `group` int, n bigint")
    counts = store(counted.groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n")), "word-counts")
    sums = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    train_tokens, distinct = sums.n or 0, sums.v
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    # The end takes the first token, so that a state knows where a document begins.
    first = np.argsort(hashes != END, kind="stable")
    hashes, n, group = hashes[first], n[first], top["group"].to_numpy()[first]
    tokens = np.where(np.arange(len(hashes)) < KNOWN, np.arange(len(hashes)), -1)
    # What a group's words weigh together: their counts and half a one each, and half a one for new words.
    group_sums = np.full(GROUPS, 0.5)
    for r in counts.groupBy("group").agg(F.sum(F.col("n") + 0.5).alias("weight")).collect():
        group_sums[r.group] += r.weight
    np.subtract.at(group_sums, group[:KNOWN], n[:KNOWN] + 0.5)
    group_sums = np.maximum(group_sums, 0.5)
    vocabulary = Vocabulary.of(hashes, n, tokens)

    frequency = np.concatenate([np.pad(n[:KNOWN], (0, max(0, KNOWN - len(n)))), group_sums])
    sample = rows.where("not held_out").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            for _, words, lead, sizes in _with_ends(batch.column("text")):
                texts += np.split(vocabulary.look_up(words, lead)[0], np.cumsum(sizes)[:-1])
        net = train(texts, frequency)
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in net], pa.binary()), pa.array(range(len(net)))], ["weights", "part"])

    shapes = [(KNOWN + GROUPS, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN + 1, CLASS + GROUPS), (CLASS, HIDDEN + 1, CLASS)]
    weights = sorted(sample.coalesce(1).mapInArrow(fit, "weights binary, part bigint").collect(), key=lambda r: r.part)
    if weights:
        net = Network(*(np.frombuffer(r.weights, np.float32).reshape(s) for r, s in zip(weights, shapes, strict=True)))
    else:  # no training documents
        net = train([], frequency)
    net = train_on_all(net, rows.where("not held_out"), vocabulary)
    sent = spark.sparkContext.broadcast((net, vocabulary, np.log10(group_sums)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, vocabulary, log_groups = sent.value
        for batch in batches:
            for first, words, lead, sizes in _joined(_with_ends(batch.column("text"))):
                token, count = vocabulary.look_up(words, lead)
                text = np.repeat(np.arange(len(sizes)), sizes)
                here, grouped = count >= 0, token >= KNOWN
                word = np.log10(np.maximum(count, 0) + 0.5)
                base = np.bincount(text[here], word[here], len(sizes))
                within = np.where(grouped, np.where(here, word, 0) - log_groups[np.maximum(token - KNOWN, 0)], 0)
                model = _likelihoods(net, token, sizes) / _LN10 + np.bincount(text, within, len(sizes))
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(text[~here], minlength=len(sizes)))]).astype(np.int32), words[~here].view(np.int64))
                part = batch.slice(first, len(sizes))
                known = np.bincount(text[here], minlength=len(sizes))
                columns = [part.column("id"), part.column("held_out"), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base), pa.array(model), rare]
                yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])

    schema = f"id {dict(rows.dtypes)['id']}, held_out boolean, n_tokens bigint, n_known bigint, base double, model double, rare array<bigint>"
    scored = store(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    # Rare words: their counts are joined and summed per document.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("words"))
    out = scored.drop("rare").join(rare, "row", "left")
    words = F.coalesce("words", F.lit(0.0))
    every = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return out.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + words - F.col("n_tokens") * every).alias("base_score"),
        (F.col("model") + words).alias("score"),
    )


def _joined(chunks, words: int = 1_000_000):
    """Chunks put together until they hold about ``words`` words: more texts to read side by side."""
    kept, size = [], 0
    for chunk in chunks:
        kept.append(chunk)
        size += len(chunk[1])
        if size >= words:
            yield (kept[0][0], *(np.concatenate(x) for x in list(zip(*kept, strict=True))[1:]))
            kept, size = [], 0
    if kept:
        yield (kept[0][0], *(np.concatenate(x) for x in list(zip(*kept, strict=True))[1:]))
