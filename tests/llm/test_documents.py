"""Operators over documents: brute-force versions, exact round trips, odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsight.llm import mixing, near_duplicates, pieces, recurrent_lm, shards, toxicity, words

# Invented words; the texts only need to differ.
VOCABULARY = ["".join(p) for p in product("bdgkmt", "aeiou", "lnrs")]
ODD = [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, "one", None), (4, "one", None), (5, "x" * 100_000, "b"), (None, "no id", "b")]


@pytest.fixture
def docs(spark):
    """A documents table with an extra column whose name operators use themselves."""

    def make(*rows):
        return spark.createDataFrame([(i, t, s, i) for i, t, s in rows], "doc_id bigint, text string, source string, id bigint")

    return make


@pytest.fixture
def array():
    return lambda texts: pa.array(texts, pa.string())


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def _shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def _likeness(a, b):
    """Probability Jaccard similarity, straight from its definition."""
    every = a.keys() | b.keys()
    return sum(1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in every) for i in a.keys() & b.keys())


def test_words_and_shingles_match_plain_python(array):
    texts = ["A b  c\td e f", None, "", "é É Ab ab", "x", " y\n"]
    hashes = defaultdict(set)
    for chunk in words.words_of(array(texts)):
        for h, t in zip(chunk.hashes, chunk.text + chunk.first, strict=True):
            hashes[int(t)].add(int(h))
        per_text = chunk.per_text().tolist()
    assert per_text == [6, 0, 0, 4, 1, 1]
    assert len(hashes[3]) == 3  # only A to Z are lowered


def test_likeness_matches_its_definition(array):
    for seed in range(20):
        a = _text(seed, 40)
        b = a.replace(a.split()[7], "other", 1) + " " + a[: seed * 8]
        x, y = near_duplicates._shingles_by_text(array([a, b]))
        assert near_duplicates.likeness(x, y) == pytest.approx(_likeness(_shingles(a), _shingles(b)))


def test_signatures_estimate_likeness(array):
    base = _text(1, 400).split()
    texts = [" ".join(base), " ".join(base[:330] + _text(2, 70).split())]
    sketch = near_duplicates.band_keys(array(texts))[1]
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(_likeness(*map(_shingles, texts)), abs=0.2)


def _classes(ids, links):
    """The smallest id that each of ``ids`` is connected to; ``links`` in both directions."""
    label, before = {i: i for i in ids}, None
    while label != before:
        before = dict(label)
        for i, j in links:
            label[i] = min(label[i], label[j])
    return label


def test_near_duplicate_classes_match_brute_force(spark, docs):
    rows = []
    for family in range(12):
        base = _text(family, 80).split()
        for copy in range(family + 1):
            changed = list(base)
            for at in random.Random(family * 100 + copy).sample(range(80), copy % 4):
                changed[at] = "changed"
            rows.append((len(rows) + 10, " ".join(changed), "s"))
    sets = {i: _shingles(t) for i, t, _ in rows}
    links = [(i, j) for i in sets for j in sets if i != j and _likeness(sets[i], sets[j]) >= 0.8]
    label = _classes(sets, links)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(*rows)).collect()}
    assert got == label


def test_family_around_the_threshold_loses_no_link(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # several blocks per bucket
    base, rows = _text(5, 200).split(), []
    for copy in range(80):  # the first copy is far from most others
        changed = list(base)
        for at in random.Random(copy).sample(range(200), 6 if copy < 3 else 2 + copy % 5):
            changed[at] = f"changed{copy}"
        rows.append((copy, " ".join(changed), "s"))
    sets = {i: _shingles(t).keys() for i, t, _ in rows}  # no run of words repeats within a text
    links = [(i, j) for i in sets for j in sets if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    expected = _classes(sets, links)
    assert 1 < len(set(expected.values())) < 75
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(*rows)).collect()}
    assert got == expected


def test_odd_rows_of_near_duplicates(docs):
    got = sorted(map(tuple, near_duplicates.near_duplicate_classes(docs(*ODD)).collect()), key=repr)
    assert got == sorted([(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (None, None)], key=repr)
    assert near_duplicates.near_duplicate_classes(docs(*ODD).limit(0)).count() == 0


def test_mix_reaches_targets_and_repeats(docs):
    rows = [(i, _text(i, 1 + i % 9), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    mixed = mixing.mix(docs(*rows))
    got = mixed.collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix(docs(*rows).repartition(7)).collect()), key=repr)


def test_odd_rows_of_mix(docs):
    assert mixing.mix(docs(*ODD)).count() == len(ODD)
    assert mixing.mix(docs(*ODD).limit(0)).count() == 0


def test_shards_fit_and_only_full_ones_split(docs):
    rows = [(i, "x" * (i % 50), "s") for i in range(4000)] + [(-1, "y" * 5000, "s")] + [(-2, "z" * 90, "s")] * 40
    got = shards.assign_shards(docs(*rows), limit_bytes=1000).collect()
    size, members = Counter(), Counter()
    for r in got:
        size[r.shard] += r.bytes
        members[r.shard] += 1
    assert len(got) == len(rows)
    assert all(size[s] <= 1000 or members[s] == 1 for s in size)
    assert all(r.shard_bytes == size[r.shard] for r in got)
    for s in [s for s in size if s and "." not in s]:  # the bucket that split was too large
        assert sum(n for t, n in size.items() if t.startswith(s[:-1])) > 1000


def test_odd_rows_of_shards(docs):
    assert shards.assign_shards(docs(*ODD)).count() == len(ODD)
    assert shards.assign_shards(docs(*ODD).limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    table = docs(*[(i, "x" * 30, "s") for i in range(200)])
    shards.write_shards(table, shards.assign_shards(table, limit_bytes=1000), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).select(table.columns).exceptAll(table).isEmpty()


@pytest.fixture(scope="module")
def model():
    with open(pieces.default_model(), "rb") as f:
        return f.read()


def test_encoding_matches_the_library(model):
    """The installed library segments the same way, once it is told to treat the pieces' scores as log probabilities."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    scored, rank = proto.ModelProto(), 2
    scored.ParseFromString(model)
    scored.trainer_spec.model_type = 1
    for piece in scored.pieces:
        if piece.type in (1, 4):
            piece.score, rank = -math.log(rank), rank + 1
    library = sentencepiece.SentencePieceProcessor(model_proto=scored.SerializeToString())
    own = pieces.Pieces.load(model)
    for text in [" a  b\n c", "", "   ", "\U0001f600 z€", "The quick brown fox jumped over it.", *map(_text, range(50))]:
        assert own.encode(text) == library.encode(text)


def test_decoding_restores_every_text(docs, model):
    texts = ["a b", " lead", "trail ", "\t\n\r", "é ü \U0001f600 漢字", "", None, "x" * 50_000]
    got = {r.doc_id: r for r in pieces.encode_documents(docs(*[(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert [got[i].decoded for i in range(len(texts))] == texts
    assert [got[i].n_tokens for i in (5, 6)] == [0, 0]


def test_network_gradients(monkeypatch):
    """Backpropagation agrees with finite differences."""
    rng = np.random.default_rng(0)
    k, h, g = recurrent_lm.KNOWN, recurrent_lm.HIDDEN, recurrent_lm.GROUPS
    c = recurrent_lm.CLASS
    net = recurrent_lm.Network(*(rng.standard_normal(s) * 0.3 for s in [(k + g, 3 * h), (h, 3 * h), (h + 1, c + g), (c, h + 1, c)]))
    given, wanted = np.array([[0, 5, 1040], [7, 0, 3]]), np.array([[5, 1040, 0], [0, 3, 900]])

    def loss():
        state, total = np.zeros((h, 2)), 0.0
        for t in range(3):
            state = recurrent_lm._step(net, net.inputs[given[:, t]].T, np.where(given[:, t] == 0, 0, state))[0]
            total -= recurrent_lm.log_probability(net, state, wanted[:, t]).sum()
        return total / 6

    grads, _ = recurrent_lm._backpropagate(net, given, wanted, np.zeros((h, 2)))
    for weights, grad, at in zip(net, grads, [(5, 3), (2, 40), (1, 20), (0, 4, 5)], strict=True):
        kept = weights[at]
        weights[at] = kept + 1e-5
        up = loss()
        weights[at] = kept - 1e-5
        down = loss()
        weights[at] = kept
        assert grad[at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-7)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    k, h, g, c = recurrent_lm.KNOWN, recurrent_lm.HIDDEN, recurrent_lm.GROUPS, recurrent_lm.CLASS
    net = recurrent_lm.Network(*(rng.standard_normal(s) for s in [(k + g, 3 * h), (h, 3 * h), (h + 1, c + g), (c, h + 1, c)]))
    state = np.repeat(rng.standard_normal((h, 1)), k + g, axis=1)
    assert np.exp(recurrent_lm.log_probability(net, state, np.arange(k + g))).sum() == pytest.approx(1)


def test_long_texts_are_scored_in_few_large_blocks(monkeypatch):
    """Texts of very different lengths get the sums of reading each alone, and no small block per few words."""
    rng = np.random.default_rng(2)
    net = recurrent_lm.train([], np.ones(recurrent_lm.KNOWN + recurrent_lm.GROUPS))
    sizes = np.array([1, 6000, 3, 40, 1, 900])
    tokens = rng.integers(0, recurrent_lm.KNOWN + recurrent_lm.GROUPS, sizes.sum())
    plain = []
    for text in np.split(tokens, np.cumsum(sizes)[:-1]):
        h, total = np.zeros((recurrent_lm.HIDDEN, 1), np.float32), 0.0
        for given, wanted in zip([0, *text[:-1]], text, strict=True):
            h, _ = recurrent_lm._step(net, net.inputs[[given]].T, h)
            total += recurrent_lm.log_probability(net, h, np.array([wanted]))[0]
        plain.append(total)
    blocks, whole = [], recurrent_lm.log_probability
    monkeypatch.setattr(recurrent_lm, "log_probability", lambda net, h, token: blocks.append(len(token)) or whole(net, h, token))
    assert recurrent_lm._likelihoods(net, tokens, sizes) == pytest.approx(plain, rel=1e-5)
    assert sum(blocks) == sizes.sum() and len(blocks) == 1


def test_vocabulary_finds_every_word_and_no_other():
    rng = np.random.default_rng(3)
    last = 2**64 - 1
    close = np.arange(50, dtype=np.uint64) * np.uint64(2) + np.uint64(7)  # all with the same leading bits
    known = np.concatenate([np.array([0, last], np.uint64), close, rng.integers(1000, last, 5000, np.uint64)])
    asked = np.concatenate([known, close + np.uint64(1), rng.integers(1000, last, 5000, np.uint64)])
    lead = np.zeros(len(asked), np.int64)
    for words in (known, known[2:], known[:0]):
        counts = {int(w): i + 1 for i, w in enumerate(words)}
        vocabulary = recurrent_lm.Vocabulary.of(words, np.arange(len(words)) + 1, np.arange(len(words)) % 9 - 1)
        token, count = vocabulary.look_up(asked, lead)
        assert count.tolist() == [counts.get(int(w), -1) for w in asked]
        group = recurrent_lm.KNOWN + recurrent_lm.group_of(lead[:1])[0]
        assert token.tolist() == [group if n < 0 or (n - 1) % 9 == 0 else (n - 1) % 9 - 1 for n in count.tolist()]


def test_language_model_learns_context_and_counts_exactly(docs):
    """Two made-up languages: once a text has begun, its words are half as surprising."""
    half = len(VOCABULARY) // 2
    rows = [(i, " ".join(random.Random(i).choices(VOCABULARY[:half] if i % 2 else VOCABULARY[half:], k=80)), "s") for i in range(400)]
    got = recurrent_lm.score_documents(docs(*rows, (1000, None, None), (1001, "never Seen", "s"))).collect()
    held = [r for r in got if r.held_out and r.n_tokens == 81]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95
    odd = {r.doc_id: r for r in got}
    assert (odd[1000].n_tokens, odd[1001].n_tokens) == (1, 3)
    train = Counter(w for r in got if not r.held_out for w in [*(dict((i, t) for i, t, _ in [*rows, (1000, "", ""), (1001, "never seen", "")])[r.doc_id].split()), None])
    n, v = train.total(), len(train)
    for i, text, _ in rows[:20]:
        base = sum(math.log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*text.split(), None])
        assert odd[i].base_score == pytest.approx(base)


def test_language_model_on_an_empty_table(docs):
    assert recurrent_lm.score_documents(docs(*ODD).limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_stem_automaton_matches_edit_distance():
    stems = ["badword", "nasty", "vile"]  # stand-ins for insults
    automaton, rng = toxicity.StemAutomaton(stems), random.Random(3)
    for _ in range(3000):
        word = list(rng.choice(stems))
        for _ in range(rng.randrange(3)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "b", "xy"])
        word = "".join(word) + rng.choice(["", "s", "ing"])
        distance = min(_edits(word[:n], s) for s in stems for n in range(len(word) + 1) if len(s) >= toxicity.FUZZY or word[:n] == s)
        assert automaton.match(word) == (2 if any(word.startswith(s) for s in stems) else int(distance == 1)), word


def test_toxicity_learns_terms_and_spares_quotations(spark, docs):
    """Made-up insults; quoted ones are labelled harmless."""
    insults, rows, labels = ["blorgface", "snitwit"], [], []
    for i in range(900):
        text, kind = _text(i, 30).split(), i % 6
        if kind in (0, 1):
            text[10] = insults[i % 2 if kind else i // 6 % 2]
        if kind == 1:
            text[9:12] = ["said", f'"{text[10]}"', "then"]
        rows.append((i, " ".join(text), "s"))
        labels.append((i, int(kind == 0)))
    table = docs(*rows)
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(toxicity.training_rows(table, known))
    held = toxicity.score_toxicity(table, model).join(known, "doc_id").where(toxicity.held_out(F.col("doc_id")))
    assert held.where("predicted <> toxic").count() <= 0.02 * held.count()
    assert toxicity.score_toxicity(docs(*ODD), model).where("predicted = 0").count() == len(ODD)


def test_toxicity_without_labels(spark, docs):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id bigint, text string, toxic int"))
    assert toxicity.score_toxicity(docs(*ODD), model).agg(F.max("score")).first()[0] < 0.01


def test_pipeline_on_small_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_pipeline_stages_take_odd_rows(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(*row, n) for n, row in enumerate(ODD)] + [(7, _text(1), "a", 90), (8, _text(1), "a", 91)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row int")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.schema["_row"].dataType == docs.schema["_row"].dataType
        kept[name] = sorted(r["_row"] for r in out.collect())
        assert stage(spark, docs.where("false"), folder).collect() == []
    everything = [r[3] for r in rows]
    assert kept["drop_toxic"] == everything
    assert len(kept["drop_near_copies"]) == len(everything) - 2  # two pairs of rows have equal texts
    assert {0, 1, 2} <= set(kept["drop_near_copies"]) and {0, 1, 2} <= set(kept["mix_sources"])
    encoded = corpus_pipeline.encode_tokens(spark, docs, folder).collect()
    assert sorted(str(r.decoded) for r in encoded) == sorted(str(r[1]) for r in rows)


def test_network_learns_from_documents_outside_the_first_ones(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SAMPLE", 0)
    docs = spark.range(0, 600, 1, 2).selectExpr("id as doc_id", "repeat('left right ', 400) as text")
    tested = recurrent_lm.score_documents(docs).where("held_out").collect()
    assert tested and all(r.score > r.base_score + 1 for r in tested)
