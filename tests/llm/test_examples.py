"""Fill-in-the-middle, repair of turns and packing: plain versions, exact round trips, odd rows."""

import hashlib
import heapq
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsight.llm import middle, packing, turn_repair

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: markers, control characters, ties, repeated rows and a very long line.
TEXTS = [None, "", "\n", "\n\n", "one", "a\nb", "a\n\nb\n", "x<P>y", "<S", "S>\n<M", "é\r\nß z", "w " * 50_000, "line\n" * 2_000]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x", 1), (4, "one", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, piece int")


def _middle(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    return len(lines), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent", [100, 40])
def test_middle_moves_last_and_can_be_restored(docs, percent):
    done = middle.fill_in_middle(docs, percent=percent).withColumn("back", middle.restore(F.col("output"), F.col("form"))).collect()
    want = sorted(((r.doc_id, *_middle(r.doc_id, r.text, percent)) for r in docs.collect()), key=repr)
    assert sorted((tuple(r)[:-1] for r in done), key=repr) == want
    assert sorted(r.back for r in done) == sorted(r.text or "" for r in docs.collect())
    assert {r.form for r in done} == {"plain", "psm", "spm"}


def test_middle_of_an_empty_table(docs):
    assert middle.middle_digests(docs.where("false")).collect() == []


def _cheapest(turns, start=0, ends=(0, 3)):
    """Cost and plan by Dijkstra's algorithm on whole paths."""
    queue, seen = [(0, "", 0, start)], set()
    while queue:
        cost, plan, i, at = heapq.heappop(queue)
        if 2 * i == len(turns) and at in ends:
            return cost, plan
        if (i, at) in seen or cost > 5 * len(turns) + 20:
            continue
        seen.add((i, at))
        for role in {0: "su", 1: "u", 2: "a", 3: "u"}[at]:
            to = {"s": 1, "u": 2, "a": 3}[role]
            if role != "s":
                heapq.heappush(queue, (cost + 5, plan + {"u": "I", "a": "J"}[role], i, to))
            if 2 * i < len(turns) and turns[2 * i + 1] != "x":
                more = 5 * (turns[2 * i + 1] == "t")
                if turns[2 * i] == role:
                    heapq.heappush(queue, (cost + more, plan + "K", i + 1, to))
                if role != "s":
                    heapq.heappush(queue, (cost + more + 1, plan + {"u": "R", "a": "S"}[role], i + 1, to))
        if 2 * i < len(turns):
            heapq.heappush(queue, (cost + 2, plan + "D", i + 1, at))


def test_cheapest_edits_are_found_whole_and_in_blocks():
    chance = random.Random(3)
    for _ in range(3000):
        turns = "".join(chance.choice("suuaa ") + chance.choice("--xt") for _ in range(chance.randint(0, 9)))
        want = _cheapest(turns)
        size = 2 * chance.randint(1, 4)
        assert turn_repair.cheapest_edits(turns, 0, (0, 3)) == want
        assert turn_repair.cheapest_repair([turns[i : i + size] for i in range(0, len(turns), size)] or [""]) == want


def test_conversations_are_repaired(spark):
    # Made-up conversations.  The last is longer than two blocks.
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(150)]
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, "user", "Who?"), (2, 5, "user", " \t"), (2, 5, "user", "no end"), (2, 5, "user", "no end"),
        (None, 1, None, None), (None, 2, "tool", "Done."),
        *long[:70], *long[71:],
    ]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, id int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 5, 9, None)], "conv_id bigint")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(messages, ids).collect()}
    assert tuple(got[1])[1:8] == (1, 0, 1, 0, 1, 2, "KKD")
    assert [tuple(m) for m in got[1].messages] == [("user", "Hi."), ("assistant", "Hello.")]
    assert tuple(got[2])[1:] == (0, 1, 1, 1, 3, 8, "DDDD", [])
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[None].audit == "DD" and got[None].messages == []
    assert (got[9].gaps, got[9].illegal, got[9].cost) == (1, 1, _cheapest("".join(r[2][0] + "-" for r in long[:70] + long[71:]))[0])
    roles = [m.role for m in got[9].messages]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert turn_repair.repair_digests(messages.where("false")).collect() == []


def test_word_lookup_gives_the_tokenizers_ids():
    texts = [t or "" for t in TEXTS] + ["It's ΣΑΣ İ 12,5\x0b", "T̈ e ́", "<|endoftext|> a", "\x1c b\x85c\xa0d", "<|ENDOFTEXT|>.", "a\0b \0 c", "(é.). a.b,c;!? x'S.'s 3.5 É.́"]
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    words = packing.WordIds(TOKENIZER)
    for _ in range(2):
        assert [i.tolist() for i in words.encode(pa.array(texts))] == [e.ids for e in whole]
    assert [i.tolist() for i in words.encode(pa.array(["é à"] * 9 + texts)[9:])] == [e.ids for e in whole]


def test_best_fit_takes_the_fullest_bin():
    bins, places = packing.best_fit(np.array([3, 6, 5, 4, 2]), 10)
    assert bins.tolist() == [1, 0, 1, 0, 1] and places.tolist() == [5, 0, 0, 6, 8]


@pytest.mark.parametrize("rows", [packing.ROWS, 10])
def test_sequences_hold_every_document_without_gaps(docs, rows, monkeypatch):
    monkeypatch.setattr(packing, "ROWS", rows)
    pieces = packing.pack_documents(docs.repartition(5), TOKENIZER, capacity=1000, keep_ids=True)
    whole = {r.sequence_id: r.ids for r in packing.fill_sequences(pieces).collect()}
    found, used = defaultdict(list), defaultdict(int)
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        assert r.ids == whole[r.sequence_id][r.offset : r.offset + r.length] and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.piece == r.start // 1000
        found[r.doc_id].append(r.ids)
        used[r.sequence_id] += r.length
    assert all(used[s] == len(ids) <= 1000 for s, ids in whole.items())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        copies = 2 if r.doc_id == 4 else 1
        assert sum(map(len, found[r.doc_id])) == copies * len(ids)
        assert copies == 2 or sum(found[r.doc_id], []) == ids
    if rows > 10:
        assert len(whole) <= sum(used.values()) / 1000 * 1.02 + 1
    assert packing.pack_documents(docs.where("false"), TOKENIZER).collect() == []
