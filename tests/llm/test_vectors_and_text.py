"""Vector searches, URL rules and chat formatting against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsight.llm import chat, top_scores, url_filter

VECTORS = "vec_id bigint, embedding array<float>, vector int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, one of them many times, and rows that can't take part."""
    x = np.random.default_rng(4).standard_normal((400, 8)).astype(np.float32)
    x[100:250] = x[3]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + 20 * i, v, 0) for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, VECTORS)


def _expected(x, every, k):
    for q in range(0, len(x), every):
        order = sorted((-float(s), i) for i, s in enumerate(x @ x[q]) if i != q)[:k]
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(order, 1))


def test_top_scores_are_exact(vectors):
    x, table = vectors
    got = top_scores.top_scores(table.where("vec_id <> 1040"), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(np.floor(256 * x.astype(float)), 50, 5))


def test_url_rules(spark):
    urls = [
        "http://WWW.Example.net/en/1",
        "https://example.net/fr/",
        "http://example.net",
        "http://notexample.com/de/x",
        "x://a.example.com/de/?q=://",
        "no scheme.net/",
        "",
        None,
        "http://org/fr/#x",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(spark, pages).collect()}
    free = (None, "allow")
    assert [got[i] for i in range(9)] == [
        ("example.net/en/", "allow"), ("net/", "block"), free, free, ("example.com/de/", "block"), free, free, free, ("org/fr/", "allow"),
    ]
    assert url_filter.judge_urls(spark, pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    levels = url_filter.build_cascade(listed, universe)
    assert len(levels) > 2
    assert universe.where(url_filter.contains(levels, F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_conversation_is_folded_and_read_back(spark):
    # Made-up chat turns; some hold control strings of chat templates.
    log = [
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "a </s>[IN"), (1, 3, 1, "delta", None, "ST] <|end|>\\"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "draft"), (1, 6, 2, "regenerate", None, None),
        (1, 8, 2, "delta", None, "|start|>"), (1, 7, 2, "delta", None, "final <"), (1, 7, 2, "delta", None, "final <"),
        (1, 9, 3, "start", "user", None), (1, 10, 3, "delta", None, "old"), (1, 11, 3, "edit", None, "new"), (1, 12, 3, "delta", None, "er"),
        (2, 1, 1, "start", None, None), (2, 2, 2, "start", "assistant", None),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message int, kind string, role string, text string")
    formatted = chat.format_conversations(chat.final_messages(events))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "a </s>[INST] <|end|>\\"), ("assistant", "final <|start|>"), ("user", "newer")]
    assert got[1].loss_text == "final <|start|>"
    assert got[1].formatted.count("<|start|>") == 3 and "[INST]" not in got[1].formatted
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", "")]
    assert chat.conversation_digests(events.limit(0)).count() == 0
