import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows, rows_of
from jobsight.functions.skills import skill_tokens
from jobsight.operators.similar import similar_postings
from jobsight.plans import market
from jobsight.plans.market import OPEN_POSTINGS_SQL, open_postings_by_day


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_postings_match_a_comparison_with_every_day(spark, scale):
    assert rows_of(open_postings_by_day(spark, data_dir(scale))) == duck_rows(OPEN_POSTINGS_SQL, data_dir(scale))


def _check(found, lists):
    """Every pair is exact; returns the similarities found as a share of those of a full comparison."""
    seen = {}
    for r in found:
        a, b = lists[r.posting_ref], lists[r.similar_ref]
        assert r.similar_ref != r.posting_ref and r.similarity == pytest.approx(len(a & b) / len(a | b)) and r.similarity > 0
        seen.setdefault(r.posting_ref, []).append((r["rank"], -r.similarity, r.similar_ref))
    for rows in seen.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len({r[2] for r in rows}) == len(rows) <= 5
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    best = 0.0
    for ref, a in lists.items():
        best += sum(sorted((len(a & b) / len(a | b) for other, b in lists.items() if other != ref), reverse=True)[:5])
    return sum(r.similarity for r in found) / best


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_postings_are_nearly_the_most_similar(spark, scale):
    current = market.FD.current_postings(market.FD.distinct_events(market.read_feed(spark, data_dir(scale))))
    if scale == "odd":
        current = current.where(F.pmod(F.xxhash64("posting_ref"), F.lit(4)) == 0)  # keeps the full comparison short
    lists = {r[0]: set(r[1]) for r in current.select("posting_ref", skill_tokens("Skills", trim=True)).collect() if r[1]}
    assert _check(similar_postings(current).collect(), lists) >= 0.9


def test_a_skill_in_every_posting_and_equal_lists(spark):
    rows = [(f"p{i:03d}", f"common,SKILL {i % 7}, skill {i % 7}") for i in range(200)] + [("alone", "x"), ("none", " , "), ("null", None)]
    found = similar_postings(spark.createDataFrame(rows, "posting_ref string, Skills string")).collect()
    assert len(found) == 1000 and all(r.similarity == 1 for r in found)
    assert similar_postings(spark.createDataFrame(rows[:0], "posting_ref string, Skills string")).collect() == []


def test_sorted_postings_are_compared_across_batches(spark):
    rows = [(f"p{i:03d}", f"common,skill {i // 2}," + ",".join(f"s{i // 2} {j}" for j in range(i % 60))) for i in range(120)]
    postings = spark.createDataFrame(rows, "posting_ref string, Skills string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = similar_postings(postings)
        assert "Window" not in found._jdf.queryExecution().toString()  # a window would shuffle the sorted rows again
        found = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert _check(found, {ref: {t.strip() for t in text.split(",") if t.strip()} for ref, text in rows}) >= 0.9
