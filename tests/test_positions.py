"""Global positions stay dense and ordered when the sorted rows span many partitions."""

from pyspark.sql import functions as F

from jobsight.operators.ranking import by_count_then_key, rank_by_count, with_position


def test_positions_across_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        # made-up keys with skewed counts: key k appears (k % 17) + 1 times, one key very often
        rows = [(f"k{k:05d}",) for k in range(3000) for _ in range((k % 17) + 1)] + [("hot",)] * 5000
        df = spark.createDataFrame(rows, "key string").repartition(11)
        ranked = rank_by_count(df, "key").collect()
        assert sorted(r["position"] for r in ranked) == list(range(1, len(ranked) + 1))
        by_pos = sorted(ranked, key=lambda r: r["position"])
        assert by_pos[0]["key"] == "hot" and by_pos[0]["count"] == 5000
        expected = sorted(((-r["count"], r["key"]) for r in ranked))
        assert [(-r["count"], r["key"]) for r in by_pos] == expected
        numbered = with_position(df.select("key").distinct(), [F.col("key").asc()]).collect()
        assert [r["key"] for r in sorted(numbered, key=lambda r: r["position"])] == sorted(r["key"] for r in numbered)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_order_helper_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "key string, count long")
    got = [r["key"] for r in with_position(df, by_count_then_key("key")).orderBy("position").collect()]
    assert got == ["c", "a", "b"]
