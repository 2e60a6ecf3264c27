"""URL rules looked up in a cascade of Bloom filters: exact membership without a join.

The first filter encodes the listed keys.  Some other keys of the corpus pass it by
accident; the second filter encodes those.  Some listed keys pass that one by
accident; the third encodes them, and so on until a filter has no accidents
left.  As every key of the corpus was tried, the level at which a key first fails
tells exactly whether it is listed.  Filters are arrays of 64-bit words in the
plan, tested by built-in functions, so judging a table is one pass over it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.session import release, store

MAX_WORDS = 1 << 17  # of 8 bytes each, in one filter

#: Default rules: action, host (with all its subdomains), start of the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


class Level(NamedTuple):
    words: dict[int, int]  #: the filter's 64-bit words that aren't zero
    size: int  #: number of words
    hashes: int


def _positions(key: Column, depth: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(depth * 64 + i)), F.lit(size * 64)) for i in range(hashes)]


def _encode(keys: DataFrame, count: int, rate: float, depth: int) -> Level:
    """A Bloom filter of the column ``key`` that others pass at about ``rate``; only its words reach the driver."""
    hashes = max(1, round(math.log2(1 / rate)))
    size = math.ceil(count * hashes / math.log(2) / 64)
    if size > MAX_WORDS:
        raise ValueError(f"{count} keys need a filter of {size * 8} bytes; split the list into several")
    bit = keys.select(F.explode(F.array(*_positions(F.col("key"), depth, size, hashes))).alias("bit"))
    words = bit.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    return Level({r.word: r.bits for r in words.collect()}, size, hashes)


def _passes(level: Level, depth: int, key: Column) -> Column:
    words = F.split(F.lit(",".join(str(level.words.get(i, 0)) for i in range(level.size))), ",").cast("array<bigint>")
    out = F.lit(True)
    for at in _positions(key, depth, level.size, level.hashes):
        word = F.element_at(words, (F.floor(at / 64) + 1).cast("int"))
        out = out & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return out


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe`` (one column ``key`` each)."""
    keys = listed.select("key", F.lit(1).alias("is_listed")).union(universe.select("key", F.lit(0)))
    sides = store(keys.where("key is not null").groupBy("key").agg(F.max("is_listed").alias("is_listed")), "filter-keys")
    levels, alive, side = [], sides, 1
    while True:
        n = {r.is_listed: r["count"] for r in alive.groupBy("is_listed").count().collect()}
        if not n.get(side):  # the last filter let nothing of this side through
            break
        rate = min(0.5, n[side] * math.sqrt(2) / max(1, n.get(1 - side, 0))) if not levels else 0.5
        levels.append(_encode(alive.where(F.col("is_listed") == side), n[side], rate, len(levels)))
        passed = _passes(levels[-1], len(levels) - 1, F.col("key"))
        alive = alive.where((F.col("is_listed") == side) | passed)  # the encoded side stays: its accidents come next
        side = 1 - side
    release(sides)
    return levels


def contains(levels: Sequence[Level], key: Column) -> Column:
    """Whether ``key``, one of the universe's, is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        out = F.when(_passes(levels[depth], depth, key), out).otherwise(F.lit(depth % 2 == 1))
    return out


def _matches(levels: Sequence[Level], action: str) -> Column:
    """Length, rule and action of each of a page's ``keys`` that is listed."""
    hits = F.filter("keys", lambda key: contains(levels, key))
    return F.transform(hits, lambda key: F.struct(F.char_length(key).alias("n"), key.alias("rule"), F.lit(action).alias("verdict")))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    A rule fits its host and all subdomains where the path begins with the
    rule's path; the longest fitting rule decides.  A page that no rule
    lists gets a null ``rule`` and ``default``.  A null url has empty parts.
    Raises ValueError if two rules contradict each other.
    """
    if len({(h, p) for _, h, p in rules}) < len(set(rules)):
        raise ValueError("the same host and path is both allowed and blocked")
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Only as many labels and characters as some rule has can match one, so each page has few keys.
    labels = sorted({h.count(".") + 1 for _, h, _ in rules})
    lengths = sorted({len(p) for _, _, p in rules})
    keys = [
        F.when(
            (F.size(F.split("host", r"\.")) >= n) & (F.char_length("path") >= m),
            F.concat(F.substring_index("host", ".", -n), F.left("path", F.lit(m))),
        )
        for n in labels
        for m in lengths
    ]
    keyed = parts.withColumn("keys", F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>"))
    universe = keyed.select(F.explode("keys").alias("key"))
    found = []
    for action in ("block", "allow"):
        listed = [(h + p,) for a, h, p in rules if a == action]
        levels = build_cascade(spark.createDataFrame(listed, "key string"), universe)
        found.append(_matches(levels, action))
    best = F.array_max(F.concat(*found))
    judged = keyed.withColumn("best", best)
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
