"""Repairing the order of turns in conversations, with the fewest and cheapest edits.

A sound conversation is an optional system turn, then pairs of user and assistant.  Going
through its turns, each is kept, given the role that is due, or deleted, and missing turns
are inserted empty.  Iterative deepening finds the cheapest edits: a depth-first search in
the order of the edits' initials under a bound that rises until a path ends well.  States
that failed are remembered with the cost that was left, so none is searched twice in vain.

Long conversations are searched in blocks of ``BLOCK`` turns, for every role that may be
due before and after the block, and the blocks' results are joined two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm.totals import with_running_total

WHITE = " \t\n\x0b\f\r"
BLOCK = 64
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is added for a truncated turn that stays

# Where a conversation may stand, with the turns that may follow: nothing yet, after the system turn, after a user's, after an assistant's.
_NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_SOUND = (0, 3)
# Edits in a plan, in the order of their initials: delete; insert user, assistant; keep; make user, assistant.
_INSERT, _MAKE = {"u": "I", "a": "J"}, {"u": "R", "a": "S"}
Path = tuple[int, str]


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...]) -> Path | None:
    """Cost and plan of the cheapest edits that lead from ``start`` to one of ``ends``; ties go to the first plan.

    ``turns`` has two characters per turn: the initial of its role, and ``x`` if it must
    go, ``t`` if its text is truncated, ``-`` otherwise.  ``None`` if no edits lead there.
    """
    n = len(turns) // 2
    if max(ends) < min(start, 2):
        return None  # no way back to the beginning
    made = ends == (1,) and start == 0
    if made and "s-" not in turns and "st" not in turns:
        return None  # a system turn can be kept, not made
    least = [0] * (n + 1)  # what the turns from i on cost at least
    for i in reversed(range(n)):
        least[i] = least[i + 1] + (0 if turns[2 * i + 1] == "-" else min(DELETE, TRUNCATED))
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, at: int, left: int) -> str | None:
        if i == n and at in ends:
            return ""
        if least[i] > left or failed.get((i, at), -1) >= left:
            return None
        for cost, edit, to, consumed in _edits(turns, i, at):
            if cost <= left:
                rest = search(i + consumed, to, left - cost)
                if rest is not None:
                    return edit + rest
        failed[i, at] = left
        return None

    bound = least[0] if max(ends) > 1 else max(least[0], DELETE * (n - made))  # without a pair, all but a system turn must go
    while (plan := search(0, start, bound)) is None:
        bound += 1
    return bound, plan


def _edits(turns: str, i: int, at: int) -> Iterator[tuple[int, str, int, int]]:
    """Cost, sign, next state and turns consumed of each possible edit, by initial."""
    due = "a" if at == 2 else "u"
    here = 2 * i < len(turns)
    if here:
        yield DELETE, "D", at, 1
    yield INSERT, _INSERT[due], _NEXT[at][due], 0
    if here and turns[2 * i + 1] != "x":
        more = TRUNCATED if turns[2 * i + 1] == "t" else 0
        kept = _NEXT[at].get(turns[2 * i])
        if kept is not None:
            yield KEEP + more, "K", kept, 1
        yield REROLE + more, _MAKE[due], _NEXT[at][due], 1


def _block_paths(turns: str) -> dict[tuple[int, int], Path]:
    found = {(a, b): cheapest_edits(turns, a, (b,)) for a in _NEXT for b in _NEXT}
    return {k: v for k, v in found.items() if v is not None}


def _joined(left: dict[tuple[int, int], Path], right: dict[tuple[int, int], Path]) -> dict[tuple[int, int], Path]:
    out: dict[tuple[int, int], Path] = {}
    for (a, b), (cost, plan) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in out or cost + more <= out[a, d][0]):
                path = cost + more, plan + rest
                out[a, d] = min(path, out.get((a, d), path))
    return out


def cheapest_repair(blocks: list[str]) -> Path:
    """Cost and plan for a whole conversation, given the turns of its blocks in order."""
    if len(blocks) == 1:
        return cheapest_edits(blocks[0], 0, _SOUND)
    paths = [_block_paths(b) for b in blocks]
    while len(paths) > 1:
        pairs = [_joined(*paths[i : i + 2]) for i in range(0, len(paths) - 1, 2)]
        paths = pairs + paths[len(pairs) * 2 :]
    return min(path for (a, b), path in paths[0].items() if a == 0 and b in _SOUND)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch[1].to_pylist():
            initials = "".join(blocks)[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((illegal, *cheapest_repair(blocks)))
        illegal, cost, plan = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(plan, pa.string())], ["id", "illegal", "cost", "plan"])


def _with(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join by ``id``, where null equals null."""
    return left.join(right.withColumnRenamed("id", "_id"), F.expr("id <=> _id"), how).drop("_id")


def repair_conversations(messages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find what is wrong with each conversation and repair it by the cheapest edits.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count
    as empty.  Turns stand in the order of ``turn``, null first, then of role and text.
    Returns, per conversation, ``gaps`` (missing turn numbers); how many turns are ``blank``,
    a ``duplicate`` of an earlier one or ``truncated`` (each counts once, in this order);
    ``illegal`` neighbours; the ``cost`` of the edits, their initials as ``audit``, and the
    repaired ``messages`` as an array of role and text.

    Rows without a ``conv_id`` form one conversation.  Conversations of ``ids`` without
    messages are returned with zeros and nothing in them.  A repaired conversation is one
    row, so it must fit in memory as text; the search itself needs two characters per turn.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = messages.select(F.col("conv_id").alias("id"), "turn", text("role"), text("text"), F.lit(1).alias("one"))
    rows = with_running_total(rows, "one", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], within="id", name="place")
    solid = F.rtrim("text", F.lit(WHITE))
    facts = rows.select(
        "id", "turn", "place",
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise(" ").alias("initial"),
        (solid == "").alias("blank"),
        (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("content"),
    )
    first = facts.groupBy("id", "content").agg(F.min("place").alias("first")).withColumnRenamed("content", "_content")
    facts = facts.join(first.withColumnRenamed("id", "_id"), F.expr("id <=> _id and content = _content")).drop("_id", "_content")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    sign = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", "t").otherwise("-")
    facts = facts.select("id", "turn", "place", fault.alias("fault"), F.concat("initial", sign).alias("sign"))

    in_order = lambda key, value: F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value])
    count = lambda kind: F.count_if(F.col("fault") == kind)
    blocks = facts.groupBy("id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.array_join(in_order("place", "sign"), "").alias("turns"),
        *(count(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
    )
    found = blocks.groupBy("id").agg(in_order("block", "turns").alias("blocks"), *(F.sum(k).alias(k) for k in ("blank", "duplicate", "truncated")))
    id_type = dict(found.dtypes)["id"]
    plans = found.select("id", "blocks").mapInArrow(_plans, f"id {id_type}, illegal bigint, cost bigint, plan string")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = facts.groupBy("id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    texts = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    whole = _with(_with(_with(texts, plans), found.drop("blocks")), gaps)
    if ids is not None:
        whole = _with(ids.select(F.col("conv_id").alias("id")).distinct(), whole, "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    plan = F.coalesce("plan", F.lit(""))
    return whole.select(
        F.col("id").alias("conv_id"),
        *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.translate(plan, "JS", "IR").alias("audit"),
        _edited(F.coalesce("turns", F.array()), plan).alias("messages"),
    )


def _edited(turns: Column, plan: Column) -> Column:
    """The turns after the edits of ``plan``."""
    message = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    steps = F.regexp_extract_all(plan, F.lit("[IJ]*[DKRS]|[IJ]+$"), F.lit(0))  # per turn: insertions, then its own edit

    def apply(turn: Column, step: Column) -> Column:
        added = F.transform(F.split(F.regexp_replace(step, "[DKRS]", ""), ""), lambda s: message(F.when(s == "I", "user").otherwise("assistant"), F.lit("")))
        own = F.right(step, F.lit(1))
        role = F.when(own == "R", "user").when(own == "S", "assistant").otherwise(turn["role"])
        return F.concat(
            F.when(step.rlike("^[IJ]"), added).otherwise(F.array().cast(_MESSAGES)),
            F.when(own.isin("K", "R", "S"), F.array(message(role, turn["text"]))).otherwise(F.array().cast(_MESSAGES)),
        )

    return F.flatten(F.zip_with(turns, steps, apply))


_MESSAGES = "array<struct<role:string,text:string>>"


def repair_digests(messages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with a SHA-256 digest of the repaired turns (``role:text`` lines) in their place."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    repaired = repair_conversations(messages, ids)
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("messages")
