"""Chat transcripts from event logs, formatted for training with a loss mask.

A log holds events of messages: ``start`` names the role, ``delta`` adds streamed
text, ``edit`` replaces the text so far, ``regenerate`` discards it.  Each
conversation's events are put in sequence and folded into final messages, then
rendered as ``<|start|>role<|message|>text<|end|>`` per message.

Control strings inside roles and texts get a backslash after their first
character, and backslashes are doubled, so no text can open or close a turn and
reading back restores every character.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that open or close turns in common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into ``(conv_id, place, role, text)``, one row per message.

    ``events`` has ``conv_id``, ``seq``, ``message`` (an id within the
    conversation), ``kind``, ``role`` and ``text``.  Messages stand in the order
    of their first event.  Events delivered twice (equal ``seq`` and content)
    count once.  A message whose text never came is empty; a null text adds
    nothing; kinds other than the four are ignored.
    """
    known = events.where(F.col("kind").isin("start", "delta", "edit", "regenerate"))
    # One shuffle by conversation serves the fold, the order of messages and the rendering.
    log = known.select("conv_id", "seq", "message", "kind", "role", "text").repartition("conv_id")
    entry = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = log.groupBy("conv_id", "message").agg(F.array_distinct(F.sort_array(F.collect_list(entry))).alias("log"))
    newest_first = F.reverse(F.transform("log", lambda e: e["kind"].isin("edit", "regenerate")))
    reset = F.array_position(newest_first, True)  # from the end; 0: the text was never replaced
    size = F.size("log")
    current = F.expr("slice(log, if(reset > 0, size - reset + 1, 1), greatest(size, 1))")
    parts = F.transform("current", lambda e: F.when(e["kind"].isin("delta", "edit"), e["text"]).otherwise(""))
    starts = F.filter("log", lambda e: e["kind"] == "start")
    return (
        folded.withColumns({"reset": reset, "size": size})
        .withColumn("current", current)
        .select("conv_id", F.col("log")[0]["seq"].alias("place"), "message", F.get(starts, F.lit(0))["role"].alias("role"), F.array_join(parts, "").alias("text"))
    )


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation.

    ``loss_spans`` lists start and length, in code points from 0, of the
    escaped texts of ``trained_role``: the loss mask.  A conversation is one
    row, so it must fit in memory as text.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    rendered = messages.withColumns({"head": head, "body": escape(F.col("text"))})
    piece = F.concat("head", "body", F.lit(END))
    earlier = Window.partitionBy("conv_id").orderBy("place", "message").rowsBetween(Window.unboundedPreceding, -1)
    rendered = rendered.withColumn("piece", piece).withColumn("offset", F.coalesce(F.sum(F.char_length("piece")).over(earlier), F.lit(0)))
    span = F.struct((F.col("offset") + F.char_length("head")).alias("start"), F.char_length("body").alias("length"))
    turn = F.struct("place", "message", "piece", F.when(F.col("role") == trained_role, span).alias("span"))
    turns = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text per turn) and ``loss_text`` (all text under the mask), both unescaped."""
    pieces = F.slice(F.split("formatted", r"<\|start\|>"), 2, 1 << 30)
    role = lambda piece: unescape(F.substring_index(piece, MESSAGE, 1))
    text = lambda piece: unescape(F.regexp_extract(piece, r"(?s)<\|message\|>(.*)<\|end\|>$", 1))
    turns = F.transform(pieces, lambda p: F.struct(role(p).alias("role"), text(p).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, s["length"])))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a log's conversations and report, per conversation, what reading the output back gives.

    ``turns_sha256`` covers role, line break, text, line break per turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    read = read_back(format_conversations(final_messages(events)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
