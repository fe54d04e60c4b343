"""Rebuilding chats from their event logs and rendering them for training.

A log holds events of messages: ``message`` starts one with its text, ``delta``
appends a streamed piece, ``edit`` replaces the text, and ``regenerate`` starts
an answer anew and discards the messages that followed the old one.  The events
of a message are folded together first, which spreads a long conversation over
many tasks; only final messages meet to form the conversation.

Rendered turns stand between control strings.  Wherever a text itself holds a
control string of this or another common template, a backslash after its first
character marks it as text; ``unescape`` takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: A control string's first character and what follows it: <|...|>, <s>, </s>, [INST], [/INST].
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"

RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Mark control strings in a text by one more backslash after their first character."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, "$1$2$3")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of ``conv_id, seq, message, kind, role, text``.

    Events delivered twice count once.  Events of unknown kinds or without a
    message or sequence number are left out, and deltas before any start have
    nothing to append to.  A null text is empty and a null role keeps the
    message's earlier role.
    """
    kind, seq = F.col("kind"), F.col("seq")
    events = log.filter(kind.isin("delta", *RESETS) & F.col("message").isNotNull() & seq.isNotNull())
    piece = F.struct(seq.alias("seq"), kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(piece)).alias("pieces"),
        F.max(F.when(kind != "delta", seq)).alias("since"),
        F.max(F.when(kind == "regenerate", seq)).alias("redone"),
        F.max_by("role", F.when(F.col("role").isNotNull(), seq)).alias("role"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    live = folded.withColumn("discarded", F.max("redone").over(earlier)).filter(
        F.col("since") > F.coalesce("discarded", F.col("since") - 1)
    )
    text = F.transform(F.filter("pieces", lambda p: p["seq"] >= F.col("since")), lambda p: p["text"])
    return live.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(text, "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments`` of ``text, loss``.

    The segments' texts in a row are the formatted conversation; ``loss`` marks
    the texts of the role to learn.  A conversation is one value, so its text
    must fit in a task's memory.
    """
    turn = F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == learn).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = F.array_sort(F.collect_list(F.struct(F.col("message"), turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["turn"])).alias("segments"))


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """Turns ``role, text`` read back from a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|turn\|>"), lambda t: F.length(t) > 0)
    parts = F.transform(turns, lambda t: F.split(t, r"<\|text\|>|<\|end\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def summarize(chats: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, read back from their text."""
    text, loss, turns = F.col("formatted"), F.col("learned"), F.col("turns")
    return (
        chats.select("conv_id", formatted(F.col("segments")).alias("formatted"), learned(F.col("segments")).alias("learned"))
        .withColumn("turns", parse(text))
        .select(
            "conv_id",
            F.size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length(loss).cast("bigint").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            F.length(text).cast("bigint").alias("formatted_chars"),
        )
    )
