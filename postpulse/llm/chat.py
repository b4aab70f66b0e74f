"""Chat formatting of conversations with Spark expressions only.

A conversation becomes one string of marked turns.  Adjacent turns of one role
share a turn, with a mark between their texts, so nothing is lost.  Marks start
with ``<|``, which never occurs in an escaped text; backslashes are doubled.
Beside the string stand its segments, each flagged as under the loss or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, ALSO, END = "<|turn|>", "<|text|>", "<|also|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` with backslashes doubled and every ``<|`` broken up."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    Rows with ``conv_id, turn, role, text`` are put in order of ``turn``; ties
    and null turns (first) are ordered by role and text.  ``segments`` is an
    array of ``(text, loss)`` that concatenates to ``formatted``; the texts of
    ``learned_role`` carry the loss, marks never do.  Null roles and texts
    become empty.  Repeated rows stay repeated turns.  A null ``conv_id`` is a
    conversation of its own.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    starts = turns.withColumn(
        "starts",
        F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role <> turns[i - 1].role)"),
    )
    merged = starts.select("conv_id", F.expr("""
        transform(starts, (s, k) -> named_struct(
            'role', turns[s].role,
            'texts', slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s).text))
    """).alias("merged"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments_of(block: Column) -> Column:
        opening = F.concat(F.lit(TURN), escaped(block.role), F.lit(TEXT))
        texts = F.transform(block.texts, lambda text, i: F.array(
            segment(F.when(i == 0, opening).otherwise(ALSO), F.lit(False)),
            segment(escaped(text), block.role == learned_role),
        ))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    formatted = merged.select("conv_id", F.flatten(F.transform("merged", segments_of)).alias("segments"))
    return formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, as they were before merging."""
    blocks = F.split(formatted, r"<\|end\|>")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        role = unescaped(F.substring(parts[0], len(TURN) + 1, 1 << 30))
        return F.transform(
            F.split(parts[1], r"<\|also\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(F.filter(blocks, lambda block: block != ""), turns_of))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    texts under the loss.
    """
    formatted = format_conversations(conversations)
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    back = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
