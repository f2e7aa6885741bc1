"""Chat formatting: conversations as training text with a reversible template.

Turns of a conversation are collected, sorted and joined with Spark expressions
only.  Adjacent turns of one role share a block::

    <|start|>assistant<|text|>first text<|turn|>second text<|end|>

Control strings inside a text (the ones above and those of common chat models,
such as ``</s>`` or ``[INST]``) get a backslash after their first character, or
one more if they have some already.  No text can therefore open or close a turn,
and ``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"

# What may follow "<" or "[" in a control string: <|...  <s>  </s>  <<SYS>>  <</SYS>>  [INST]  [/INST]
_TAIL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``segments``, the pieces of
    ``formatted`` in order with ``loss`` true for the assistant's texts.

    Rows are ordered by turn, then role, then text; null turns come first and
    repeated rows are kept.  A null role or text counts as empty.  Other columns
    are ignored.  An empty table gives no rows.
    """
    role = escape(F.coalesce("role", F.lit("")))
    text = escape(F.coalesce("text", F.lit("")))
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def blocks(sorted_turns: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_turns) - 1)
        starts = F.filter(
            indices, lambda i: (i == 0) | (sorted_turns[i]["role"] != sorted_turns[F.greatest(i - 1, F.lit(0))]["role"])
        )
        return _let(starts, lambda s: F.transform(s, lambda start, k: _block(
            F.slice(sorted_turns, start + 1, F.coalesce(F.get(s, k + 1), F.size(sorted_turns)) - start)
        )))

    def _block(same_role: Column) -> Column:
        role = same_role[0]["role"]
        opening = segment(F.concat(F.lit(START), role, F.lit(TEXT)), F.lit(False))
        texts = F.flatten(F.transform(same_role, lambda t, i: F.when(
            i == 0, F.array(segment(t["text"], role == "assistant"))
        ).otherwise(F.array(segment(F.lit(TURN), F.lit(False)), segment(t["text"], role == "assistant")))))
        return F.concat(F.array(opening), texts, F.array(segment(F.lit(END), F.lit(False))))

    formatted = grouped.select("conv_id", F.flatten(_let(F.col("turns"), blocks)).alias("segments"))
    return formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), unescaped."""
    blocks = F.split(formatted, r"<\|end\|>")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2_147_483_647), r"<\|text\|>")
        return _let(parts, lambda p: F.transform(
            F.split(p[1], r"<\|turn\|>"),
            lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text")),
        ))

    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped: the assistant's texts in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and summarize what the output reads back as.

    Per conversation: the number of turns and a digest of them, the length and
    digest of the text under the loss mask, and the formatted length.
    """
    parts = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("read"), loss_text(F.col("segments")).alias("loss"),
    )
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parts.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.transform(F.array(value), body)[0]
