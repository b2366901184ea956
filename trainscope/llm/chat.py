"""Format conversations as training text with a loss mask.

A conversation becomes blocks `<|turn|>role<|text|>text<|end|>` in turn order. Adjacent
turns of the same role share a block, their texts parted by `<|next|>`. The mask covers the
texts of the trained role only, never the marks around them.

Marks inside roles and texts are escaped (`<|` becomes `<\\|`, a backslash becomes two),
so no text can forge a mark and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    marks = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def _pieces(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", "\\|"), -1)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id from rows (conv_id, turn, role, text).

    `segments` lists the parts of the formatted text in order, each with `loss`: whether
    training counts its tokens; `formatted` is their concatenation. Other input columns
    are ignored. A null role or text counts as empty. Rows without a conv_id form one
    conversation. Turns with the same number are ordered by role and text, a null turn
    comes first, and repeated rows stay repeated turns.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(t: Column, i: Column) -> Column:
        same_as_last = F.get("turns", i - 1)["role"].eqNullSafe(t["role"])
        same_as_next = F.get("turns", i + 1)["role"].eqNullSafe(t["role"])
        opening = F.when(same_as_last, F.lit(NEXT)).otherwise(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        )
        closing = F.when(same_as_next, F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    segments = grouped.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The original (role, text) turns of a formatted conversation, in order."""

    def block(text: Column) -> Column:
        role_and_texts = _pieces(F.substring(text, len(TURN) + 1, 2**31 - 1), TEXT)
        return F.struct(
            unescape(role_and_texts[0]).alias("role"),
            _pieces(role_and_texts[1], NEXT).alias("texts"),
        )

    blocks = F.transform(F.filter(_pieces(formatted, END), lambda text: text != ""), block)
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                b["texts"], lambda t: F.struct(b["role"].alias("role"), unescape(t).alias("text"))
            ),
        )
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, one text after the other."""
    masked = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(masked, lambda s: unescape(s["text"])), "")
