"""Rebuild conversations from their event logs and render them for training.

A log holds what a chat service saw: streamed pieces of a message, edits and
regenerated answers.  Folding a conversation's events in sequence gives the
messages as they stood at the end.  A template then marks the turns.  Control
strings that occur inside a text are escaped, so a user can't forge a turn,
and escaping can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLE = "assistant"

# What follows "<" or "[" in the control strings of common chat templates:
# <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash inside each control string, and one more where some are there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, messages) from events (conv_id, seq, message, kind, role, text).

    ``kind`` is ``delta`` (adds to the message), ``edit`` (replaces what the
    message said) or ``regenerate`` (drops it and starts anew); any other kind,
    or NULL, counts as ``delta``.  Events of a message apply by ``seq``, NULL
    last, then by their content.  A message keeps the place of its first event
    and the role of its last start; NULL texts and roles are empty.  Messages
    are ARRAY<STRUCT<role, text>>.
    """
    event = F.struct(F.col("seq").isNull().alias("late"), "seq", "kind",
                     F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    logs = (events.groupBy("conv_id", "message")
            .agg(F.sort_array(F.collect_list(event)).alias("log")))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(
        e["kind"].isin("edit", "regenerate"), i).otherwise(0)))
    final = F.slice("log", restart + 1, F.size("log"))
    message = F.struct(F.col("log")[0]["late"].alias("late"), F.col("log")[0]["seq"].alias("seq"),
                       final[0]["role"].alias("role"),
                       F.array_join(final["text"], "").alias("text"))
    ordered = F.sort_array(F.collect_list("message"))
    return (logs.select("conv_id", message.alias("message")).groupBy("conv_id")
            .agg(F.transform(ordered, lambda m: F.struct(m["role"], m["text"])).alias("messages")))


def render(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``segments`` to rows with ``messages``.

    ``segments`` are the parts of the formatted text in order, ARRAY<STRUCT<text,
    loss>>; a model is trained on those with ``loss``, the assistant's texts.
    """
    def turn(m: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))
        parts = [(head, F.lit(False)), (escape(m["text"]), m["role"] == LOSS_ROLE),
                 (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    out = conversations.withColumn("segments", F.flatten(F.transform("messages", turn)))
    return out.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def parse(formatted: Column) -> Column:
    """The messages of a formatted text, as ``fold_events`` gave them."""
    parts = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(parts, 2, F.size(parts))

    def message(turn: Column) -> Column:
        parts = F.split(turn, r"<\|im_(?:sep|end)\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, message)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def message_events(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """Events for a table with one whole message per row; repeated rows are messages of their own."""
    return rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("seq"),
                       F.monotonically_increasing_id().alias("message"),
                       F.lit("delta").alias("kind"), F.col(role).alias("role"),
                       F.col(text).alias("text"))
