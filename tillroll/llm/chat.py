"""Conversations as marked-up training text with a loss mask, made by Spark expressions only.

The turns of a conversation are collected as structs and sorted, neighbouring
turns of one role are merged into one message, and the messages are joined:

    <|start|>user<|message|>first<|next|>second<|end|><|start|>assistant<|message|>answer<|end|>

The result is a list of segments. Their texts, put together, are the training
text, and ``label`` marks those that a model learns to write: what the
assistant said, without any marks.

Marks inside a text would end a message early, and a tokenizer may take those
of other common templates (``</s>``, ``[INST]``, ``<<SYS>>``) for special
tokens. A backslash after the first character of each breaks them up;
``unescape`` takes it out again, so that ``read_turns`` returns every turn as
it was.

Null texts and roles count as empty. Turns without a number come first; equal
numbers are ordered by role and text. Repeated rows are repeated turns. Rows
without a conversation id can't be put together, so each is a conversation of
its own. Extra columns are ignored. A conversation is one row of the result,
and is put together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"

#: What follows the first character of a mark, here or in other templates.
_REST = r"(?:\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """The text with one more backslash in everything that looks like a mark."""
    return F.regexp_replace(text, r"([<\[])(?=\\*" + _REST + ")", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(?=\\*" + _REST + ")", "$1")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, "".join("\\" + c if c in "<|>" else c for c in mark))


def merge_turns(turns: Column) -> Column:
    """Neighbours of one role in a sorted array of turns, as one struct of role and texts."""
    role = lambda i: F.get(turns, i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(role(a).alias("role"), F.transform(F.slice(turns, a + 1, b - a), lambda t: t["text"]).alias("texts")),
    )


def _segments(message: Column, learned_role: str) -> Column:
    """A message with its marks, cut where the loss mask changes."""
    piece = lambda text, label: F.struct(text.alias("text"), label.alias("label"))
    opening = F.concat(F.lit(START), message["role"], F.lit(MESSAGE))
    said = F.transform(
        message["texts"],
        lambda text, i: F.array(
            piece(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(text, message["role"] == learned_role),
        ),
    )
    return F.concat(F.flatten(said), F.array(piece(F.lit(END), F.lit(False))))


def format_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """(conv_id, segments) of every conversation; a segment has its ``text`` and the ``label`` of the loss mask."""
    clean = lambda name: escape(F.coalesce(F.col(name).cast("string"), F.lit("")))
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.when(F.col(conv_id).isNull(), F.monotonically_increasing_id()).alias("alone"),
        F.struct(F.col(turn).alias("turn"), clean(role).alias("role"), clean(text).alias("text")).alias("said"),
    )
    sorted_turns = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    merged = sorted_turns.select("conv_id", merge_turns(F.col("turns")).alias("messages"))
    return merged.select("conv_id", F.flatten(F.transform("messages", lambda m: _segments(m, learned_role))).alias("segments"))


def whole_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a training text, as they were before formatting."""
    messages = F.filter(_split(formatted, END), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        role = F.substring_index(F.substring(message, len(START) + 1, 2**31 - 1), MESSAGE, 1)
        said = F.substring(message, F.length(role) + len(START) + len(MESSAGE) + 1, F.length(message))
        return F.transform(_split(said, NEXT), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns_of))
