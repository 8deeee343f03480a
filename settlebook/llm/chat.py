"""Rebuild conversations from a log of chat events, and render them for training, with built-in functions only.

An event has these columns; others are ignored.

``conv_id``, ``turn``, ``message_id``
    The message it belongs to. ``turn`` is that message's place in the conversation.
``seq``
    When it happened, relative to the message's other events.
``kind``
    ``message``, ``edit`` and ``regenerate`` replace all that the message held by ``text``, ``delta`` appends
    ``text``, and ``delete`` withdraws the message until it is replaced. Other kinds change nothing.
``role``, ``text``
    The speaker, needed on one of the message's events, and the content.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from settlebook.llm.expressions import prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_OVERWRITE_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


def format_chats(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    trained_role: str = "assistant",
) -> DataFrame:
    """Fold a log into its final messages and render them, in one shuffle.

    Returns ``conv_id``, ``part``, ``n_turns``, the rendered ``text`` and ``loss_spans``, the code-point
    ranges (end exclusive) of what ``trained_role`` said. A part holds ``turns_per_part`` turn numbers, so an
    endless conversation is spread over many rows and tasks. Its parts, in order, make up the whole rendering.

    An event delivered twice counts once. A null text or role is empty, a null ``seq`` is earliest, a null
    ``turn`` is last, and null ids are ids like any other. Events that tie apply replacements first and then
    go by text; messages that tie go by role and text. A conversation with no message left has no row.
    """
    return render_messages(replay_events(events, turns_per_part), trained_role)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The final state of each message: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``."""
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    events = events.where(col("kind").isin("delta", *_OVERWRITE_EVENT_KINDS)).select(
        "conv_id",
        call_function("div", turn, lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        "message_id",
        struct(
            "seq", (col("kind") == "delta").alias("appends"), "text", "kind", "role"
        ).alias("event"),
    )
    message = ["conv_id", "part", "turn", "message_id"]
    newest_first = Window.partitionBy(*message).orderBy(desc("event"))
    replacements = count_if(~col("event.appends")).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_repeat = lag("event").over(newest_first).eqNullSafe(col("event"))
    events = events.repartition("conv_id", "part").withColumn(
        "in_force", (replacements == 0) & ~is_repeat
    )

    folded = events.groupBy(*message).agg(
        sort_array(collect_list(when(col("in_force"), col("event")))).alias("events"),
        F.max(when(col("event.role").isNotNull(), struct("event.seq", "event.role")))[
            "role"
        ].alias("role"),
    )
    return folded.where(col("events")[0]["kind"] != "delete").select(
        "conv_id",
        "part",
        "turn",
        coalesce("role", lit("")).alias("role"),
        array_join("events.text", "").alias("text"),
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the result of :func:`fold_events` as ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn."""

    def prepared(message: Column) -> Column:
        return struct(
            concat(lit(TURN_START), url_encode(message["role"]), lit("\n")).alias(
                "header"
            ),
            escape(message["text"]).alias("body"),
            (message["role"] == trained_role).alias("trained"),
        )

    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn["trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    in_order = sort_array(collect_list(struct("turn", "role", "text")))
    parts = messages.groupBy("conv_id", "part").agg(
        transform(in_order, prepared).alias("turns")
    )
    rendered = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit(TURN_END))
    )
    ends = prefix_scan(transform(rendered, lambda turn: length(turn)))
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        array_compact(zip_with("turns", ends, loss_span)).alias("loss_spans"),
    )


def parse_turns(rendered: Column) -> Column:
    """The turns of a rendering, as an array of ``role`` and ``text`` with the escapes undone."""
    turn = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    roles, texts = (regexp_extract_all(rendered, lit(turn), group) for group in (1, 2))
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no text can spell a control string."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")
