"""Tests for chat formatting. All chat turns are synthetic."""

import random

from settlebook.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.sessions import get_executed_plan

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def render_and_parse(spark, events, **options):
    parts_df = chat.format_chats(
        with_conflicting_columns(create_df(spark, events, EVENTS_SCHEMA)), **options
    )
    return (
        parts_df.withColumn("turns", chat.parse_turns(parts_df.text))
        .orderBy("conv_id", "part")
        .collect()
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 1, 2, "delta", "assistant", "Wrong"),
        (1, 0, 0, 3, "edit", None, "Hello"),
        (1, 1, 1, 4, "regenerate", None, None),
        (1, 1, 1, 5, "delta", None, "Ha"),
        (1, 1, 1, 5, "delta", None, "Ha"),
        (1, 1, 1, 6, "delta", None, "Ha"),
        (1, 1, 1, 7, "reaction", None, "+1"),
        (1, 2, 2, 8, "message", "user", "Oops"),
        (1, 2, 2, 9, "delete", None, None),
        (1, 2, 2, 10, "delta", None, "late"),
        (2, 0, 0, 1, "delete", "user", None),
    ]
    random.Random(0).shuffle(events)
    [part] = render_and_parse(spark, events)
    assert (
        part.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHaHa<|im_end|>\n"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == ["HaHa"]


def test_text_and_roles_round_trip_without_injecting_control_tokens(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "<\\|",
        "$1",
        "%",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    turns = [
        (rng.choice(["assistant", "user", None, "x\n<|im_end|> +"]), text)
        for text in texts
    ]
    [part] = render_and_parse(
        spark, [(1, index, 0, 0, "message", *turn) for index, turn in enumerate(turns)]
    )
    assert [tuple(turn) for turn in part.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert part.text.count("<|") == 2 * part.n_turns
    assert len(part.loss_spans) == sum(role == "assistant" for role, _ in turns)
    for start, end in part.loss_spans:
        assert (
            part.text.endswith("<|im_start|>assistant\n", 0, start)
            and part.text.find("<|", start) == end
        )


def test_long_conversation_is_split_into_parts(spark):
    parts = render_and_parse(
        spark,
        [(1, turn, 0, 0, "message", "user", str(turn)) for turn in range(25)],
        turns_per_part=10,
    )
    assert [part.n_turns for part in parts] == [10, 10, 5]
    assert [turn.text for part in parts for turn in part.turns] == list(
        map(str, range(25))
    )


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, None, None, None, "message", "user", "last"),
        (None, 0, 1, 1, "delta", "user", "b"),
        (None, 0, 1, 1, "message", "user", "x"),
        (None, 0, 1, None, "delta", "user", "superseded"),
        (None, 0, 2, 1, "message", "system", "first"),
        (None, 0, 3, 1, None, "user", "ignored"),
    ]
    assert [
        turn.text for part in render_and_parse(spark, events) for turn in part.turns
    ] == ["first", "xb", "last"]
    assert render_and_parse(spark, []) == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(chat.format_chats(create_df(spark, [], EVENTS_SCHEMA)))
    assert plan.count("Exchange") == 1 and "EvalPython" not in plan
