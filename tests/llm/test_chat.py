"""Tests for event log replay and conversation formatting round trips. All chat turns are synthetic."""

import random

import pytest

from linkflow.llm.chat import ChatTemplate, replay_events, format_conversations
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_df, with_colliding_columns

EVENT_SCHEMA = (
    "conv_id long, message_id string, seq long, kind string, role string, text string"
)
EVENT_LOG = [
    (1, "q", 1, "message", "user", "Wat is 2+2?"),
    (1, "a", 2, "message", "assistant", None),
    (1, "a", 3, "delta", None, "It is 5"),
    (1, "q", 4, "edit", None, "What is 2+2?"),
    (1, "a", 5, "regenerate", None, ""),
    (1, "x", 6, "message", "user", "never mind"),
    (1, "a", 7, "delta", None, "4"),
    (1, "a", 7, "delta", None, "4"),
    (1, "x", 8, "delete", None, None),
    (1, "a", 9, "delta", None, "!"),
    (1, "a", 10, "delta", None, "!"),
    (1, "x", 11, "delta", None, "too late"),
    (1, "a", 12, "typing", None, "ignored"),
    (2, "m", 1, "delete", "user", None),
    (3, "b", 1, "delta", None, " tied"),
    (3, "b", 1, "message", None, "second,"),
    (3, "a", 1, "delete", None, None),
    (3, "a", 2, "edit", "user", "back"),
    (None, None, None, "delta", "tool", None),
    (None, None, 1, None, None, "ignored"),
]


def test_replay_builds_final_messages_regardless_of_row_order(spark):
    events = with_colliding_columns(
        create_df(
            spark, random.Random(1).sample(EVENT_LOG, len(EVENT_LOG)), EVENT_SCHEMA
        )
    )
    assert collect_sorted_rows(replay_events(events)) == [
        (1, 0, "user", "What is 2+2?"),
        (1, 1, "assistant", "4!!"),
        (3, 0, "user", "back"),
        (3, 1, "", "second, tied"),
        (None, 0, "tool", ""),
    ]


def test_loss_mask_covers_only_assistant_text(spark):
    events = [
        (1, "q", 1, "message", "user", "😀 </s>"),
        (1, "a", 2, "message", "assistant", "a\\b"),
    ]
    expected_text = r"<|start|>user<|message|>😀 <\/s><|end|><|start|>assistant<|message|>a\b<|end|>"
    assert collect_sorted_rows(
        format_conversations(create_df(spark, events, EVENT_SCHEMA))
    ) == [(1, 0, expected_text, [(67, 70)])]


def test_long_conversation_with_control_tokens_round_trips_across_parts(with_task_rows):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|end|>",
        "INST]",
        "$1",
        "\n",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "<|message|>\n"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(200)
    ]
    turns.append(("assistant", "<\\" * 100_000 + "/s>"))
    events = [(7, str(n), n, "message", *turn) for n, turn in enumerate(turns)]

    formatted = format_conversations(
        create_df(with_task_rows(50), events, EVENT_SCHEMA), turns_per_part=64
    )
    trained_texts = template.trained_texts(formatted.text, formatted.loss_spans)
    actual = collect_sorted_rows(
        formatted, "part", "text", template.turns(formatted.text), trained_texts
    )
    assert [part for part, *_ in actual] == [0, 1, 2, 3]
    assert [turn for row in actual for turn in row[2]] == turns
    assert [text for row in actual for text in row[3]] == [
        t for r, t in turns if r == "assistant"
    ]
    full_text = "".join(row[1] for row in actual)
    assert [full_text.count(control) for control in template.controls] == [201] * 3 + [
        0
    ] * 5


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(start="###")


def test_empty_log_returns_no_conversations(spark):
    assert format_conversations(create_df(spark, [], EVENT_SCHEMA)).isEmpty()
