"""Tests for message reconstruction from event logs and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from gridtide.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    reconstruct_messages,
    render_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan, generate_prose
from tests.support import collect_values

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark, either_plan):
    histories = {
        ("user", "Hello"): [(1, "message", "user", "Helo"), (5, "edit", None, "Hello")],
        ("assistant", "Hi there"): [
            (2, "message", "assistant", "Go "),
            (3, "delta", None, "away"),
            (6, "regenerate", None, None),
            (7, "delta", None, "Hi"),
            (7, "delta", None, "Hi"),
            (10, "delta", None, " there"),
            (11, "reaction", None, "ignored"),
        ],
        ("", "aab"): [
            (1, "delta", None, "a"),
            (2, "delta", None, "b"),
            (2, "delta", None, "a"),
        ],
        ("tool", "tied!"): [
            (None, None, "tool", "first"),
            (4, "delta", "user", "!"),
            (4, "edit", None, "tied"),
        ],
        ("user", "back"): [
            (1, "message", "user", "x"),
            (2, "delete", None, None),
            (3, "edit", None, "back"),
        ],
        None: [
            (1, "message", "user", "gone"),
            (2, "delete", None, None),
            (3, "delta", None, "late"),
        ],
    }
    events = [
        (None, turn, *event)
        for turn, history in enumerate(histories.values())
        for event in history
    ]
    random.Random(13).shuffle(events)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).selectExpr(
        "*", "0 AS message", "0 AS restart"
    )
    assert (
        collect_values(reconstruct_messages(events_df), "role", "text", by=["turn"])
        == list(histories)[:-1]
    )


def test_rendering_delimits_turns_and_limits_loss_mask_to_assistant_text(spark):
    turns = [
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "[INST] a\\b <"),
        (1, 2, None, None),
        (1, 2, None, None),
    ]
    rendered_df = render_conversations(
        spark.createDataFrame(turns, TURN_SCHEMA).selectExpr(
            "*", "0 AS written", "0 AS part"
        )
    )
    (row,) = rendered_df.collect()
    assert (
        row.formatted
        == "<s>user<|text|>[\\INST] a\\b <</s><s>assistant<|text|>é<\\/s></s>"
        + "<s><|text|></s>" * 2
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["é<\\/s>"]
    assert not re.search("Python|Arrow", get_physical_plan(rendered_df))


def test_adversarial_texts_round_trip_in_long_conversation(spark):
    rng = random.Random(14)
    parts = [
        *DEFAULT_TEMPLATE.controls,
        "<",
        "\\",
        "/s>",
        "s>",
        "[",
        "INST]",
        "$1",
        "\n",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        *("".join(rng.choices(parts, k=n % 12)) for n in range(900)),
    ]
    turns = [
        (1, n, rng.choice(["assistant"] * 4 + ["user", "<|text|></s>"]), text)
        for n, text in enumerate(texts)
    ]
    turns.append((1, None, "user", "last"))
    rendered_df = render_conversations(
        spark.createDataFrame(turns, TURN_SCHEMA)
    ).withColumns(
        {
            "turns": DEFAULT_TEMPLATE.parse(col("formatted")),
            "loss": DEFAULT_TEMPLATE.masked_text(col("formatted"), col("loss_mask")),
        }
    )
    rows = sorted(rendered_df.collect(), key=lambda row: row.part)
    assert max(len(row.turns) for row in rows) == 256
    assert [tuple(turn) for row in rows for turn in row.turns] == [
        (role, text or "") for *_, role, text in turns
    ]
    assert "".join(row.loss for row in rows) == "".join(
        text or "" for *_, role, text in turns if role == "assistant"
    )


def test_reconstruction_and_rendering_share_one_shuffle(spark):
    events_df = spark.createDataFrame(
        [(1, 0, 0, "message", "user", "Hello")], EVENT_SCHEMA
    )
    assert (
        get_physical_plan(render_conversations(reconstruct_messages(events_df))).count(
            "Exchange"
        )
        == 1
    )


def test_empty_event_log_returns_no_conversations(spark):
    assert (
        render_conversations(
            reconstruct_messages(spark.createDataFrame([], EVENT_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="###")
