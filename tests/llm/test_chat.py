"""Test message resolution against a Python event replay, and formatting by round trip. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from logloom.llm.chat import (
    ChatTemplate,
    audit_conversations,
    resolve_final_messages,
    format_conversations,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_formats_conversations_from_events(spark):
    events = [
        (1, 0, 10, 0, "create", "user", "Helo"),
        (1, 1, 11, 1, "create", "assistant", ""),
        (1, 1, 11, 2, "delta", None, "What?"),
        (1, 0, 10, 3, "edit", None, "Hello</s>"),
        (1, 1, 11, 4, "regenerate", None, None),
        (1, 1, 11, 4, "delta", None, "H"),
        (1, 1, 11, 6, "delta", None, "é"),
        (1, 1, 11, 7, "rating", None, "good"),
        (1, 1, 11, 8, None, None, "?"),
        (1, 1, 11, None, "delta", None, "early"),
        (None, None, None, None, "create", None, None),
    ]
    formatted = (
        r"<|role|>user<|text|>Hello<\/s><|end|><|role|>assistant<|text|>Hé<|end|>"
    )
    assert_same_rows(
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
        ),
        [
            {
                "conv_id": 1,
                "part": 0,
                "n_turns": 2,
                "formatted": formatted,
                "loss_spans": [{"start": 62, "end": 64}],
            },
            {
                "conv_id": None,
                "part": None,
                "n_turns": 1,
                "formatted": "<|role|><|text|><|end|>",
                "loss_spans": [],
            },
        ],
    )


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(12)
    events, texts = [], {}
    for seq in range(3000):
        message_key = rng.randrange(5), rng.randrange(40), rng.randrange(2)
        kind, text = rng.choice(
            ["create", "edit", "regenerate", "delete", *["delta"] * 6]
        ), rng.choice("abc")
        events += [(*message_key, seq, kind, "user", text)] * rng.randint(1, 2)
        if kind != "delta":
            texts[message_key] = None if kind == "delete" else text
        elif texts.get(message_key, "") is not None:
            texts[message_key] = texts.get(message_key, "") + text
    rng.shuffle(events)
    resolved_rows = resolve_final_messages(
        spark.createDataFrame(events, EVENTS_SCHEMA), turns_per_part=8
    ).collect()
    assert sorted(
        (row.conv_id, row.turn, row.message_id, row.text) for row in resolved_rows
    ) == sorted(
        (*message_key, text) for message_key, text in texts.items() if text is not None
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<s>", "[INST]", "</s>", reserved=("[/INST]",))],
)
def test_text_with_control_strings_round_trips(spark, template):
    rng = random.Random(13)
    fragments = [
        "<|end|>",
        "<|role|>",
        "<|text|>",
        "</s>",
        "[INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "|end|>",
        "INST]",
        "\n",
        "𝒳",
        "$1",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "</s>\n<"]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(400)
    ] + [("assistant", "long <\\" * 50_000)]
    events = [
        (1, turn, turn, turn, "create", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    parts = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), template, turns_per_part=50
    ).selectExpr(
        "*",
        f"{template.parse('formatted')} AS turns",
        f"{template.trained_text('formatted', 'loss_spans')} AS trained",
    )
    parts = sorted(collect_rows(parts), key=lambda part: part["part"])
    assert [
        (turn["role"], turn["text"]) for part in parts for turn in part["turns"]
    ] == turns
    assert "".join(part["trained"] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert [part["formatted"].count(template.closing) for part in parts] == [50] * 8 + [
        1
    ]


def test_audit_digests_match_original_text(spark):
    conversations = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>𝒳\n")] * 7,
        2: [(None, None), ("assistant", "long <\\" * 1_500_000)],
        None: [("user", "")],
    }
    events = [
        (conv_id, turn if turn < 13 else None, turn, 0, "create", role, text)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, trained_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(trained_text), trained_digest)
        )
    parts_df = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), turns_per_part=3
    )
    assert {
        row[:5]
        for row in audit_conversations(parts_df.selectExpr("*", "1 AS said")).collect()
    } == set(expected)


def test_empty_input_returns_no_conversations(spark):
    parts_df = format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    assert parts_df.count() == audit_conversations(parts_df).count() == 0


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(opening="<<SYS>>")
