"""Tests for chat formatting and lossless round trips. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfgap.llm import chat
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import with_conflicting_columns

TEMPLATE = chat.ChatTemplate()


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def conversations(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes"),
        (1, 3, "user", None),
    ]
    formatted_df = chat.format_conversations(conversations(spark, rows))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Yes<|im_more|>😀&#60;/s><|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "😀&#60;/s>",
    ]
    assert not any(
        keyword in formatted_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "MapInArrow")
    )


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "<",
        "|im_end|>",
        "[",
        "\n",
        "é",
        "\\E",
        "",
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>"]
    turn_numbers = [None, *range(-3, 60)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in [None, 1, 2, 2, 3] * 60
    ]
    rows += [*rows[:9], (4, 0, "user", None), (5, 0, "assistant", "long " * 200_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    actual = chat.round_trip_digests(
        conversations(spark, rows), turns_per_part=16
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[0]: row[1:5] for row in actual} == expected
    )


@pytest.mark.parametrize("number", ["id", "id * 1000", "0", "CAST(NULL AS int)"])
def test_splits_long_conversation_into_bounded_parts(spark, number):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", f"{number} AS turn", "'user' AS role", "'x' AS text"
    )
    sizes = (
        chat.format_conversations(turns_df)
        .select(F.size(chat.parse_turns(F.col("text"))))
        .collect()
    )
    assert sum(size for (size,) in sizes) == 5000 and max(sizes) == (
        chat.TURNS_PER_PART,
    )


def test_part_size_does_not_affect_text_or_loss_spans(spark):
    rng = random.Random(1)
    turn_numbers = [*range(-5, 40), 1000, 5000, 5000, 2**40, None]
    rows = [
        (conv_id, n, rng.choice(["user", "assistant"]), f"<{n}>")
        for conv_id in (None, 1, 2)
        for n in turn_numbers
    ]

    def format_and_reassemble(turns_per_part: int) -> dict:
        reassembled = {}
        parts_df = chat.format_conversations(
            conversations(spark, rows), TEMPLATE, turns_per_part
        )
        for row in parts_df.sort("part").collect():
            text, spans = reassembled.get(row.conv_id, ("", []))
            reassembled[row.conv_id] = text + row.text, spans + [
                (len(text) + start, len(text) + end) for start, end in row.loss_spans
            ]
        return reassembled

    expected = format_and_reassemble(2**50)
    assert format_and_reassemble(1) == format_and_reassemble(7) == expected
    for text, _ in expected.values():
        roles = [
            message.split(TEMPLATE.heading)[0]
            for message in text.split(TEMPLATE.opening)
        ]
        assert all(prev_role != next_role for prev_role, next_role in pairwise(roles))


def test_empty_input_returns_no_rows(spark):
    assert chat.round_trip_digests(conversations(spark, [])).isEmpty()


def test_rejects_template_with_forgeable_control_tokens():
    with pytest.raises(ValueError, match="reversibly"):
        chat.ChatTemplate(closing="<<end")
