"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from strongroom.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


def turns(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def test_segments_and_loss_flags_follow_template(spark):
    turns_df = turns(
        spark, [(1, 5, "assistant", "</s>ok"), (1, 2, "user", "hi")]
    ).withColumn("size", F.lit("mine"))
    formatted = format_conversations(turns_df).first()
    assert formatted.formatted == r"<s>[INST]hi[/INST][ANSWER]<\/s>ok</s>"
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        r"<\/s>ok"
    ]
    with_closing = format_conversations(
        turns_df, ChatTemplate(loss_on_closing=True)
    ).first()
    assert [segment.text for segment in with_closing.segments if segment.loss] == [
        r"<\/s>ok",
        "</s>",
    ]


def test_role_validation_reports_first_violation(spark):
    cases = {
        "system user assistant tool tool assistant user assistant": None,
        "assistant": "bad_start",
        "user user assistant": "bad_order",
        "user assistant system user": "bad_order",
        "user assistant user": "bad_end",
        "user narrator assistant": "unknown_role",
    }
    rows = [
        (conv, turn, role, "")
        for conv, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    assert [
        row.violation
        for row in sorted(format_conversations(turns(spark, rows)).collect())
    ] == list(cases.values())


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    markers = ChatTemplate().marks
    fragments = [
        *markers,
        *(m[:-1] for m in markers),
        *(m[1:] for m in markers),
        "\\",
        "\\\\",
        "[\\",
        "<",
        "\n",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]\\"]
    rows = [(i // 7, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    parts_df = format_conversations(turns(spark, rows)).orderBy("conv_id", "part")
    parsed = parts_df.select(
        parse_turns("formatted").alias("turns"),
        extract_loss_text("segments").alias("loss"),
    ).collect()
    assert [tuple(turn) for part in parsed for turn in part.turns] == [
        (role or "", text or "") for *_, role, text in rows
    ]
    assert "".join(part.loss for part in parsed) == "".join(
        text or "" for *_, role, text in rows if role == "assistant"
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    actual = (
        format_conversations(turns(spark, rows))
        .select("conv_id", parse_turns("formatted")["text"])
        .collect()
    )
    assert list(map(tuple, actual)) == [(None, ["a", "a", "b", "last"])]


def test_splitting_skewed_conversation_preserves_result(spark, strained_spark):
    rows = [
        (0, turn, "user" if turn % 2 == 0 or turn == 301 else "assistant", f"t{turn}")
        for turn in range(600)
    ]
    rows += [(conv, 0, "user", "x") for conv in range(1, 50)]
    expected, actual = (
        sorted(format_turns(turns(session, rows)).collect())
        for session in (spark, strained_spark)
    )
    assert actual == expected
    assert [row.position for row in actual if row.conv_id == 0 and row.violation] == [
        301,
        302,
    ]
    parts = sorted(
        format_conversations(turns(strained_spark, rows), part_characters=500)
        .filter("conv_id = 0")
        .collect()
    )
    assert max(len(part.formatted) for part in parts) < 530
    assert "".join(part.formatted for part in parts) == "".join(
        s.text for row in expected[:600] for s in row.segments
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="inside"):
        ChatTemplate(begin="<<s>")
