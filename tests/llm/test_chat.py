"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted, table
from tillbook.llm.chat import (
    format_conversations,
    render_continuation,
    render_incrementally,
)
from tillbook.llm.chat_audit import compute_round_trip_digests
from tillbook.llm.chat_templates import (
    CONTROL_STRINGS,
    Turn,
    with_lookback,
    parse_instructions,
    render_instructions,
    unescape,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

fragments = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    " ",
    "\n",
    "😀",
    "\ue0000\ue000",
]
tricky_texts = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
roles = st.sampled_from(["user", "assistant"]) | tricky_texts
conversations = st.lists(st.builds(Turn, roles, tricky_texts), max_size=5)


def extract_turn_texts(rendering):
    text = rendering.formatted
    return [
        None if turn.text_start is None else text[turn.text_start : turn.text_end]
        for turn in rendering.turns
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(conversations)
def test_conversations_round_trip_with_valid_offsets(turns):
    rendering = render_incrementally(turns, render_instructions)
    assert (
        parse_instructions(rendering.formatted) == turns
        and rendering.first_rewrite is None
    )
    assert [unescape(text) for text in extract_turn_texts(rendering)] == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text
        for text in extract_turn_texts(rendering)
        for control in CONTROL_STRINGS
    )
    assert all(
        turn.start <= turn.text_start <= turn.text_end <= turn.end
        for turn in rendering.turns
    )


def test_offsets_are_correct_when_text_is_trimmed_or_matches_template_markup():
    def render_trimmed(turns):
        return "".join(f"<|{turn.role}|>{turn.text.strip()}<|end|>" for turn in turns)

    rendering = render_incrementally(
        [Turn("user", " user "), Turn("assistant", "<|end|>\n")], render_trimmed
    )
    assert [tuple(turn)[1:] for turn in rendering.turns] == [
        (0, 19, 8, 12),
        (19, 46, 32, 39),
    ]


def test_detects_template_that_drops_earlier_reasoning():
    def render_without_earlier_reasoning(turns):
        history = [
            re.sub("<think>.*</think>", "", turn.text)
            for turn in turns[:-1]
            if turn.role != "note"
        ]
        return "|".join([*history, turns[-1].text])

    turns = [
        Turn("user", "q"),
        Turn("assistant", "<think>x</think>a"),
        Turn("note", "n"),
        Turn("assistant", "b"),
    ]
    rendering = render_incrementally(turns, render_without_earlier_reasoning)
    assert (
        rendering.formatted,
        rendering.first_rewrite,
        extract_turn_texts(rendering),
    ) == ("q|a|b", 2, ["q", "a", None, "b"])


def test_detects_rewrite_across_segment_boundary():
    def render_last_turn(turns):
        return turns[-1].text

    rendering = render_continuation(
        [Turn("user", "q")], [Turn("assistant", "a")], render_last_turn
    )
    assert (
        rendering.formatted,
        rendering.first_rewrite,
        extract_turn_texts(rendering),
    ) == ("a", 0, ["a"])


@pytest.mark.parametrize("declared", [False, True])
@pytest.mark.parametrize("segment_turns", [1, 4])
def test_concatenated_segments_match_full_rendering(spark, segment_turns, declared):
    def render_role_on_change(turns):
        prev_roles = [None, *(turn.role for turn in turns)]
        return "<s>" + "\n".join(
            f"{role}: " * (role != prev) + text
            for prev, (role, text) in zip(prev_roles, turns)
        )

    if declared:
        render_role_on_change = with_lookback(1)(render_role_on_change)
    turns = [Turn("assistant" if i % 3 else "user", f"text {i}") for i in range(12)]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    segments = collect_sorted(
        format_conversations(
            turns_df, render_role_on_change, segment_turns=segment_turns
        ),
        "segment",
    )
    assert len(segments) == 12 // segment_turns
    assert "".join(row["formatted"] for row in segments) == render_role_on_change(turns)
    loss_texts = [
        row["formatted"][span["start"] : span["end"]]
        for row in segments
        for span in row["loss_mask"]
    ]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_renders_long_conversation_with_full_history(spark):
    def render_numbered(turns):
        return "".join(
            f"<{turns[0].role} {i}>{turn.text}\n" for i, turn in enumerate(turns)
        )

    def render_with_header_if_long(turns):
        return "<long>" * (len(turns) > 200) + render_numbered(turns)

    turns = [Turn("assistant" if i else "system", f"text {i}") for i in range(300)]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    for template, expected in [
        (render_numbered, [(False, None)] * 3),
        (render_with_header_if_long, [(True, 200)]),
    ]:
        segments = collect_sorted(format_conversations(turns_df, template), "segment")
        assert [(row["whole"], row["first_rewrite"]) for row in segments] == expected
        assert "".join(row["formatted"] for row in segments) == template(turns)
        loss_texts = [
            row["formatted"][span["start"] : span["end"]]
            for row in segments
            for span in row["loss_mask"]
        ]
        assert loss_texts == [turn.text for turn in turns[1:]]


def test_segmentation_raises_if_lookback_template_rewrites_history(spark):
    render_last_turn = with_lookback(0)(lambda turns: turns[-1].text)
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, i, "user", f"text {i}") for i in range(6)]
    )
    with pytest.raises(PythonException, match="rewrites history"):
        format_conversations(turns_df, render_last_turn, segment_turns=4).collect()


def test_round_trip_digests_match_input(spark):
    sorted_turns_by_conv = {
        1: [
            (0, "system", "</s>"),
            (1, "user", None),
            (2, "assistant", "[INST] é😀 <\\/s>"),
            (None, None, "last"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [(i // 3, "assistant", f"{i:04d}") for i in range(1000)],
        4: [(5, "assistant", "long " * 300_000)],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in sorted_turns_by_conv.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), render_instructions, segment_turns=16
    )
    assert formatted_df.selectExpr("count(*)", "max(size(turns))").first() == (
        4 + 63,
        16,
    )
    for row, turns in zip(
        collect_sorted(compute_round_trip_digests(formatted_df), "conv_id"),
        sorted_turns_by_conv.values(),
        strict=True,
    ):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha256(transcript))
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )
        assert not row["rewrites_history"]


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "user", "hello")]], ids=["empty", "one turn"]
)
def test_ignores_extra_columns(spark, rows):
    extra_columns = {
        name: F.lit(name)
        for name in ("segment", "conv_hash", "count", "whole", "formatted")
    }
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows).withColumns(extra_columns), render_instructions
    )
    assert [row.formatted for row in formatted_df.collect()] == [
        "<s>[INST] hello [/INST]"
    ] * len(rows)
    assert compute_round_trip_digests(formatted_df).count() == len(rows)
