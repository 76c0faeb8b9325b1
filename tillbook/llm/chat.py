"""Format conversations with any chat template and compute their loss masks.

Templates are treated as black boxes. A turn's span is the output appended when that turn is added. The text within
that span is located by replacing it with a sentinel and comparing the outputs.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.chat_templates import Template, Turn
from tillbook.llm.frames import materialize_lookup, map_rows
from tillbook.operators.relational import with_running_aggregates

# Longer conversations are split into segments of this many turns.
SEGMENT_TURNS = 128
# Number of preceding turns prepended to an independently rendered segment, so that the template continues the
# conversation instead of starting a new one.
CONTEXT_TURNS = 2

_FORMATTED_SCHEMA = (
    "segment bigint, formatted string, first_rewrite int, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_mask array<struct<start: int, end: int>>"
)
# A number between two Unicode private-use characters, which templates should leave unchanged.
_SENTINEL_TEMPLATE = "\ue000{}\ue001"


class LocatedTurn(NamedTuple):
    """Code point offsets of a turn and its text. An offset is None if the template leaves it undefined."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class Rendering(NamedTuple):
    formatted: str
    first_rewrite: int | None
    """Zero-based index of the first turn that caused the template to rewrite earlier output."""
    turns: list[LocatedTurn]


def render_incrementally(turns: Sequence[Turn], template: Template) -> Rendering:
    """Render one additional turn at a time, deriving each turn's span from the appended output.

    If the template rewrites history, incremental offsets do not match the final output. Turn spans are then None,
    and each turn's text is located with a sentinel in the full conversation.
    """
    full_text = template(turns)
    sentinel = next(
        candidate
        for candidate in map(_SENTINEL_TEMPLATE.format, count())
        if candidate not in full_text
    )
    located_turns, previous_text = [], ""
    for turn_index, turn in enumerate(turns):
        current_text = template(turns[: turn_index + 1])
        if not current_text.startswith(previous_text):
            text_spans = (
                _find_text_span(turns, i, full_text, template, sentinel)
                for i in range(len(turns))
            )
            located_turns = [
                LocatedTurn(t.role, None, None, *text_span)
                for t, text_span in zip(turns, text_spans)
            ]
            return Rendering(full_text, turn_index, located_turns)
        text_span = _find_text_span(
            turns[: turn_index + 1], turn_index, current_text, template, sentinel
        )
        located_turns.append(
            LocatedTurn(turn.role, len(previous_text), len(current_text), *text_span)
        )
        previous_text = current_text
    return Rendering(full_text, None, located_turns)


def render_continuation(
    context: Sequence[Turn], turns: Sequence[Turn], template: Template
) -> Rendering:
    """Render `turns` as a continuation of `context` and return only the appended output.

    If the template rewrites history, the output cannot be split, so the returned text also includes the context.
    """
    combined = render_incrementally([*context, *turns], template)
    if not context:
        return combined
    if combined.first_rewrite is not None:
        return Rendering(
            combined.formatted,
            max(combined.first_rewrite - len(context), 0),
            combined.turns[len(context) :],
        )
    return _slice_rendering(combined, slice(len(context), None))


def format_conversations(
    turns_df: DataFrame,
    template: Template,
    trained_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format `turns_df` (`conv_id`, `turn`, `role`, `text`) into one row per `conv_id` and `segment`.

    Returns the `formatted` text, the offsets of its `turns`, any `first_rewrite`, and a `loss_mask` of the text
    spans for `trained_roles`. A conversation of at most `segment_turns` turns is returned as segment 0 and flagged
    `whole`. Longer ones are split into segments that concatenate, in order, to the full text. Offsets are relative
    to their segment. If the template rewrites history, there is no safe split point and the conversation stays
    `whole`.

    By default, a single task renders each turn with its full history, which is quadratic in the number of turns.
    If `with_lookback` declares that the template needs at most `CONTEXT_TURNS` preceding turns, segments are
    rendered in parallel with only that context. The job fails if such a template is found to rewrite history in a
    segment.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as repeated turns.
    A null role or text is treated as empty, and all rows with a null ID form one conversation. Text is never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        *named(
            role="nvl(role, '')", text="nvl(text, '')", conv_hash="xxhash64(conv_id)"
        ),
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    schema = f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, {_FORMATTED_SCHEMA}"

    def render_segments(segmented_df: DataFrame, whole: bool) -> DataFrame:
        sorted_df = segmented_df.repartition("conv_id", "segment").sortWithinPartitions(
            "conv_id", "segment", *sort_keys
        )
        render = partial(_format_segments, template, trained_roles, whole)
        rendered_df = map_rows(
            sorted_df.select("conv_id", "segment", "leads", "role", "text"),
            render,
            schema,
        )
        return rendered_df.withColumn("whole", F.lit(whole))

    if getattr(template, "look_back_turns", inf) > CONTEXT_TURNS:
        sorted_df = turns_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", *sort_keys
        )
        render = partial(
            _format_full_conversations, template, trained_roles, segment_turns
        )
        return map_rows(
            sorted_df.select("conv_id", "role", "text"),
            render,
            f"{schema}, whole boolean",
        )
    long_convs_df = materialize_lookup(
        turns_df.groupBy("conv_hash").count().filter(f"count > {segment_turns}")
    )
    short_convs_df = derive_columns(
        turns_df.join(long_convs_df, "conv_hash", "anti"), segment="0L", leads="false"
    )
    short_formatted_df = render_segments(short_convs_df, whole=True)
    if long_convs_df.isEmpty():
        return short_formatted_df
    numbered_df = with_running_aggregates(
        turns_df.join(long_convs_df, "conv_hash", "semi"),
        ["conv_id"],
        sort_keys,
        sums={"number": "1"},
    )
    segment_expr = f"(number - 1) div {segment_turns}"
    last_segment_expr = (
        f"(least(number + {CONTEXT_TURNS}, number_end) - 1) div {segment_turns}"
    )
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(sequence({segment_expr}, {last_segment_expr})) AS segment"
    )
    return short_formatted_df.unionByName(
        render_segments(
            derive_columns(exploded_df, leads=f"segment > {segment_expr}"), whole=False
        )
    )


def _format_full_conversations(
    template: Template,
    trained_roles: Collection[str],
    segment_turns: int,
    rows: Iterator[dict],
) -> Iterator[dict]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        rendering = render_incrementally(
            [Turn(row["role"], row["text"]) for row in conv_rows], template
        )
        starts = range(0, len(rendering.turns), segment_turns)
        whole = len(starts) == 1 or rendering.first_rewrite is not None
        segments = (
            [rendering]
            if whole
            else (
                _slice_rendering(rendering, slice(i, i + segment_turns)) for i in starts
            )
        )
        for segment_index, segment in enumerate(segments):
            yield _build_segment_record(
                conv_id, segment_index, segment, trained_roles
            ) | {"whole": whole}


def _format_segments(
    template: Template,
    trained_roles: Collection[str],
    whole: bool,
    rows: Iterator[dict],
) -> Iterator[dict]:
    for (conv_id, segment_index), segment_rows in groupby(
        rows, itemgetter("conv_id", "segment")
    ):
        context, turns = [], []
        for row in segment_rows:
            (context if row["leads"] else turns).append(Turn(row["role"], row["text"]))
        rendering = render_continuation(context, turns, template)
        if not whole and rendering.first_rewrite is not None:
            raise ValueError(
                f"the template rewrites history in conversation {conv_id}; remove its `looks_back`"
            )
        yield _build_segment_record(conv_id, segment_index, rendering, trained_roles)


def _build_segment_record(
    conv_id: object,
    segment_index: int,
    rendering: Rendering,
    trained_roles: Collection[str],
) -> dict:
    trained_turns = [
        turn
        for turn in rendering.turns
        if turn.role in trained_roles and turn.text_start is not None
    ]
    loss_mask = [(turn.text_start, turn.text_end) for turn in trained_turns]
    return {
        "conv_id": conv_id,
        "segment": segment_index,
        **rendering._asdict(),
        "loss_mask": loss_mask,
    }


def _slice_rendering(rendering: Rendering, turn_slice: slice) -> Rendering:
    """Slice consecutive turns from a rendering without rewrites, making offsets relative to the start of the slice."""
    turns = rendering.turns[turn_slice]
    start, end = (turns[0].start, turns[-1].end) if turns else (0, 0)
    located_turns = [
        LocatedTurn(
            role, *(None if offset is None else offset - start for offset in offsets)
        )
        for role, *offsets in turns
    ]
    return Rendering(rendering.formatted[start:end], None, located_turns)


def _find_text_span(
    turns: Sequence[Turn],
    turn_index: int,
    rendered: str,
    template: Template,
    sentinel: str,
) -> tuple[int, int] | tuple[None, None]:
    """Locate a turn's text, even if transformed, by substituting a sentinel and matching the surrounding output."""
    parts = template(
        [
            *turns[:turn_index],
            turns[turn_index]._replace(text=sentinel),
            *turns[turn_index + 1 :],
        ]
    ).split(sentinel)
    if (
        len(parts) == 2
        and rendered.startswith(parts[0])
        and rendered.endswith(parts[1], len(parts[0]))
    ):
        return len(parts[0]), len(rendered) - len(parts[1])
    return None, None
