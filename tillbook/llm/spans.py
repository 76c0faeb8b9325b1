"""Finding and replacing spans of text in SQL. A span has a `start` and an exclusive `end`, in code points from 0."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import DOCUMENT_KEY, sql_literal

# The characters kept on either side of a match.
CONTEXT_CHARS = 40


class Pattern(NamedTuple):
    """A Java `regex` that matches no control character, and a cheaper one that every text with a match `needs`."""

    regex: str
    needs: str


def find_matches(docs: DataFrame, patterns: Mapping[str, Pattern]) -> DataFrame:
    """The leftmost non-overlapping matches of each kind of pattern.

    Returns `document`, `kind`, `start`, `end`, the `value`, and the text just `before` and `after` it up to the
    neighbouring match. SQL cannot list the positions of matches, so each match is fenced in by a marker, the text
    is split there, and the pieces' lengths are summed. That takes linear time however many matches a text has.
    """
    needs = sorted({pattern.needs for pattern in patterns.values()})
    flags = {need: f"has_{number}" for number, need in enumerate(needs)}
    screened = docs.select(
        "text",
        *named(
            document=DOCUMENT_KEY,
            **{flag: f"text RLIKE {sql_literal(need)}" for need, flag in flags.items()},
        ),
    )
    by_kind = ", ".join(
        f"struct('{kind}', if({flags[needed]} AND text RLIKE {sql_literal(regex)}, {_split_keeping_matches(regex)}, NULL))"
        for kind, (regex, needed) in patterns.items()
    )
    pieces = (
        screened.selectExpr("document", f"inline(array({by_kind})) AS (kind, pieces)")
        .selectExpr("document", "kind", "posexplode(pieces) AS (place, piece)")
        .select(
            "document",
            "kind",
            "place",
            *named(
                size="length(piece)",
                value="if(place % 2 = 1, piece, NULL)",
                head=f"left(piece, {CONTEXT_CHARS})",
                tail=f"right(piece, {CONTEXT_CHARS})",
            ),
        )
        .distinct()
    )
    in_order = "OVER (PARTITION BY document, kind ORDER BY place)"
    located = derive_columns(
        pieces,
        end=f"int(sum(size) {in_order})",
        before=f"lag(tail) {in_order}",
        after=f"lead(head) {in_order}",
    )
    return located.filter("value IS NOT NULL").selectExpr(
        "document", "kind", "end - size AS start", "end", "value", "before", "after"
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """SQL for `text` with each of the `spans` replaced. Spans that overlap or touch are replaced together."""
    # In a fixed-width encoding a piece can be cut out without counting through all the text before it.
    width, byte_order_mark = 4, "X'0000FEFF'"
    edges = f"""named_struct(
        'fixed', encode({text}, 'UTF-32'),
        'gap_starts', concat(array(0), array_sort({spans}.end)),
        'gap_ends', concat(array_sort({spans}.start), array(length({text}))))"""
    gap = f"substring(cut.fixed, {width} * gap_start + 1, {width} * (cut.gap_ends[gap] - gap_start))"
    is_real = "gap_start < cut.gap_ends[gap] OR gap IN (0, size(cut.gap_ends) - 1)"
    decoded = f"decode({byte_order_mark} || {gap}, 'UTF-32')"
    gaps = (
        f"transform(cut.gap_starts, (gap_start, gap) -> if({is_real}, {decoded}, NULL))"
    )
    joined = f"transform(array({edges}), cut -> array_join({gaps}, {sql_literal(replacement)}))[0]"
    return f"if(size({spans}) > 0, {joined}, {text})"


def _split_keeping_matches(regex: str) -> str:
    """The text between matches at even places, and the matches at odd ones."""
    without_markers = "replace(text, char(0), char(1))"
    return f"split(regexp_replace({without_markers}, {sql_literal(regex)}, char(0) || '$0' || char(0)), char(0))"
