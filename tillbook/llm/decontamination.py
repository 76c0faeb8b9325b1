"""Detect and remove benchmark contamination in training documents.

Text is tokenized into runs of digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores
ASCII case and punctuation. A suffix automaton of the benchmark items is broadcast to scan texts without a shuffle.

Texts are never truncated, and duplicate rows get identical results. Extra columns are preserved unless an output
column of the same name overwrites them. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    join_findings,
    apply_preserving_columns,
    unique_column_name,
)
from tillbook.llm.spans import replace_spans
from tillbook.llm.suffix_automaton import SuffixAutomaton
from tillbook.llm.words import NOT_ALPHANUMERIC, Words, split_words, encode_utf8
from tillbook.operators.relational import with_running_aggregates, union_all
from tillbook.workspace import materialize_table

NGRAM_SIZE = 13
COVERAGE_PERCENT = 5

# Bytes of benchmark text per automaton. The automaton uses about 100x this much memory in each Python worker.
MAX_AUTOMATON_BYTES = 3_000_000

# Replaces a removed span. It tokenizes as a word, so the text on either side cannot combine into a new match.
REMOVAL_MARKER = "[…]"

_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "overlaps array<struct<start: int, end: int, first_word: int, end_word: int>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    coverage_percent: int = COVERAGE_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    A word is a hit if it is part of `ngram_size` consecutive words shared with an item, or of a full match of a
    shorter item. Adds `n_words`, `n_hit`, `overlaps` (the matched spans), `longest_match` (the longest match against
    a single item, in words), `item_ids` (sorted strings) and `contaminated` (whether hits make up at least
    `coverage_percent` of the document's words).

    Null and empty texts have no words and match nothing. Items sharing an ID are reported once, and a null ID is
    treated as an empty string. A benchmark larger than `automaton_bytes` is sharded. The corpus is then scanned once
    per shard, and only the hit positions are materialized between scans.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    *earlier_shards, last_shard = _shard_benchmark(benchmark, automaton_bytes)
    input_cols = ["text"]
    earlier_hits_col = unique_column_name(docs, "earlier")
    if earlier_shards:
        docs = join_findings(
            docs,
            _find_hits(docs, earlier_shards, ngram_size).withColumnRenamed(
                "hits", earlier_hits_col
            ),
        )
        input_cols.append(earlier_hits_col)
    overlaps_df = with_arrow_columns(
        docs,
        partial(_scan_texts, _broadcast_index(last_shard, ngram_size)),
        input_cols,
        _OVERLAP_SCHEMA,
    ).drop(earlier_hits_col)
    return derive_columns(
        overlaps_df,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {coverage_percent} * n_words",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    coverage_percent: int = COVERAGE_PERCENT,
) -> DataFrame:
    """Drop contaminated documents and replace matched spans in the rest with a marker. Null texts stay null."""

    def remove_contamination(df: DataFrame) -> DataFrame:
        retained_df = find_overlaps(df, benchmark, ngram_size, coverage_percent).filter(
            "NOT contaminated"
        )
        return derive_columns(
            retained_df, text=replace_spans("text", "overlaps", REMOVAL_MARKER)
        )

    return apply_preserving_columns(docs, remove_contamination)


def _shard_benchmark(benchmark: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into shards, each under `automaton_bytes` excluding its last item."""
    items = (
        benchmark.selectExpr("nvl(string(item_id), '') AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    if (
        items.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
        <= automaton_bytes
    ):
        return [items]
    cumulative_df = with_running_aggregates(
        items, [], ["item_id", "text"], sums={"filled": "octet_length(text)"}
    )
    shard_expr = f"(filled - octet_length(text)) div {automaton_bytes}"
    sharded_df = materialize_table(
        cumulative_df.select("item_id", "text", *named(part=shard_expr))
    )
    return [
        sharded_df.filter(f"part = {row.part}")
        for row in sharded_df.select("part").distinct().collect()
    ]


def _find_hits(
    docs: DataFrame, shards: Iterable[DataFrame], ngram_size: int
) -> DataFrame:
    """Return the `hits` for each `document` that matches any of the `shards`, using one automaton at a time."""
    texts = docs.select("text", *named(document=DOCUMENT_KEY))
    shard_hits = []
    for shard in shards:
        index = _broadcast_index(shard, ngram_size)
        matched_df = with_arrow_columns(
            texts, partial(_scan_texts, index), ["text"], _OVERLAP_SCHEMA
        ).filter("n_hit > 0")
        shard_hits.append(
            materialize_table(
                matched_df.select("document", "longest_match", "item_ids", "overlaps")
            )
        )
        index.unpersist()
    array_aggs = ", ".join(
        f"flatten(collect_set({name})) AS {name}" for name in ("item_ids", "overlaps")
    )
    hits_expr = f"struct(max(longest_match) AS longest_match, {array_aggs})"
    return union_all(shard_hits).groupBy("document").agg(*named(hits=hits_expr))


def _broadcast_index(items: DataFrame, ngram_size: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _index(items.toArrow(), ngram_size)
    )


def _index(items: pa.Table, ngram_size: int) -> dict:
    """Build the automaton and prefilter data as plain values that workers can deserialize without this package."""
    words = split_words(encode_utf8(items["text"]), NOT_ALPHANUMERIC, fold_case=True)
    sequences = [
        words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
    ]
    return {
        "automaton": vars(
            SuffixAutomaton.of(
                list(zip(items["item_id"].to_pylist(), sequences)), ngram_size
            )
        ),
        "vocabulary": words.vocabulary,
        "word_pairs": np.unique(_encode_pair_keys(*words.windows(2).columns)),
        "shortest": int(words.counts.min(initial=ngram_size, where=words.counts > 0)),
    }


def _encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _scan_texts(
    index: Broadcast, texts: pa.Array, earlier: pa.Array = pa.nulls(0)
) -> dict:
    """Find overlaps in a slice of texts and merge them with any hits from `earlier` benchmark shards."""
    automaton = SuffixAutomaton(**index.value["automaton"])
    texts = encode_utf8(texts)
    words = split_words(texts, NOT_ALPHANUMERIC, fold_case=True)
    codes = (
        pc.index_in(words.vocabulary, index.value["vocabulary"])
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    hits = defaultdict(list)
    item_ids = defaultdict(set)
    longest_match = np.zeros(len(texts), np.int64)
    for row, earlier_hits in enumerate(earlier.to_pylist()):
        if earlier_hits:
            hits[row] = [
                (overlap["first_word"], overlap["end_word"])
                for overlap in earlier_hits["overlaps"]
            ]
            item_ids[row], longest_match[row] = (
                set(earlier_hits["item_ids"]),
                earlier_hits["longest_match"],
            )
    for row, start, end in _find_candidate_runs(
        codes, words.bounds, index.value["word_pairs"], index.value["shortest"]
    ):
        offset = start - int(words.bounds[row])
        states = set()
        for first_word, end_word, state, match_length in automaton.find_windows(
            codes[start:end].tolist()
        ):
            hits[row].append((offset + first_word, offset + end_word))
            states.add(state)
            longest_match[row] = max(longest_match[row], match_length)
        item_ids[row] |= automaton.items_at(states)
    spans_by_row = [_merge_intervals(hits[row]) for row in range(len(texts))]
    return {
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in spans) for spans in spans_by_row],
        "longest_match": longest_match,
        "item_ids": [sorted(item_ids[row]) for row in range(len(texts))],
        "overlaps": [
            _add_char_offsets(spans, row, texts[row], words)
            for row, spans in enumerate(spans_by_row)
        ],
    }


def _find_candidate_runs(
    codes: np.ndarray, bounds: np.ndarray, bigram_keys: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each run of words long enough to contain a match.

    The automaton would reset to its root at any bigram that is absent from the benchmark, so texts can be split
    there up front. This prefilter leaves very few words for the automaton to process one at a time.
    """
    in_vocabulary = codes >= 0
    second_word_indices = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:]) + 1
    keys = _encode_pair_keys(codes[second_word_indices - 1], codes[second_word_indices])
    continues_run = np.zeros(len(codes) + 1, bool)
    continues_run[second_word_indices] = (
        bigram_keys.take(np.searchsorted(bigram_keys, keys), mode="clip") == keys
    )
    continues_run[bounds] = False
    run_bounds = np.flatnonzero(~continues_run)
    candidate_indices = np.flatnonzero(
        (np.diff(run_bounds) >= min_length) & in_vocabulary[run_bounds[:-1]]
    )
    starts = run_bounds[candidate_indices]
    ends = run_bounds[candidate_indices + 1]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return zip(rows.tolist(), starts.tolist(), ends.tolist())


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    word_spans: list[list[int]], row: int, text: bytes, words: Words
) -> list[tuple[int, int, int, int]]:
    """Prefix each word span with its start and end offsets in code points."""
    word_offsets = words.edges[words.bounds[row] :]
    text_offset = words.origins[row]
    byte_offsets = [
        offset - text_offset
        for start, end in word_spans
        for offset in (word_offsets[start, 0], word_offsets[end - 1, 1])
    ]
    char_offsets = list(
        accumulate(
            len(text[start:end].decode(errors="replace"))
            for start, end in pairwise([0, *byte_offsets])
        )
    )
    return [
        (start, end, *span)
        for start, end, span in zip(char_offsets[::2], char_offsets[1::2], word_spans)
    ]
