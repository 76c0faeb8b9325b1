import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    table,
)
from tillbook.llm.decontamination import decontaminate, find_overlaps
from tillbook.llm.suffix_automaton import SuffixAutomaton
from tillbook.workspace import get_shared_folder


def create_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


def normalise_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def reference_overlaps(words, items, window_size):
    """Return the matched word positions and the IDs of the matching benchmark items, using brute force."""
    hit_positions, item_ids = set(), set()
    for item_id, item_words in items:
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids.add(item_id)
    return hit_positions, item_ids


sequences = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(sequences, max_size=6),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 6),
)
def test_automaton_finds_exact_windows_and_longest_matches(items, words, window_size):
    items = [(str(i), item) for i, item in enumerate(items)]
    automaton = SuffixAutomaton.of(items, window_size)
    matches = list(automaton.find_windows(words))
    hit_positions = {
        position for start, end, _, _ in matches for position in range(start, end)
    }
    assert (
        hit_positions,
        automaton.items_at(state for _, _, state, _ in matches),
    ) == reference_overlaps(words, items, window_size)
    for _, end, _, match_length in matches:
        starts = (
            start
            for start in range(end)
            if any(bytes(words[start:end]) in bytes(item) for _, item in items)
        )
        assert match_length == end - next(starts)


@pytest.mark.parametrize(
    "automaton_bytes", [1_000_000, 500], ids=["one automaton", "several"]
)
def test_overlaps_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(4, 30))) for item_id in range(25)
    ]
    items += [
        (3, "two WORDS"),
        (None, "one"),
        (40, None),
        (41, "?!"),
        items[0],
        (42, items[1][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randint(1, 80)) for _ in range(80)),
        generate_random_text(20_000),
    ]
    results = collect_sorted(
        find_overlaps(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            6,
            5,
            automaton_bytes,
        )
    )
    tokenized_items = [
        ("" if item_id is None else str(item_id), normalise_words(text))
        for item_id, text in items
    ]
    for text, row in zip(texts, results, strict=True):
        words = normalise_words(text)
        hit_positions, item_ids = reference_overlaps(words, tokenized_items, 6)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
        overlap_words = [
            word
            for span in row["overlaps"]
            for word in normalise_words(text[span["start"] : span["end"]])
        ]
        assert overlap_words == [words[position] for position in sorted(hit_positions)]
    assert 10 < sum(row["contaminated"] for row in results) < 80


def test_sharded_benchmark_matches_unsharded_without_materializing_corpus(spark):
    passages = [generate_text(20, seed) for seed in range(3)]
    combined_text = f"{passages[0]} {passages[2]} and {passages[1]}"
    rows = [
        (1, combined_text, "a"),
        (1, combined_text, "b"),
        (1, passages[1], "c"),
        (None, passages[0], "d"),
        (2, None, "e"),
    ]
    docs = table(spark, "doc_id bigint, text string, earlier string", rows)
    benchmark_df = create_benchmark_df(spark, enumerate(passages))
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    sharded_results = collect_sorted(
        find_overlaps(docs, benchmark_df, automaton_bytes=100)
    )
    assert [row["n_hit"] for row in sharded_results] == [60, 60, 20, 0, 20]
    assert sharded_results == collect_sorted(find_overlaps(docs, benchmark_df))
    new_files = [
        file
        for folder in set(shared_dir.iterdir()) - existing_paths
        for file in folder.glob("*.parquet")
    ]
    columns_per_file = [set(pq.read_schema(file).names) for file in new_files]
    assert columns_per_file and all(
        "item_id" in columns for columns in columns_per_file if "text" in columns
    )


def test_drops_document_at_five_percent_overlap_and_removes_only_passage_below_threshold(
    spark,
):
    passage = generate_text(13, seed=1)
    at_threshold, below_threshold = (
        f"😀 {passage.upper()}! {generate_text(n_words, seed=2)}"
        for n_words in (246, 247)
    )
    short_overlap = f"{passage.rpartition(' ')[0]} {generate_text(9, seed=3)}"
    cleaned_df = decontaminate(
        create_documents_df(
            spark, [at_threshold, below_threshold, short_overlap, None]
        ),
        create_benchmark_df(spark, [(1, passage)]),
    )
    assert collect_sorted(cleaned_df) == [
        {"doc_id": 1, "text": f"😀 […]! {generate_text(247, seed=2)}"},
        {"doc_id": 2, "text": short_overlap},
        {"doc_id": 3, "text": None},
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(13, seed=1).split()
    docs = create_documents_df(
        spark, [" ".join(words[:7]), " ".join(words[7:])]
    ).coalesce(1)
    assert (
        find_overlaps(docs, create_benchmark_df(spark, [(1, " ".join(words))]))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_empty_benchmark_produces_no_overlaps(spark):
    (row,) = collect_sorted(
        find_overlaps(
            create_documents_df(spark, ["some words"]), create_benchmark_df(spark, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
