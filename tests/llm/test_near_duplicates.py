import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_words,
    lowercase_ascii,
    generate_text,
    table,
    split_words,
)
from tillbook.llm import near_duplicates
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text, size):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def reference_near_duplicates(texts, shingle_size):
    shingle_sets, component_ids = [
        shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(words, n_edits, seed):
    words = list(words)
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_words(n_edits, seed),
    ):
        words[position] = word
    return " ".join(words)


def compute_signatures(config, texts):
    signatures = config.sketch([text.encode() for text in texts])["signature"]
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(texts), -1)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, size):
    chain_words = generate_words(400, 1)
    long_doc_words = generate_words(30_000, 2)
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    boundary_texts = [
        generate_text(9 + size, 3),
        generate_text(7 + size, 3),
        generate_text(99 + size, 4),
        generate_text(78 + size, 4),
    ]
    edited_pairs = [
        apply_random_edits(generate_words(60, 100 + seed), n_edits, seed)
        for seed in range(30)
        for n_edits in (0, seed % 6)
    ]
    variants = ["two\tWORDS ", "ONE", "é", "É", "a a a a a a", "a a a a a a a a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain_texts,
        *boundary_texts,
        *edited_pairs,
        *variants,
        apply_random_edits(long_doc_words, 9, 5),
        apply_random_edits(long_doc_words, 9, 6),
    ]
    assert collect_sorted(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), SimilarityConfig(size)
        )
    ) == reference_near_duplicates(texts, size)


def test_pivots_and_tiling_preserve_near_threshold_matches_in_large_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    base_words = generate_words(100, 0)
    variants = [
        apply_random_edits(base_words, 1 + seed % 8, seed) for seed in range(1, 240)
    ]
    single_match_texts = [
        apply_random_edits(text.split(), 4, 1000 + seed)
        for seed, text in enumerate(variants[6::8])
    ]
    texts = [*variants, *single_match_texts, *[variants[0]] * 100]
    expected = reference_near_duplicates(texts, 2)
    assert 20 < sum(row["kept"] for row in expected) < 200
    assert (
        collect_sorted(
            find_near_duplicate_groups(
                create_documents_df(spark, texts), SimilarityConfig(2), block_texts=16
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = generate_text(80, 1)
    text_b = generate_text(80, 2)
    text_c = generate_text(80, 3)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, "doc_id bigint, text string", rows)
    ).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        [(5, text_a), (5, text_b), (None, text_c), *rows[-2:]], key=str
    )


def test_signature_agreement_is_binomial_around_jaccard_similarity():
    word_lists = [generate_words(110, seed) for seed in range(400)]
    texts = [
        " ".join(window) for words in word_lists for window in (words[:100], words[10:])
    ]
    signatures = compute_signatures(SimilarityConfig(1), texts)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = 90 / 110
    assert agreement.mean() == pytest.approx(jaccard, abs=0.005)
    assert agreement.std() == pytest.approx(
        (jaccard * (1 - jaccard) / 256) ** 0.5, rel=0.15
    )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 300), (55, 0)])
def test_sequential_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(
    shared, survivors
):
    config = SimilarityConfig(1)
    signatures = compute_signatures(
        config,
        [
            generate_text(n_words, seed)
            for seed in range(300)
            for n_words in (100, shared)
        ],
    )
    left_indices, _ = config.survivors(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)
    )
    assert len(left_indices) == survivors


def test_lower_miss_probability_relaxes_pruning_and_narrows_bands():
    aggressive = SimilarityConfig(miss_probability=1e-2)
    conservative = SimilarityConfig(miss_probability=1e-8)
    assert (
        all(np.less(conservative.least_matches, aggressive.least_matches))
        and conservative.band_width < aggressive.band_width
    )
    with pytest.raises(ValueError, match="more hashes"):
        SimilarityConfig(percent=30)
