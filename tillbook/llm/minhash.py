"""MinHash signatures of word shingles, and the sequential test of BayesLSH (Satuluri & Parthasarathy, 2012)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    encode_row_keys,
    run_start_mask,
    sum_segments,
)
from tillbook.llm.words import split_words

# Signatures store one byte per minimum, so two different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
# With fewer bytes per band, unrelated texts would share bands by chance alone.
_MIN_ROWS_PER_BAND = 4
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles, with A-Z lowercased, have a Jaccard
    similarity of at least `percent`. Banding and pruning each have a false negative rate of about `miss_probability`
    at the threshold, and a much lower rate above it. Pairs below the threshold are never reported.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    hashes: int = 256
    hashes_per_batch: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or self.hashes % self.hashes_per_batch
        ):
            raise ValueError(
                "needs a word per shingle, a percentage between 1 and 99, and whole batches of hashes"
            )
        if self.band_width < _MIN_ROWS_PER_BAND:
            raise ValueError("this threshold and miss probability need more hashes")

    @cached_property
    def band_width(self) -> int:
        """Maximum hashes per band that keeps the false negative rate at the threshold within `miss_probability`."""
        widths = np.arange(1, self.hashes + 1)
        miss_probs = (1 - (self.percent / 100) ** widths) ** (self.hashes // widths)
        return int(widths[miss_probs <= self.miss_probability].max(initial=0))

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Assumes a uniform prior on similarity and splits the miss probability evenly across batches.
        """
        similarities = (np.arange(2000) + 0.5) / 2000
        match_probs = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        sample_sizes = range(
            self.hashes_per_batch, self.hashes + 1, self.hashes_per_batch
        )
        min_matches = []
        for n_compared in sample_sizes:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_probs) + (
                n_compared - matches
            ) * np.log1p(-match_probs)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            duplicate_probs = posterior[:, 100 * similarities >= self.percent].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(
                int(
                    np.argmax(
                        duplicate_probs >= self.miss_probability / len(sample_sizes)
                    )
                )
            )
        return min_matches

    def sketch(self, texts: Sequence[bytes]) -> dict:
        """Compute each text's `n_words`, exact `n_shingles`, MinHash `signature` and word sequence `digest`."""
        words = split_words(texts, fold_case=True)
        shingles = words.windows(self.shingle_words)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary, b""]), np.uint64
        )
        shingle_hashes = np.zeros(len(shingles.first_words), np.uint64)
        for column in shingles.columns:
            shingle_hashes = (
                shingle_hashes ^ shingle_hashes >> np.uint64(32) ^ word_hashes[column]
            ) * _MIX_64
        signatures = self._signatures(
            (shingle_hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1),
            shingles.bounds,
        )
        is_first_occurrence = run_start_mask(
            np.sort(encode_row_keys([shingles.owners, *shingles.columns]))
        )
        return {
            "n_words": words.counts,
            "n_shingles": sum_segments(is_first_occurrence, shingles.bounds),
            "digest": [
                xxhash.xxh3_128_digest(row_hashes)
                for row_hashes in np.split(word_hashes[words.codes], words.bounds[1:-1])
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass BayesLSH pruning. Each hash batch is compared only for the remaining pairs."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            matches += (batch[left] == batch[right]).sum(axis=1, dtype=np.uint16)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        band_keys = (
            signatures[:, : self.bands * self.band_width]
            .copy()
            .view(f"S{self.band_width}")
        )
        return (band_keys[left] == band_keys[right]).argmax(axis=1)

    def _signatures(self, shingle_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each text.

        Multiplying by an odd seed permutes the odd 32-bit integers, which suffices as the hashes are already random.
        """
        seeds = (xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.hashes))
        has_words = np.diff(bounds) > 0
        starts = bounds[:-1][has_words]
        permuted = np.empty_like(shingle_hashes)
        minima = np.array(
            [
                np.minimum.reduceat(
                    np.multiply(shingle_hashes, np.uint32(seed), out=permuted), starts
                )
                for seed in seeds
            ]
        )
        signatures = np.zeros((len(has_words), self.hashes), np.uint8)
        signatures[has_words] = (minima * _MIX_32 >> np.uint32(24)).T
        return signatures


class ShingleSets:
    """Exact shingle sets for a small batch of texts. Each distinct shingle gets an ID, avoiding hash collisions."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int):
        shingles = split_words(texts, fold_case=True).windows(shingle_words)
        unique_keys, shingle_ids = np.unique(
            encode_row_keys(shingles.columns), return_inverse=True
        )
        membership_keys = np.sort(shingles.owners * len(unique_keys) + shingle_ids)
        row_indices, self._members = np.divmod(
            membership_keys[run_start_mask(membership_keys)], len(unique_keys)
        )
        self._sizes = np.bincount(row_indices, minlength=len(texts))
        self._bounds = lengths_to_offsets(self._sizes)
        self._marked = np.zeros(len(unique_keys), bool)

    def linked(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity with `row` is at least `percent`."""
        row_shingles = self._members[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._sizes[candidates]
        self._marked[row_shingles] = True
        intersection_sizes = sum_segments(
            self._marked[self._members[concat_ranges(self._bounds[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marked[row_shingles] = False
        return candidates[
            100 * intersection_sizes
            >= percent * (len(row_shingles) + sizes - intersection_sizes)
        ]
