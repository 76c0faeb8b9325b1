"""Compare near-duplicate candidates in bounded-size tiles, without materializing pairs as rows.

A tile is the set of rows with the same `tile` ID. Its `LEFT` rows are compared with its `RIGHT` rows, and its `BOTH`
rows with each other. Pairs already in the same `component`, or sharing a band before the tile's `band`, are skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from tillbook.llm.frames import materialize_lookup, slice_texts
from tillbook.llm.minhash import ShingleSets, SimilarityConfig
from tillbook.llm.words import encode_utf8

LEFT, RIGHT, BOTH = 0, 1, 2

PAIRS_PER_BATCH = 50_000


def filter_by_signature(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the tile `assignments` with a likely match by MinHash signature, so that only those need their text.

    Each assignment has a `node`, its `component`, a `tile`, a `side` and the tile's `band`. `candidates` provides
    each node's `signature` and `text`.
    """
    signatures_df = _partition_by_tile(
        assignments, candidates.select("node", "signature")
    )
    return signatures_df.mapInArrow(
        partial(_filter_partition, similarity), signatures_df.schema.toNullable()
    ).drop("signature")


def verify_candidate_pairs(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (`node`, `hub`) between components to connect all near duplicates that share a tile."""
    texts_df = _partition_by_tile(
        assignments, candidates.select("node", "signature", "text")
    )
    return texts_df.mapInArrow(
        partial(_verify_partition, similarity), "node bigint, hub bigint"
    )


def _partition_by_tile(assignments: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        candidates.join(materialize_lookup(assignments), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )


class _TileBatch:
    """A batch of complete tiles, sorted by tile and side."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig):
        self._rows, self._similarity = rows, similarity
        self._signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint8
        ).reshape(len(rows), -1)
        self.components, self.labels = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )

    def open_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of row index pairs whose `labels` differ when the chunk is generated."""
        tile_ids = self._rows["tile"].to_numpy()
        sides = self._rows["side"].to_numpy()
        row_indices = np.arange(len(tile_ids))
        tile_start = np.searchsorted(tile_ids, tile_ids, "left")
        tile_end = np.searchsorted(tile_ids, tile_ids, "right")
        left_offsets = lengths_to_offsets(sides == LEFT)
        first_right = tile_start + left_offsets[tile_end] - left_offsets[tile_start]
        first_candidate = np.select(
            [sides == LEFT, sides == BOTH], [first_right, row_indices + 1], tile_end
        )
        pair_counts = tile_end - first_candidate
        for chunk in chunk_by_size(pair_counts, PAIRS_PER_BATCH):
            left = np.repeat(row_indices[chunk], pair_counts[chunk])
            right = concat_ranges(first_candidate[chunk], pair_counts[chunk])
            labels_differ = self.labels[left] != self.labels[right]
            yield left[labels_differ], right[labels_differ]

    def likely(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the sequential signature test and do not share an earlier LSH band."""
        left, right = self._similarity.survivors(self._signatures, left, right)
        first_band = self._similarity.first_shared_band(self._signatures, left, right)
        no_earlier_band = first_band >= self._rows["band"].to_numpy()[left]
        return left[no_earlier_band], right[no_earlier_band]


def _filter_partition(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        tiles = _TileBatch(rows, similarity)
        has_match = np.zeros(len(rows), bool)
        for left, right in tiles.open_pairs():
            needs_check = ~(has_match[left] & has_match[right])
            has_match[
                np.concatenate(tiles.likely(left[needs_check], right[needs_check]))
            ] = True
        yield rows.filter(has_match)


def _verify_partition(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(
        batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
    ):
        tiles = _TileBatch(rows, similarity)
        shingle_sets = ShingleSets(encode_utf8(rows["text"]), similarity.shingle_words)
        labels = tiles.labels
        initial_labels = tiles.labels.copy()
        for pairs in tiles.open_pairs():
            left, right = tiles.likely(*pairs)
            group_starts = np.flatnonzero(run_start_mask(left))
            for row, candidates in zip(
                left[group_starts], np.split(right, group_starts[1:])
            ):
                matches = shingle_sets.linked(
                    row,
                    candidates[labels[candidates] != labels[row]],
                    similarity.percent,
                )
                if len(matches):
                    labels[np.isin(labels, labels[matches])] = labels[row]
        merges = np.unique(
            np.stack([initial_labels, labels])[:, labels != initial_labels], axis=1
        )
        yield pa.record_batch(list(tiles.components[merges]), names=["node", "hub"])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (buffer and buffer[0]["tile"][0].as_py() != tile_ids[-1]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
