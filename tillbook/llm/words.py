"""Tokenize a batch of texts into dictionary-encoded words, without creating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Windows:
    """Sliding word windows (n-grams). The windows of text `i` range from `bounds[i]` to `bounds[i + 1]`."""

    columns: list[np.ndarray]
    """Word codes by position: `columns[j]` holds the code of word `j` in every window."""
    first_words: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as `codes` into a `vocabulary`. Text `i` ranges from `bounds[i]` to `bounds[i + 1]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    edges: np.ndarray
    """Start and end byte offsets of each word in the concatenated texts. Text `i` starts at `origins[i]`."""
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> Windows:
        """Return all windows of `size` words. A shorter non-empty text gets one, padded with an out-of-vocabulary code."""
        word_counts = self.counts
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        window_starts = concat_ranges(self.bounds[:-1], window_counts)
        remaining_words = np.repeat(self.bounds[1:], window_counts) - window_starts
        columns = [
            np.where(
                offset < remaining_words,
                self.codes.take(window_starts + offset, mode="clip"),
                len(self.vocabulary),
            )
            for offset in range(size)
        ]
        return Windows(columns, window_starts, lengths_to_offsets(window_counts))


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """Tokenize `texts` on the ASCII `separators`, which must include a space. `fold_case` lowercases ASCII letters."""
    joined = b" ".join([b"", *texts, b""])
    if fold_case:
        joined = joined.lower()
    is_word_byte = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    text_offsets = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    buffers = [
        lengths_to_offsets(spans[:, 1] - spans[:, 0]),
        joined.translate(None, separators),
    ]
    words = pa.LargeStringArray.from_buffers(
        len(spans), *map(pa.py_buffer, buffers)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(spans[:, 0], text_offsets),
        spans,
        text_offsets,
    )
