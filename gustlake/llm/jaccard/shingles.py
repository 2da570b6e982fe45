"""Jaccard similarity configuration and integer encodings of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustlake.llm.common.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from gustlake.llm.common.words import hash_words, factorize_rows, split_words

PAD_WORD_ID = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for linking texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"need at least one word and a percentage from 1 to 100: {self}"
            )

    def is_met(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= self.percent * (size + other_size - overlap)
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-size * self.percent // 100)

    def reach(self, size: np.ndarray, num_missing: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match that lacks ``num_missing`` of the set's shingles."""
        return (size - num_missing) * (100 + self.percent) // self.percent - size


def _word_columns(
    word_ids: RaggedArray, length: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one word id column per position within a shingle, and each text's shingle offsets.

    A non-empty text shorter than ``length`` yields a single padded shingle.
    """
    shingle_counts = np.maximum(
        word_ids.lengths - length + 1, np.minimum(word_ids.lengths, 1)
    )
    starts = concat_ranges(word_ids.offsets[:-1], shingle_counts)
    ends = np.repeat(word_ids.offsets[1:], shingle_counts)
    columns = [
        np.where(
            starts + position < ends,
            word_ids.values.take(starts + position, mode="clip"),
            PAD_WORD_ID,
        )
        for position in range(length)
    ]
    return columns, lengths_to_offsets(shingle_counts)


def hash_shingles(texts: pa.Array, length: int) -> RaggedArray:
    """Return each text's 64-bit shingle hashes, including duplicates. Stable across batches."""
    tokenized = split_words(pc.ascii_lower(texts))
    # PAD_WORD_ID (-1) indexes the appended zero.
    word_hashes = np.append(hash_words(tokenized.vocabulary), np.uint64(0))
    columns, offsets = _word_columns(tokenized.ids, length)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ word_hashes[column])
    return RaggedArray(hashes, offsets)


def build_exact_shingle_sets(texts: pa.Array, length: int) -> RaggedArray:
    """Return each text's shingle set as integer ids that are collision-free within the batch."""
    columns, offsets = _word_columns(split_words(pc.ascii_lower(texts)).ids, length)
    return RaggedArray(factorize_rows(columns), offsets).distinct()
