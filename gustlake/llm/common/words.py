"""Tokenize batches of text into integer word ids, so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gustlake.llm.common.arrays import RaggedArray, lengths_to_offsets


def is_space(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. ``ids`` holds one row of ``vocabulary`` indices per text."""

    ids: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def numbered(cls, words: RaggedArray, text_offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.to_binary().dictionary_encode()
        return cls(
            RaggedArray(encoded.indices.to_numpy(), text_offsets), encoded.dictionary
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    text_bytes = RaggedArray.of_bytes(texts)
    in_word = ~is_space(text_bytes.values)
    follows_boundary = np.concatenate(([True], ~in_word))
    follows_boundary[text_bytes.offsets] = True
    starts = np.flatnonzero(in_word & follows_boundary[:-1])
    precedes_boundary = np.concatenate((~in_word, [True]))
    precedes_boundary[text_bytes.offsets] = True
    ends = np.flatnonzero(in_word & precedes_boundary[1:]) + 1
    words = RaggedArray(text_bytes.values[in_word], lengths_to_offsets(ends - starts))
    return TokenizedTexts.numbered(words, np.searchsorted(starts, text_bytes.offsets))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary word, deterministic across processes."""
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Encode rows of 32-bit columns as integer codes, with one code per distinct row."""
    matrix = np.stack(columns, axis=1, dtype=np.int32)
    packed_rows = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return packed_rows.dictionary_encode().indices.to_numpy()
