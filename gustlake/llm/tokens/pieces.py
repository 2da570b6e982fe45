"""Encode texts in word-sized pieces, caching token ids so repeated pieces need only a lookup."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustlake.llm.common.arrays import RaggedArray
from gustlake.llm.common.words import TokenizedTexts, hash_words, is_space

CACHE_BYTES = 64 * 2**20

# UTF-8 lead bytes of non-ASCII whitespace characters.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)
# UTF-8 lead byte of Latin-1 letters, shared with two non-letters: U+00D7 and U+00F7.
LATIN_LEAD = 0xC3
LATIN_SIGNS = (0x97, 0xB7)
# Punctuation split from the preceding word; otherwise each combination would be a cache miss.
CLOSING_MARKS = ".,;:!?"
# Pre-tokenizer regex for vocabularies with an end-of-word suffix; it never matches whitespace.
WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SQUEEZE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

TokenizerDefinition = dict[str, Any]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer JSON file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _get_stage_steps(
    stage: TokenizerDefinition | None, members: str
) -> list[TokenizerDefinition]:
    return [] if stage is None else stage.get(members, [stage])


def supports_piece_encoding(definition: TokenizerDefinition) -> bool:
    """Return whether :func:`split_pieces` is known to leave this tokenizer's output unchanged."""
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or any(
        any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        or re.search(rf"[\s{CLOSING_MARKS}]", token["content"])
        for token in definition["added_tokens"]
    ):
        return False
    first_step = pre_tokenizers[0]
    if first_step["type"] == "ByteLevel":
        return (
            not normalizers
            and first_step["use_regex"]
            and not first_step["add_prefix_space"]
        )
    keeps_matches = first_step.get("behavior") == "Removed" and first_step.get(
        "invert", False
    )
    return (
        keeps_matches
        and first_step["pattern"] == {"Regex": WORDS_WITHOUT_SPACE}
        and all(
            step["type"] in ("NFC", "Lowercase") or step == SQUEEZE_SPACE
            for step in normalizers
        )
    )


def split_pieces(texts: pa.Array) -> TokenizedTexts:
    """Split at unambiguous starts of whitespace runs and between letters and ``CLOSING_MARKS``."""
    text_bytes = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)

    def look_behind(positions: np.ndarray, distance: int) -> np.ndarray:
        return text_bytes.values.take(positions - distance, mode="clip")

    space_pos = np.flatnonzero(is_space(text_bytes.values))
    may_follow_unicode_space = look_behind(space_pos, 2) == TWO_BYTE_SPACE_LEAD
    may_follow_unicode_space |= np.isin(
        look_behind(space_pos, 3), THREE_BYTE_SPACE_LEADS
    )
    is_boundary[space_pos] = (
        look_behind(space_pos, 1) > 0x20
    ) & ~may_follow_unicode_space

    punct_pos = np.flatnonzero(
        np.logical_or.reduce([text_bytes.values == ord(char) for char in CLOSING_MARKS])
    )
    prev_bytes = look_behind(punct_pos, 1)
    follows_latin = (look_behind(punct_pos, 2) == LATIN_LEAD) & ~np.isin(
        prev_bytes, LATIN_SIGNS
    )
    is_boundary[punct_pos] = follows_latin | np.isin(
        prev_bytes, [*string.ascii_letters.encode()]
    )

    is_boundary[text_bytes.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return TokenizedTexts.numbered(
        RaggedArray(text_bytes.values, bounds),
        np.searchsorted(bounds, text_bytes.offsets),
    )


class PieceEncoder:
    """Batch text encoder that caches about ``CACHE_BYTES`` of pieces and their token ids.

    The cache uses flat arrays, which take a quarter of the memory of a dictionary.
    """

    def __init__(
        self,
        definition: TokenizerDefinition,
        encode_pieces: Callable[[list[str]], Iterable[list[int]]],
    ) -> None:
        self._in_pieces = supports_piece_encoding(definition)
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids as 32-bit integers."""
        if self._in_pieces:
            pieces = split_pieces(texts)
        else:
            pieces = TokenizedTexts.numbered(
                RaggedArray.of_bytes(texts), np.arange(len(texts) + 1)
            )
        rows = self._rows_of(pieces.vocabulary)
        ids = self._ids.take(rows)
        cache_arrays = self._pieces, self._ids, self._hashes, self._rows
        if sum(array.nbytes for array in cache_arrays) > CACHE_BYTES:
            self._forget()
        return pieces.ids.expand(
            RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())
        )

    def _forget(self) -> None:
        """Reset the cache to contain only the empty piece.

        ``_hashes`` is kept sorted, and ``_rows`` maps each hash to its row in ``_pieces``.
        """
        self._pieces, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._rows = hash_words(self._pieces), np.zeros(1, np.int32)

    def _rows_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache row, inserting any misses. ``pieces`` must be distinct."""
        hashes = hash_words(pieces)
        order = np.argsort(hashes)
        hashes, pieces = hashes[order], pieces.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        is_new = pc.not_equal(self._pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )

        new_pieces = pieces.filter(is_new)
        encoded = self._encode_pieces(
            [piece.decode(errors="replace") for piece in new_pieces.to_numpy(False)]
        )
        self._ids = pa.concat_arrays([self._ids, pa.array([*encoded], self._ids.type)])
        rows[is_new] = len(self._pieces) + np.arange(len(new_pieces))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(self._rows, positions[is_new], rows[is_new])

        rows_in_input_order = np.empty_like(rows)
        rows_in_input_order[order] = rows
        return rows_in_input_order
