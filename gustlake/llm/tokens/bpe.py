"""Byte-pair encoding and decoding of a corpus with a vocabulary in the ``tokenizers`` JSON format.

BPE merges are implemented here using rank arrays. Normalisation and pre-tokenization are delegated
to the ``tokenizers`` library because they depend on its Unicode tables. The tokenizer file is read
on the driver and shipped in the task closure; no shuffle is needed.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gustlake.llm.common.arrays import RaggedArray, lengths_to_offsets
from gustlake.llm.common.tasks import add_columns
from gustlake.llm.tokens.merges import MergeTable
from gustlake.llm.tokens.pieces import TokenizerDefinition, PieceEncoder

TOKEN_IDS_FIELD = pa.field("token_ids", pa.list_(pa.int32()))
DECODED_FIELD = pa.field("decoded", pa.string())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens or truncating.

    Special tokens that appear literally in a text are mapped to their ids. Null and empty texts
    produce no ids. Rows are encoded independently, so duplicate rows and nulls in other columns
    are allowed.
    """
    source = _read_supported_tokenizer(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(source).encode(texts).to_list()]

    return add_columns(
        docs, "text", encode_batch, pa.schema([TOKEN_IDS_FIELD]), keep_source=False
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column, keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    source = _read_supported_tokenizer(tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        return [_get_codec(source).decode(ids)]

    return add_columns(
        df, TOKEN_IDS_FIELD.name, decode_batch, pa.schema([DECODED_FIELD])
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to inspect the text a model receives."""
    source = _read_supported_tokenizer(tokenizer_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = _get_codec(source).encode(texts)
        return [ids.to_list(), _get_codec(source).decode(ids)]

    return add_columns(
        docs,
        "text",
        round_trip,
        pa.schema([TOKEN_IDS_FIELD, DECODED_FIELD]),
        keep_source=False,
    )


def _read_supported_tokenizer(path: str) -> str:
    source = Path(path).read_text(encoding="utf-8")
    definition = json.loads(source)
    model = definition["model"]
    decoder = definition["decoder"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = "single_word", "lstrip", "rstrip", "normalized"
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(t[flag] for t in definition["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"{path} uses what this encoder lacks: {', '.join(unsupported)}"
        )
    return source


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to byte values.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _spellings(definition: TokenizerDefinition, vocab: dict[str, int]) -> pa.Array:
    """Build a lookup table from token id to decoded bytes, with null for unused ids."""
    alphabet = _byte_alphabet() if definition["decoder"] else {}
    id_to_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = all(character in alphabet for character in token)
        id_to_bytes[token_id] = (
            bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())


class _Codec:
    def __init__(self, source: str) -> None:
        definition = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        model = definition["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = model["vocab"]
        self._merges = MergeTable.of(model)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spellings = _spellings(definition, self._ids | self._special)
        self._used_ids = np.flatnonzero(self._spellings.is_valid())
        self._separator = b"" if definition["decoder"] else b" "
        self._encoder = PieceEncoder(
            definition, lambda pieces: map(self._encode_piece, pieces)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._encoder.encode(texts)

    def decode(self, ids: RaggedArray) -> pa.Array:
        in_vocab = np.isin(ids.values, self._used_ids, kind="table")
        tokens = self._spellings.take(ids.values[in_vocab])
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.sums(in_vocab)), tokens
        )
        texts = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(piece):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in self._words(part):
                    ids += self._merges.apply(self._symbols(word))
        return ids

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, word: str) -> list[int]:
        characters = [*word[:-1], word[-1] + self._word_end]
        return [
            self._ids[character] for character in characters if character in self._ids
        ]


@lru_cache(maxsize=1)
def _get_codec(source: str) -> _Codec:
    """Return a codec cached per worker process, so tasks reuse its tables and piece cache."""
    return _Codec(source)
