"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

The corpus is range-partitioned into shards in ascending ``doc_id`` order. Each shard consists of
three headerless little-endian files:

* ``<shard>.tokens``: the concatenated token ids of its documents, as uint16, or uint32 if the
  vocabulary requires it;
* ``<shard>.offsets``: uint64 token offsets, one per document plus a final end offset;
* ``<shard>.ids``: each document's ``doc_id``, as int64.

The manifest records each shard's ``base``, the total token count of all preceding shards. Shards
can therefore be written independently, and ``base`` plus an offset gives a corpus-wide position.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gustlake.llm.common import storage
from gustlake.llm.common.arrays import RaggedArray, run_offsets
from gustlake.llm.common.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_batches,
    task_count,
)
from gustlake.llm.tokens.pieces import PieceEncoder
from gustlake.sources import files

DOCS_PER_SHARD = 100_000
OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")
SUFFIXES = "tokens", "offsets", "ids"

SHARD_SCHEMA = pa.schema(
    [
        ("number", pa.int32()),
        ("shard", pa.string()),
        ("token_bytes", pa.int32()),
        ("n_documents", pa.int64()),
        ("n_null_ids", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)
DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("tokens", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Tokenize the texts, append ``end_id`` to each, write the shards and return the manifest.

    ``output_dir`` must not already contain a corpus. Null and empty texts produce only ``end_id``.
    Every row is written, sorted by ``doc_id`` with nulls first and ties broken by text.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"the end id must be a token id, got {end_id}")
    spark = docs.sparkSession
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(source).get_vocab().values())
    write = partial(
        _write_shard,
        uri=storage.create_output_dir(spark, output_dir),
        source=source,
        end_id=end_id,
        token_bytes=2 if max_token_id < 2**16 else 4,
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    partitioned = texts.repartitionByRange(
        task_count(spark, texts.count(), docs_per_shard), "doc_id"
    )
    shards = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"), write, SHARD_SCHEMA
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("number")) - col("n_tokens")
    return storage.publish_manifest(shards.withColumn("base", base_offset), output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``tokens``.

    ``tokens`` holds the token ids as little-endian uint32, regardless of their width on disk.
    """
    shards = storage.read_manifest(spark, input_dir)
    uri = files.to_qualified_uri(spark, input_dir)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(uri, entry)

    return map_batches(
        shards.repartition(max(shards.count(), 1)), read_shards, DOCUMENT_SCHEMA
    )


@lru_cache(maxsize=1)
def _encoder(source: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> Iterable[list[int]]:
        return (
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        )

    return PieceEncoder(json.loads(source), encode_pieces)


def _write_shard(
    batches: Batches, uri: str, source: str, end_id: int, token_bytes: int
) -> Batches:
    sliced_batches = slice_batches(batches, "text")
    if (first_batch := next(sliced_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"shard-{partition_id:06d}-{uuid4().hex}"
    filesystem, path = files.resolve_arrow_path(f"{uri}/{shard_name}")
    n_documents = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{suffix}"))
            for suffix in SUFFIXES
        )
        offset_file.write(np.zeros(1, OFFSET))
        for batch in chain([first_batch], sliced_batches):
            ids = _encoder(source).encode(batch["text"])
            end_offsets = ids.offsets[1:] + np.arange(1, len(ids) + 1)
            token_file.write(
                np.insert(ids.values, ids.offsets[1:], end_id).astype(
                    f"<u{token_bytes}"
                )
            )
            offset_file.write((n_tokens + end_offsets).astype(OFFSET))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(DOC_ID))
            n_documents += len(ids)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += int(end_offsets[-1])
    entry = partition_id, shard_name, token_bytes, n_documents, n_null_ids, n_tokens
    yield pa.record_batch([[value] for value in entry], schema=SHARD_SCHEMA)


def _open_mapped(uri: str, filename: str) -> pa.NativeFile:
    """Memory-map a local file; other filesystems cannot be mapped and use range reads."""
    filesystem, path = files.resolve_arrow_path(f"{uri}/{filename}")
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
    )


def _read_shard(uri: str, entry: dict[str, Any]) -> Batches:
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(_open_mapped(uri, f"{entry['shard']}.{suffix}"))
            for suffix in SUFFIXES
        )
        token_dtype = np.dtype(f"<u{entry['token_bytes']}")
        offsets = _read_array_slice(
            offset_file, OFFSET, 0, entry["n_documents"] + 1
        ).astype(np.int64)
        for start, end in pairwise(
            run_offsets(offsets[:-1] * token_dtype.itemsize // SLICE_BYTES)
        ):
            bounds = offsets[start : end + 1]
            tokens = _read_array_slice(
                token_file, token_dtype, bounds[0], bounds[-1]
            ).astype("<u4")
            is_null = np.arange(start, end) < entry["n_null_ids"]
            columns = [
                pa.array(_read_array_slice(id_file, DOC_ID, start, end), mask=is_null),
                entry["base"] + bounds[:-1],
                np.diff(bounds),
                RaggedArray(tokens, bounds - bounds[0]).to_binary(),
            ]
            yield pa.record_batch(columns, schema=DOCUMENT_SCHEMA)
