"""Compute the corpus-wide document frequency of each shingle.

One row per shingle would shuffle several times the corpus size. Instead, each block of documents
emits one packed row per hash bucket containing its distinct *tokens*, the leading bits of shingle
hashes. Each bucket returns only the few tokens that occur more than once. Even a token found in
every document costs just one entry per block, and the texts are never shuffled.

Shingles that share a token are treated as one, which adds candidates but causes no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from gustlake.llm.common.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    run_offsets,
    mix64,
)
from gustlake.llm.common.tasks import (
    ROW_BYTES,
    Batches,
    map_batches,
    slice_batches,
    task_count,
)
from gustlake.llm.jaccard.shingles import hash_shingles

# Each document counts as at least ROW_BYTES, so document indices within a block fit in 16 bits.
BLOCK_BYTES = 4 * 2**20

BLOCK_METADATA_TYPE = pa.struct(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("token_counts", pa.list_(pa.int64())),
        ("digests", pa.list_(pa.binary())),
        ("repeat_tokens", pa.binary()),
        ("repeat_owners", pa.binary()),
    ]
)
# One row per block and bucket: each token's low 32 bits, first document and document count. An
# extra row per block carries the block metadata (``roster``) through both shuffles.
TOKEN_BUCKET_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("bucket", pa.int64()),
        ("tokens", pa.binary()),
        ("owners", pa.binary()),
        ("counts", pa.binary()),
        ("roster", BLOCK_METADATA_TYPE),
    ]
)


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents and the tokens they share with any other document in the corpus.

    Per document: its id, the size and 128-bit digest of its shingle set, and its ``unshared`` token
    count. Per shared token: its document's index in the block (``owners``) and document frequency.
    """

    doc_ids: pa.Array
    sizes: np.ndarray
    digests: pa.Array
    unshared: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, block_rows: pa.RecordBatch) -> CountedBlock:
        """Unpack all the rows that :func:`count_shingles` returns for one block."""
        metadata = block_rows["roster"].drop_null()[0]
        low_bits = RaggedArray.of_binary(block_rows["tokens"], np.uint32)
        tokens = (
            block_rows["bucket"].to_numpy()[low_bits.owners] << 32 | low_bits.values
        )
        frequencies = RaggedArray.of_binary(block_rows["counts"], np.uint32).values
        repeat_tokens = np.frombuffer(metadata["repeat_tokens"].as_py(), np.int64)
        order = np.argsort(tokens)
        repeat_positions = order[np.searchsorted(tokens, repeat_tokens, sorter=order)]
        first_doc_indices = RaggedArray.of_binary(
            block_rows["owners"], np.uint16
        ).values
        repeat_doc_indices = np.frombuffer(metadata["repeat_owners"].as_py(), np.uint16)
        doc_indices = np.concatenate((first_doc_indices, repeat_doc_indices))
        token_counts = metadata["token_counts"].values.to_numpy()
        return cls(
            metadata["doc_ids"].values,
            metadata["sizes"].values.to_numpy(),
            metadata["digests"].values,
            token_counts - np.bincount(doc_indices, minlength=len(token_counts)),
            np.concatenate((tokens, repeat_tokens)),
            doc_indices,
            np.concatenate((frequencies, frequencies[repeat_positions])),
        )


def count_shingles(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Compute document frequencies. Each ``block``'s rows unpack to a :class:`CountedBlock`."""
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_tasks = task_count(texts.sparkSession, total_bytes, bucket_bytes)
    bucket_bits = math.ceil(math.log2(num_tasks))
    # Sort so a retried task produces the same blocks, as its earlier output may be partly consumed.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packed_tokens = map_batches(
        sorted_texts,
        partial(_pack_token_buckets, length=length, bucket_bits=bucket_bits),
        TOKEN_BUCKET_SCHEMA,
    )
    by_bucket = packed_tokens.repartitionById(2**bucket_bits, col("bucket").cast("int"))
    return map_batches(by_bucket, _count, TOKEN_BUCKET_SCHEMA).repartition(
        num_tasks, "block"
    )


def set_digests(texts: pa.Array, length: int) -> pa.Array:
    """Return the digest of each text's shingle set, matching those in :class:`CountedBlock`."""
    return _sum_hashes_by_document(*_sorted_shingles(texts, length), len(texts))


def _sorted_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending shingle hashes, deduplicated per document, and their document indices."""
    shingles = hash_shingles(texts, length)
    order = np.argsort(shingles.values, kind="stable")
    hashes = shingles.values[order]
    doc_indices = shingles.owners[order]
    is_distinct = is_run_start(hashes, doc_indices)
    return hashes[is_distinct], doc_indices[is_distinct]


def _sum_hashes_by_document(
    hashes: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> pa.Array:
    sums = np.zeros((2, num_docs), np.uint64)
    np.add.at(sums[0], doc_indices, hashes)
    np.add.at(sums[1], doc_indices, mix64(hashes))
    return RaggedArray(sums.T.ravel(), 2 * np.arange(num_docs + 1)).to_binary()


def _pack_token_buckets(batches: Batches, length: int, bucket_bits: int) -> Batches:
    for block_index, batch in enumerate(slice_batches(batches, "text", BLOCK_BYTES)):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        hashes, doc_indices = _sorted_shingles(batch["text"], length)
        sizes = np.bincount(doc_indices, minlength=len(batch))
        digests = _sum_hashes_by_document(hashes, doc_indices, len(batch))

        tokens = (hashes >> np.uint64(32 - bucket_bits)).view(np.int64)
        is_distinct = is_run_start(tokens, doc_indices)
        tokens = tokens[is_distinct]
        doc_indices = doc_indices[is_distinct].astype(np.uint16)
        token_offsets = run_offsets(tokens)
        run_starts = token_offsets[:-1]
        is_repeat = ~is_run_start(tokens)
        buckets = tokens[run_starts] >> 32
        bucket_offsets = run_offsets(buckets)
        token_arrays = (
            tokens[run_starts].astype(np.uint32),
            doc_indices[run_starts],
            np.diff(token_offsets).astype(np.uint32),
        )
        columns = [
            np.full(len(bucket_offsets) - 1, block_id),
            buckets[bucket_offsets[:-1]],
        ]
        columns += [
            RaggedArray(values, bucket_offsets).to_binary() for values in token_arrays
        ]
        yield pa.record_batch(
            [*columns, pa.nulls(len(bucket_offsets) - 1, BLOCK_METADATA_TYPE)],
            schema=TOKEN_BUCKET_SCHEMA,
        )

        metadata = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "sizes": sizes,
            "token_counts": np.bincount(doc_indices, minlength=len(batch)),
            "digests": digests.to_pylist(),
            "repeat_tokens": tokens[is_repeat].tobytes(),
            "repeat_owners": doc_indices[is_repeat].tobytes(),
        }
        metadata_bucket = (
            int(mix64(np.array([block_id], np.uint64))[0]) % 2**bucket_bits
        )
        metadata_row = {
            "block": block_id,
            "bucket": metadata_bucket,
            "roster": metadata,
        }
        yield pa.RecordBatch.from_pylist([metadata_row], TOKEN_BUCKET_SCHEMA)


def _count(batches: Batches) -> Batches:
    """Replace per-block token counts with corpus totals and drop tokens that occur only once.

    Each task processes exactly one bucket.
    """
    if not (input_batches := [*batches]):
        return
    bucket_rows = pa.concat_batches(input_batches)
    tokens = RaggedArray.of_binary(bucket_rows["tokens"], np.uint32)
    token_codes = pa.array(tokens.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        token_codes, RaggedArray.of_binary(bucket_rows["counts"], np.uint32).values
    )
    frequencies = np.minimum(totals, 2**32 - 1).astype(np.uint32)[token_codes]
    is_shared = frequencies > 1
    lengths = tokens.sums(is_shared)
    token_arrays = (
        tokens.values,
        RaggedArray.of_binary(bucket_rows["owners"], np.uint16).values,
        frequencies,
    )
    packed_columns = [
        RaggedArray(values[is_shared], lengths_to_offsets(lengths)).to_binary()
        for values in token_arrays
    ]
    output_columns = [
        bucket_rows["block"],
        bucket_rows["bucket"],
        *packed_columns,
        bucket_rows["roster"],
    ]
    has_metadata = bucket_rows["roster"].is_valid().to_numpy(zero_copy_only=False)
    yield pa.record_batch(output_columns, schema=TOKEN_BUCKET_SCHEMA).filter(
        (lengths > 0) | has_metadata
    )
