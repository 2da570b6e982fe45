"""Exact pairwise comparison of documents within tiles that each fit in a task's memory."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gustlake.llm.common.arrays import RaggedArray, lengths_to_offsets, run_offsets
from gustlake.llm.common.tasks import (
    Batches,
    map_batches,
    shuffle_partitions,
    slice_batches,
)
from gustlake.llm.jaccard.shingles import SimilarityConfig, build_exact_shingle_sets

MERGE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("canopy", "group", "head", "lowest")]
)
LINK_COUNT_SCHEMA = pa.schema([("digest", pa.binary()), ("n_links", pa.int64())])
TILE_INPUT_COLUMNS = (
    "canopy",
    "tile",
    "block",
    "other_block",
    "earlier_canopies",
    "digest",
    "copies",
    "text",
)


def merge_within_tiles(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find groups to merge because they contain similar documents in the same tile.

    Expects ``canopy``, ``tile``, ``doc_id``, ``group``, ``size``, ``reach`` and ``text`` columns.
    Returns one row for each group merged within a tile. ``lowest`` is the smallest merged label and
    ``head`` is the label of the document with the highest ``reach / size`` ratio.
    """
    sorted_df = _partition_by_tile(df, expr("-reach / size"), col("doc_id"))
    return map_batches(
        sorted_df, partial(_merge_tiles, similarity=similarity), MERGE_SCHEMA
    )


def count_within_tiles(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each set and tile, sum the ``copies`` of the similar sets in its ``other_block``.

    Expects ``TILE_INPUT_COLUMNS``. Two sets can share several canopies, so pairs whose
    ``earlier_canopies`` overlap are skipped to avoid double counting.
    """
    sorted_df = _partition_by_tile(df.select(*TILE_INPUT_COLUMNS))
    return map_batches(
        sorted_df, partial(_count_tile_links, similarity=similarity), LINK_COUNT_SCHEMA
    )


def _partition_by_tile(df: DataFrame, *order_by: Column) -> DataFrame:
    partitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), "canopy", "tile"
    )
    return partitioned_df.sortWithinPartitions("canopy", "tile", *order_by)


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["canopy"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Batches) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch_slice in slice_batches(batches, "text"):
        batch = pa.concat_batches([*pending, batch_slice])
        last_tile_start = _tile_offsets(batch)[-2]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        pending = [batch.slice(last_tile_start)]
    yield from pending


def _merge_tiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in _rebatch_by_tile(batches):
        sets = build_exact_shingle_sets(batch["text"], similarity.words)
        canopies, groups, max_match_sizes = (
            batch[name].to_numpy() for name in ("canopy", "group", "reach")
        )
        scratch_mask = np.zeros(sets.values.max(initial=0) + 1, bool)
        merges = []
        for start, end in pairwise(_tile_offsets(batch)):
            tile_sets = RaggedArray(sets.values, sets.offsets[start : end + 1])
            labels = _label_components(
                tile_sets,
                groups[start:end],
                max_match_sizes[start:end],
                scratch_mask,
                similarity,
            )
            groups_by_label: dict[int, dict[int, None]] = {}
            for label, group in zip(
                labels.tolist(), groups[start:end].tolist(), strict=True
            ):
                groups_by_label.setdefault(label, {})[group] = None
            for members in groups_by_label.values():
                if len(members) > 1:
                    head_group, min_group = next(iter(members)), min(members)
                    merges += [
                        (canopies[start], group, head_group, min_group)
                        for group in members
                    ]
        if merges:
            yield pa.record_batch(
                list(np.array(merges, np.int64).T), schema=MERGE_SCHEMA
            )


def _label_components(
    sets: RaggedArray,
    groups: np.ndarray,
    max_match_sizes: np.ndarray,
    scratch_mask: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a component label for each set, skipping pairs that are already connected."""
    labels, sizes = groups.copy(), sets.lengths
    for row in range(len(sets) - 1):
        remaining = slice(row + 1, None)
        passes_size_filter = (sizes[remaining] <= max_match_sizes[row]) & (
            max_match_sizes[remaining] >= sizes[row]
        )
        candidates = (
            row
            + 1
            + np.flatnonzero(passes_size_filter & (labels[remaining] != labels[row]))
        )
        if len(candidates) == 0:
            continue
        overlaps = _intersection_sizes(sets, row, candidates, scratch_mask)
        matches = candidates[similarity.is_met(overlaps, sizes[row], sizes[candidates])]
        if len(matches):
            labels[np.isin(labels, labels[matches])] = labels[row]
    return labels


def _count_tile_links(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in _rebatch_by_tile(batches):
        sets = build_exact_shingle_sets(batch["text"], similarity.words)
        earlier_canopies = _factorize_lists(batch["earlier_canopies"])
        blocks, other_blocks, copy_counts = (
            batch[name].to_numpy() for name in ("block", "other_block", "copies")
        )
        scratch_mask = np.zeros(
            max(len(sets.values), len(earlier_canopies.values)), bool
        )
        sizes = sets.lengths
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(_tile_offsets(batch)):
            for row in range(start, end - 1):
                candidates = (
                    row + 1 + np.flatnonzero(blocks[row + 1 : end] == other_blocks[row])
                )
                candidates = candidates[
                    _intersection_sizes(earlier_canopies, row, candidates, scratch_mask)
                    == 0
                ]
                overlaps = _intersection_sizes(sets, row, candidates, scratch_mask)
                matches = candidates[
                    similarity.is_met(overlaps, sizes[row], sizes[candidates])
                ]
                link_counts[row] += copy_counts[matches].sum()
                link_counts[matches] += copy_counts[row]
        yield pa.record_batch(
            [batch["digest"], link_counts], schema=LINK_COUNT_SCHEMA
        ).filter(link_counts > 0)


def _factorize_lists(lists: pa.Array) -> RaggedArray:
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    return RaggedArray(codes, lengths_to_offsets(lists.value_lengths().to_numpy()))


def _intersection_sizes(
    sets: RaggedArray, row: int, candidates: np.ndarray, scratch_mask: np.ndarray
) -> np.ndarray:
    """Return the intersection size of ``sets[row]`` with each candidate set.

    ``scratch_mask`` must be all false on entry and is reset before returning.
    """
    candidate_sets = sets.take(candidates)
    scratch_mask[sets[row]] = True
    overlaps = candidate_sets.sums(scratch_mask[candidate_sets.values])
    scratch_mask[sets[row]] = False
    return overlaps
