"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are sorted by ascending frequency and assigned to frequency classes. Rare tokens are indexed
individually. Frequent tokens would each generate many candidates, so class ``k`` is indexed by
combinations of ``k`` tokens (Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD
2016). Combinations are formed within hashed subclasses, whose number grows with the set size, so a
set has only a few signatures per prefix token.

If two sets share no combination among ``n`` tokens of a subclass of class ``k``, the other set is
missing at least ``n - k + 1`` of them. A prefix is extended until these mismatches exceed what the
similarity threshold allows. The mismatches before a signature also give its ``reach``: the maximum
size of a matching set for which it is the first shared signature.

Both sets must use the same subclasses, so sizes are bucketed into power-of-two levels and each set
is also indexed at the lower levels that its smallest possible matches can fall into.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from gustlake.llm.common.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from gustlake.llm.jaccard.frequencies import CountedBlock
from gustlake.llm.jaccard.shingles import SimilarityConfig

LOSSES_PER_SUBCLASS = 3

SET_SIGNATURE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),
        ("signatures", pa.list_(pa.int64())),
        ("reaches", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for prefix filtering.

    A token's class is 1 plus the number of ``class_limits`` that its frequency meets or exceeds.
    """

    similarity: SimilarityConfig
    class_limits: tuple[int, ...]

    def sign(self, block: CountedBlock) -> pa.RecordBatch:
        """Return one row of signatures per document. Tokens unique to a document need none."""
        order = np.lexsort((block.tokens, block.frequencies, block.owners))
        doc_indices = block.owners[order]
        hashes = mix64(block.tokens[order].view(np.uint64))
        classes = 1 + np.searchsorted(
            self.class_limits, block.frequencies[order], "right"
        )
        min_match_sizes = self.similarity.least_overlap(block.sizes)
        can_match = block.unshared <= block.sizes - min_match_sizes

        level_results = [(np.empty(0, np.int64),) * 3]
        for level_offset in count():
            levels = _size_level(block.sizes) - level_offset
            is_active = (can_match & (levels >= _size_level(min_match_sizes)))[
                doc_indices
            ]
            if not is_active.any():
                break
            level_results.append(
                self._at_levels(
                    block,
                    levels,
                    doc_indices[is_active],
                    hashes[is_active],
                    classes[is_active],
                )
            )

        signature_doc_indices, signatures, max_match_sizes = map(
            np.concatenate, zip(*level_results, strict=True)
        )
        order = np.argsort(signature_doc_indices, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(signature_doc_indices, minlength=len(block.sizes))
        )
        list_columns = [
            RaggedArray(values[order], offsets).to_list()
            for values in (signatures, max_match_sizes)
        ]
        return pa.record_batch(
            [block.doc_ids, block.sizes, block.digests, *list_columns],
            schema=SET_SIGNATURE_SCHEMA,
        )

    def _subclasses(self, levels: np.ndarray) -> np.ndarray:
        """Return subclasses per class, or 0 where sets are too small to guarantee a combination."""
        min_sizes = 2**levels
        max_mismatches = 2 * min_sizes - self.similarity.least_overlap(2 * min_sizes)
        max_uncombined_tokens = max(sum(range(len(self.class_limits) + 1)), 1)
        max_subclasses = (
            self.similarity.least_overlap(min_sizes) - 1
        ) // max_uncombined_tokens
        return np.minimum(
            np.maximum(max_mismatches // LOSSES_PER_SUBCLASS, 1), max_subclasses
        )

    def _at_levels(
        self,
        block: CountedBlock,
        levels: np.ndarray,
        doc_indices: np.ndarray,
        hashes: np.ndarray,
        classes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, hash and maximum match size of each signature.

        Tokens must be sorted by document, then from rarest to most frequent.
        """
        sizes = block.sizes[doc_indices]
        levels = levels[doc_indices]
        num_subclasses = self._subclasses(levels)
        arity = np.where(num_subclasses > 0, classes, 1)
        subclass = np.where(
            arity > 1, hashes.view(np.int64) % np.maximum(num_subclasses, 1), 0
        )
        order = np.lexsort((subclass, arity, doc_indices))
        group_offsets = run_offsets(doc_indices[order], arity[order], subclass[order])
        positions = np.empty_like(order)
        subclass_ranks = np.empty_like(order)
        positions[order] = np.arange(len(order))
        subclass_ranks[order] = concat_ranges(0, np.diff(group_offsets))

        ends_combination = subclass_ranks >= arity - 1
        cumulative_counts = lengths_to_offsets(ends_combination)
        doc_offsets = run_offsets(doc_indices)
        counts_before_doc = np.repeat(
            cumulative_counts[doc_offsets[:-1]], np.diff(doc_offsets)
        )
        mismatches = (
            block.unshared[doc_indices] + cumulative_counts[:-1] - counts_before_doc
        )
        in_prefix = ends_combination & (
            mismatches <= sizes - self.similarity.least_overlap(sizes)
        )
        max_match_sizes = self.similarity.reach(sizes, mismatches)
        level_end = 2 ** (levels + 1)
        max_match_sizes = np.where(
            sizes < level_end,
            max_match_sizes,
            np.minimum(max_match_sizes, level_end - 1),
        )

        last_indices_by_arity, sums_by_arity = [], []
        for k in range(1, len(self.class_limits) + 2):
            last_indices = np.flatnonzero(in_prefix & (arity == k))
            source_indices, sums = _combine_hashes(
                hashes[order], positions[last_indices], subclass_ranks[last_indices], k
            )
            last_indices_by_arity.append(last_indices[source_indices])
            sums_by_arity.append(sums)
        last_indices = np.concatenate(last_indices_by_arity)
        return (
            doc_indices[last_indices],
            np.concatenate(sums_by_arity).view(np.int64) + levels[last_indices],
            max_match_sizes[last_indices],
        )


def _size_level(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _combine_hashes(
    hashes: np.ndarray, positions: np.ndarray, num_preceding: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each hash at ``positions`` with every combination of ``k - 1`` preceding hashes.

    Combinations are drawn from the ``num_preceding`` hashes immediately before each position.
    Returns each sum's index into ``positions``, and the sums.
    """
    source_indices = np.arange(len(positions))
    starts = positions - num_preceding
    sums = hashes[positions]
    for _ in range(k - 1):
        num_choices = positions - starts
        positions = concat_ranges(starts, num_choices)
        source_indices = np.repeat(source_indices, num_choices)
        starts = np.repeat(starts, num_choices)
        sums = np.repeat(sums, num_choices) + hashes[positions]
    return source_indices, sums
