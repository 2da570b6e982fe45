"""Verify candidate pairs without enumerating them, since much of a corpus may be near-duplicates.

Documents that share a signature are assigned a leader, and all documents with the same leader form
a *canopy*. Near-duplicates share most signatures and leaders, so they are compared in a few
canopies instead of once per signature. Almost every canopy fits in one tile and is fully verified
there. Larger canopies are processed in two steps:

1. Split the canopy into blocks and cluster each block separately, then repeat on the resulting
   group representatives (heads). This merges large sets of near-duplicates at linear cost.
2. Compare the documents that remain in different groups, one pair of blocks at a time. Only pairs
   within the same group are skipped, and those cannot change the connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gustlake.llm.common.skew import salted_join
from gustlake.llm.jaccard.components import connected_components
from gustlake.llm.jaccard.shingles import SimilarityConfig
from gustlake.llm.jaccard.tiles import merge_within_tiles
from gustlake.sources.scratch import ScratchSpace

# Fixed weight added to each document's shingle count, which bounds the documents per block.
DOCUMENT_WEIGHT = 100
# With more than this many blocks left to compare, it is cheaper to first compute connected
# components across all canopies.
BLOCKS_WORTH_CLOSING = 8
MEMBER_COLUMNS = ("canopy", "doc_id", "group", "size", "reach")


def find_verified_links(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return id pairs that form the same connected components as the full set of similar pairs."""
    members = scratch.store(assign_canopies(signatures))
    candidate_texts = scratch.store(
        texts.join(members.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    verifier = _Verifier(candidate_texts, similarity, block_weight, scratch)

    blocked_members = scratch.store(with_block_count(members, block_weight))
    merges = [verifier.merge_blocks(blocked_members)]
    multi_block_members = heads = blocked_members.filter("blocks > 1")
    multi_block_weight = DOCUMENT_WEIGHT * multi_block_members.count()
    if multi_block_weight == 0:
        return _merges_to_links(merges)
    while True:
        multi_block_members = scratch.store(
            _apply_merges(multi_block_members, merges[-1])
        )
        heads = verifier.next_heads(_apply_merges(heads, merges[-1]))
        if heads.isEmpty():
            break
        merges.append(verifier.merge_blocks(heads))
    if multi_block_weight > BLOCKS_WORTH_CLOSING * block_weight:
        roots = connected_components(
            _merges_to_links(merges), scratch
        ).withColumnRenamed("node", "doc_id")
        with_roots = multi_block_members.join(roots, "doc_id", "left")
        multi_block_members = scratch.store(
            with_roots.withColumn("group", coalesce("root", "doc_id"))
        )
    return _merges_to_links(
        [
            *merges,
            verifier.merge_across_blocks(multi_block_members.select(*MEMBER_COLUMNS)),
        ]
    )


def _merges_to_links(merges: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, merges).select("group", "lowest")


def _passes_size_filter() -> Column:
    """Return whether a document could have a match within the joined :func:`_size_bounds`."""
    return (col("reach") >= col("smallest")) & (col("size") <= col("farthest"))


def _size_bounds() -> list[Column]:
    return [F.min("size").alias("smallest"), F.max("reach").alias("farthest")]


def assign_canopies(signatures: DataFrame) -> DataFrame:
    """Return a ``MEMBER_COLUMNS`` row per canopy and document; similar documents share a canopy.

    The smaller of two similar sets has ``reach >= size``, so a canopy's leader must satisfy this.
    """
    postings = signatures.select(
        "doc_id", "size", inline(arrays_zip("signatures", "reaches"))
    )
    postings = postings.toDF("doc_id", "size", "signature", "reach")
    buckets = postings.groupBy("signature").agg(
        *_size_bounds(),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        F.max(struct(expr("reach / size").alias("lead"), "doc_id")).alias("leader"),
    )
    signature_canopies = buckets.filter("is_shared AND leader.lead >= 1").select(
        "signature", "smallest", "farthest", col("leader.doc_id").alias("canopy")
    )
    candidates = salted_join(
        postings, signature_canopies, ["signature"], "doc_id"
    ).filter(_passes_size_filter())
    members = candidates.groupBy("canopy", "doc_id").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    return members.withColumn("group", col("doc_id"))


def _apply_merges(members: DataFrame, merges: DataFrame) -> DataFrame:
    joined = salted_join(
        members, merges.drop("lowest"), ["canopy", "group"], "doc_id", "left"
    )
    return joined.withColumn("group", coalesce("head", "group")).drop("head")


def assign_block(block_count_col: str) -> Column:
    """Hash a document to a block, given the name of the column holding the block count."""
    return pmod(xxhash64("doc_id"), col(block_count_col))


def with_block_count(members: DataFrame, block_weight: int) -> DataFrame:
    """Add ``blocks``, the number of blocks the member's canopy is split into."""
    counts = members.groupBy("canopy").agg(_block_count(block_weight))
    return salted_join(members, counts, ["canopy"], "doc_id")


def _fractional_block_count(block_weight: int) -> Column:
    """Return the unrounded number of blocks that the aggregated members fill."""
    return F.sum(col("size") + DOCUMENT_WEIGHT) / block_weight


def _block_count(block_weight: int) -> Column:
    return least(ceil(_fractional_block_count(block_weight)), count("*")).alias(
        "blocks"
    )


@dataclass(frozen=True)
class _Verifier:
    texts: DataFrame
    similarity: SimilarityConfig
    block_weight: int
    scratch: ScratchSpace

    def next_heads(self, members: DataFrame) -> DataFrame:
        """Return the group heads of canopies where the heads need at most half as many blocks."""
        heads = self.scratch.store(members.filter("doc_id = group AND blocks > 1"))
        with_previous_count = heads.withColumnRenamed("blocks", "blocks_before")
        eligible_heads = with_block_count(
            with_previous_count, self.block_weight
        ).filter("2 * blocks <= blocks_before")
        return self.scratch.store(eligible_heads.drop("blocks_before"))

    def merge_blocks(self, members: DataFrame) -> DataFrame:
        with_text = members.join(self.texts, "doc_id")
        return self._merge(with_text.withColumn("tile", assign_block("blocks")))

    def merge_across_blocks(self, members: DataFrame) -> DataFrame:
        """Partition each canopy into lanes and compare the lanes' blocks pairwise.

        Each large group gets its own lane, which is not paired with itself; small groups share one
        lane. Pairs are generated per lane, never per document.
        """
        is_large = (_fractional_block_count(self.block_weight) >= 0.5).alias("is_large")
        group_flags = members.groupBy("canopy", "group").agg(is_large)
        lane_members = salted_join(members, group_flags, ["canopy", "group"], "doc_id")
        lane = struct(when(col("is_large"), col("group")).alias("large_group"))
        lane_members = self.scratch.store(
            lane_members.select(*MEMBER_COLUMNS, lane.alias("lane"))
        )

        lanes = lane_members.groupBy("canopy", "lane").agg(
            _block_count(self.block_weight), *_size_bounds()
        )
        other_lanes = lanes.withColumnsRenamed(
            {"lane": "other_lane", "blocks": "other_blocks"}
        )
        lane_pairs = lanes.select("canopy", "lane", "blocks").join(
            other_lanes, "canopy"
        )
        lane_pairs = lane_pairs.filter("lane != other_lane OR lane.large_group IS NULL")
        candidates = salted_join(
            lane_members, lane_pairs, ["canopy", "lane"], "doc_id"
        ).filter(_passes_size_filter())

        other_block = explode(sequence(lit(0), col("other_blocks") - 1))
        replicated = candidates.join(self.texts, "doc_id").withColumn(
            "other_block", other_block
        )
        block_keys = xxhash64("lane", assign_block("blocks")), xxhash64(
            "other_lane", "other_block"
        )
        tile = xxhash64(least(*block_keys), greatest(*block_keys))
        return self._merge(replicated.withColumn("tile", tile))

    def _merge(self, tiled_members: DataFrame) -> DataFrame:
        df = tiled_members.select(*MEMBER_COLUMNS, "tile", "text")
        return self.scratch.store(merge_within_tiles(df, self.similarity))
