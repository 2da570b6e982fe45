"""Count the documents directly linked to each document.

Clustering can skip pairs that are already connected, but counting needs every pair. Each block in a
canopy is therefore compared with every other, which is quadratic in the number of distinct sets in
a near-duplicate cluster. Tiles are bounded in size and return aggregated counts, never pairs.
Identical sets are compared once and weighted by their number of copies.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from gustlake.llm.common.tasks import Batches, map_batches, slice_batches
from gustlake.llm.jaccard.frequencies import set_digests
from gustlake.llm.jaccard.shingles import SimilarityConfig
from gustlake.llm.jaccard.tiles import count_within_tiles
from gustlake.llm.jaccard.verification import (
    assign_block,
    assign_canopies,
    with_block_count,
)
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources.scratch import ScratchSpace

DIGEST_TEXT_SCHEMA = pa.schema([("digest", pa.binary()), ("text", pa.string())])


def count_links_per_set(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each distinct set's ``digest`` and ``n_links``, the link count of any one copy."""
    # One doc_id can map to several sets, so assign each set a surrogate id and materialize it.
    sets_with_ids = scratch.store(
        distinct_sets.withColumn("doc_id", monotonically_increasing_id())
    )
    memberships = scratch.store(assign_canopies(sets_with_ids))
    canopies_per_set = memberships.groupBy("doc_id").agg(
        collect_list("canopy").alias("canopies")
    )
    candidates = scratch.store(
        sets_with_ids.select("doc_id", "digest", "copies").join(
            canopies_per_set, "doc_id"
        )
    )
    set_texts = _select_text_per_set(
        distinct_sets.join(candidates, "digest", "left_semi"), texts, similarity
    )

    members_with_text = with_block_count(memberships, block_weight).join(
        candidates.join(set_texts, "digest"), "doc_id"
    )
    block_pairs = members_with_text.withColumn(
        "block", assign_block("blocks")
    ).withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
    tile_id = least("block", "other_block") * col("blocks") + greatest(
        "block", "other_block"
    )
    earlier_canopies = F.filter("canopies", lambda canopy: canopy < col("canopy"))
    tile_rows = block_pairs.withColumns(
        {"tile": tile_id, "earlier_canopies": earlier_canopies}
    )

    duplicate_link_counts = distinct_sets.select(
        "digest", (col("copies") - 1).alias("n_links")
    )
    partial_counts = count_within_tiles(tile_rows, similarity).union(
        duplicate_link_counts
    )
    return partial_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))


def _select_text_per_set(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidate_texts = texts.join(sets.select("doc_id"), "doc_id", "left_semi")
    with_digests = map_batches(
        candidate_texts,
        partial(_compute_set_digests, length=similarity.words),
        DIGEST_TEXT_SCHEMA,
    )
    return top_n_per_group(with_digests, ["digest"], ["text"], 1)


def _compute_set_digests(batches: Batches, length: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            [set_digests(batch["text"], length), batch["text"]],
            schema=DIGEST_TEXT_SCHEMA,
        )
