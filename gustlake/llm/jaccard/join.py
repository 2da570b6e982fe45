"""Near-duplicate detection and removal using an exact Jaccard similarity join."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, nvl2, zeroifnull

from gustlake.llm.common.columns import (
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from gustlake.llm.common.skew import salted_join
from gustlake.llm.common.tasks import map_groups
from gustlake.llm.common.workspace import Workspace
from gustlake.llm.jaccard.components import connected_components
from gustlake.llm.jaccard.frequencies import CountedBlock, count_shingles
from gustlake.llm.jaccard.link_counts import count_links_per_set
from gustlake.llm.jaccard.prefixes import SET_SIGNATURE_SCHEMA, PrefixScheme
from gustlake.llm.jaccard.shingles import SimilarityConfig
from gustlake.llm.jaccard.verification import find_verified_links
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources.scratch import materialize


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings for the join. They never affect its result.

    Shingles found in at least ``class_limits[0]`` documents are indexed in pairs, those reaching
    the next limit in triples, and so on. A verification block has about ``block_weight`` shingles.

    Each task counts the shingles of ``bucket_bytes`` of text, using about ten times that in memory.
    At terabyte scale, raise it as far as worker memory allows: fewer buckets pack more tokens into
    each shuffle row.
    """

    class_limits: tuple[int, ...] = (64, 4096)
    block_weight: int = 250_000
    bucket_bytes: int = 8 * 2**20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tuning: JoinTuning = JoinTuning(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each text is ASCII-lowercased and converted to a set of shingles; a text shorter than the
    shingle length yields one shingle. Documents are linked if their similarity is at or above the
    threshold. ``component_id`` is the smallest id in the document's connected component.

    A text with no words has an empty set and is never linked. Rows with the same id are treated as
    one document, linked through any of their texts. Rows with a null id are never linked and have a
    null component. Identical sets are detected by 128-bit hashes and shingles are counted by 64-bit
    hashes; all other links are verified against the actual words.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row,
    including repeats of that row. Unlike clustering, this is quadratic in the number of distinct
    texts in a component.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    scheme = PrefixScheme(similarity, tuning.class_limits)

    def compute_signatures(block_rows: pa.RecordBatch) -> pa.RecordBatch:
        return scheme.sign(CountedBlock.of(block_rows))

    with Workspace(docs.sparkSession) as scratch:
        shingle_counts = count_shingles(texts, similarity.words, tuning.bucket_bytes)
        sets = scratch.store(
            map_groups(
                shingle_counts, "block", compute_signatures, SET_SIGNATURE_SCHEMA
            )
        )
        eligible_sets = sets.filter("size > 0 AND doc_id IS NOT NULL")
        distinct_sets = scratch.store(_deduplicate_sets(eligible_sets))
        representatives = distinct_sets.filter("copies > 1").select(
            "digest", col("doc_id").alias("first")
        )
        duplicates = salted_join(
            eligible_sets.select("digest", "doc_id"),
            representatives,
            ["digest"],
            "doc_id",
        )
        links = find_verified_links(
            distinct_sets, texts, similarity, tuning.block_weight, scratch
        )
        roots = connected_components(
            links.union(duplicates.select("doc_id", "first")), scratch
        )
        output_columns = [
            col("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        ]
        if count_links:
            link_counts = count_links_per_set(
                distinct_sets, texts, similarity, tuning.block_weight, scratch
            )
            sets = salted_join(sets, link_counts, ["digest"], "doc_id", "left")
            output_columns.append(
                nvl2("doc_id", zeroifnull("n_links"), lit(0)).alias("n_links")
            )
        with_roots = sets.join(roots, col("doc_id") == col("node"), "left")
        return materialize(with_roots.select(output_columns))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return the smallest-id row of each :func:`find_near_duplicates` component, unchanged.

    Ties are broken by keeping the first text in code point order. All rows with a null id are kept.
    """
    duplicates = find_near_duplicates(docs, similarity, tuning).filter(
        "doc_id != component_id"
    )
    packed_docs = pack_input_columns(docs, "doc_id")
    unique_docs = top_n_per_group(
        packed_docs.filter("doc_id IS NOT NULL"), ["doc_id"], [col("row.text")], 1
    )
    representatives = unique_docs.join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    return unpack_input_columns(
        representatives.unionByName(packed_docs.filter("doc_id IS NULL"))
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Keep one representative per digest, since identical sets have identical signatures."""
    first_value_aggs = [
        first(name).alias(name) for name in ("size", "signatures", "reaches")
    ]
    return sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_value_aggs
    )
