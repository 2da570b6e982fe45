"""Exact deduplication that avoids skew even when one text dominates the corpus.

Duplicates are aggregated in three stages. Each groups by the full content as well as its digest,
so a digest collision cannot merge different texts:

1. within each task, by Spark's partial aggregation before the shuffle;
2. within salted digest groups. Skewed digests get multiple salts, all others get one;
3. across salts. Only split groups carry their content, since the rest are fully aggregated.

As a result, most of the text is shuffled only once. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from gustlake.llm.common.columns import (
    pack_input_columns,
    lower_ascii,
    unpack_input_columns,
    text_or_empty,
)
from gustlake.llm.common.skew import SALTS, SkewedKeys
from gustlake.llm.common.workspace import Workspace
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources.scratch import materialize

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are identical after normalisation, and the largest ``doc_id`` in
    each group is kept. Null and empty texts are treated as equal. Repeated rows each count towards
    ``group_size`` and get the same result. A null id is kept only if its group has no non-null id.
    """
    texts = docs.select("doc_id", normalise(text_or_empty()).alias("content"))
    texts = texts.withColumn("digest", digest(col("content")))
    with Workspace(docs.sparkSession) as scratch:
        doc_digests = scratch.store(texts.drop("content"))
        skewed_keys = SkewedKeys.of(doc_digests, ["digest"])
        groups = scratch.store(_aggregate_by_content(skewed_keys.with_salts(texts)))
        colliding_groups = groups.filter("collides").drop("collides")
        assignments = skewed_keys.join(
            doc_digests, groups.filter("NOT collides").drop("collides"), "doc_id"
        )
        if not colliding_groups.isEmpty():
            assignments = assignments.unionByName(
                _match_by_content(texts, colliding_groups)
            )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return materialize(
            assignments.select("doc_id", "keep_id", "group_size", is_kept, "digest")
        )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = lower_ascii
) -> DataFrame:
    """Return the rows :func:`find_exact_duplicates` keeps, unchanged. Repeated rows appear once."""
    kept_docs = (
        find_exact_duplicates(docs, normalise)
        .filter("kept")
        .select("keep_id", "digest")
        .distinct()
    )
    packed_docs = pack_input_columns(
        docs, "doc_id", sha256(normalise(text_or_empty())).alias("digest")
    )
    # Wrap the join key in a struct so that null ids compare equal.
    packed_docs = packed_docs.withColumn("identity", struct("doc_id", "digest")).drop(
        "doc_id", "digest"
    )
    unique_docs = top_n_per_group(packed_docs, ["identity"], [col("row.text")], 1)
    kept_keys = kept_docs.select(
        struct(col("keep_id").alias("doc_id"), "digest").alias("identity")
    )
    return unpack_input_columns(unique_docs.join(kept_keys, "identity", "left_semi"))


def _aggregate_by_content(texts: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct content and flag digest collisions."""
    salted = texts.withColumn("salt", pmod(spark_partition_id(), col(SALTS)))
    partial_aggregates = salted.groupBy("digest", "salt", SALTS, "content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    was_split = col(SALTS) > 1
    split_content = when(was_split, col("content")).alias("content")
    unsplit_key = when(~was_split, struct("keep_id", xxhash64("content"))).alias(
        "complete"
    )
    groups = partial_aggregates.groupBy("digest", split_content, unsplit_key).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        "digest", "keep_id", "group_size", has_collision.alias("collides")
    )


def _match_by_content(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Resolve digest collisions by joining documents to their groups on the full content."""
    colliding_texts = texts.join(groups, "digest", "left_semi")
    representatives = colliding_texts.join(groups, "digest").filter(
        col("doc_id").eqNullSafe(col("keep_id"))
    )
    return colliding_texts.join(
        representatives.drop("doc_id").distinct(), ["digest", "content"]
    ).drop("content")
