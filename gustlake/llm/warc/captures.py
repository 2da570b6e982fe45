"""Group WARC records into captures (one per fetch) by joining on their concurrent-to IDs.

Crawlers differ in which record references which, and may split a fetch across files. Links are
therefore joined in both directions, so the result does not depend on record order or source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    sha1,
    struct,
    to_json,
    when,
)

from gustlake.llm.common.skew import salted_join
from gustlake.llm.common.workspace import Workspace
from gustlake.llm.warc.reader import RECORD_SCHEMA
from gustlake.operators.ranking import top_n_per_group
from gustlake.sources.scratch import ScratchSpace, materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    The columns are ``capture_id``, ``target_uri``, ``response``, ``requests`` and ``metadata``.
    ``response`` is the response, revisit or resource record, whose ID becomes the capture ID. The
    two arrays hold the records within two concurrent-to hops of it, sorted by record ID. A record
    matching several captures is assigned to the smallest ID. An unmatched record forms its own
    capture with a null ``response``.

    Records are deduplicated by ID, or by content hash if the ID is missing. Other record types,
    such as ``warcinfo``, are dropped.
    """
    record_type = col("record_type")
    capture_records = records.select(RECORD_SCHEMA.names).filter(
        record_type.isin(*RESPONSE_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    content_hash_id = concat(lit("urn:sha1:"), sha1(to_json(struct("*"))))
    with Workspace(records.sparkSession) as scratch:
        staged = scratch.store(
            capture_records.withColumn(
                "record_id", coalesce("record_id", content_hash_id)
            )
        )
        capture_ids = _resolve_capture_ids(staged, scratch)
        deduplicated = top_n_per_group(
            staged, ["record_id"], ["record_type", "date", "payload_digest"], 1
        )
        assigned = deduplicated.join(capture_ids, "record_id", "left").select(
            coalesce("capture_id", "record_id").alias("capture_id"),
            struct(*RECORD_SCHEMA.names).alias("record"),
        )
        grouped = assigned.groupBy("capture_id").agg(
            collect_list("record").alias("records")
        )
        response = get(_filter_records_by_type(*RESPONSE_RECORD_TYPES), 0)
        return materialize(
            grouped.select(
                "capture_id",
                coalesce(response, get("records", 0))["target_uri"].alias("target_uri"),
                response.alias("response"),
                _filter_records_by_type("request").alias("requests"),
                _filter_records_by_type("metadata").alias("metadata"),
            )
        )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture a revisit refers to, or null if it is not in the input."""
    keyed_captures = captures.withColumn("wanted", col("response.refers_to"))
    originals = captures.select(
        col("capture_id").alias("wanted"), struct("*").alias("original")
    )
    resolved = salted_join(
        keyed_captures.filter("wanted IS NOT NULL"),
        originals,
        ["wanted"],
        "capture_id",
        "left",
    )
    without_reference = keyed_captures.filter("wanted IS NULL")
    return resolved.unionByName(without_reference, allowMissingColumns=True).drop(
        "wanted"
    )


def _filter_records_by_type(*record_types: str) -> Column:
    def compare_ids(left: Column, right: Column) -> Column:
        return when(left.record_id < right.record_id, -1).otherwise(1)

    return array_sort(
        F.filter("records", lambda record: record.record_type.isin(*record_types)),
        compare_ids,
    )


def _resolve_capture_ids(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each request and metadata record within two hops of a response to its ``capture_id``."""
    is_response = col("record_type").isin(*RESPONSE_RECORD_TYPES)
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("neighbour")
    )
    undirected_edges = directed_edges.union(
        directed_edges.select("neighbour", "record_id")
    )
    edges = scratch.store(
        undirected_edges.join(records.filter(~is_response), "record_id", "left_semi")
    )

    def propagate_ids(pending_edges: DataFrame, assigned: DataFrame) -> DataFrame:
        neighbours = assigned.withColumnRenamed("record_id", "neighbour")
        matched = salted_join(pending_edges, neighbours, ["neighbour"], "record_id")
        return matched.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    response_ids = records.filter(is_response).select("record_id").distinct()
    first_hop = scratch.store(
        propagate_ids(edges, response_ids.withColumn("capture_id", col("record_id")))
    )
    unmatched_edges = scratch.store(edges.join(first_hop, "record_id", "left_anti"))
    return (
        first_hop
        if unmatched_edges.isEmpty()
        else first_hop.union(propagate_ids(unmatched_edges, first_hop))
    )
