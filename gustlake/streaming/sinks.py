"""Helpers for starting, checkpointing and awaiting streaming queries.

Each query stores its checkpoint in ``_checkpoint`` under its output location; the checkpoint and
the output must be kept together. ``trigger_seconds`` is the micro-batch trigger interval. If it is
None, the query processes all available data and then stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gustlake.operators.messages import usable_messages
from gustlake.schemas import Schema, to_ddl
from gustlake.sources import files
from gustlake.sources.inputs import spread
from gustlake.sources.live import MessageSource
from gustlake.sources.scratch import materialized
from gustlake.sources.table import Table

DAILY_TRIGGER_SECONDS = 86_400
BATCH_ID: Schema = {"batch_id": "bigint"}


def checkpoint_path(location: str) -> str:
    return f"{location}/_checkpoint"


def _start_query(
    writer: DataStreamWriter, location: str, trigger_seconds: int | None
) -> StreamingQuery:
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_path(location)).start()


def append_rows(
    df: DataFrame,
    location: str,
    partition_cols: Sequence[str],
    trigger_seconds: int | None,
) -> StreamingQuery:
    """Append a stream to partitioned Parquet. Spark's commit log gives exactly-once output.

    Rows are not repartitioned: most of a batch belongs to one day, so shuffling by the partition
    columns would skew the write onto a single task.
    """
    writer = df.writeStream.format("parquet").options(
        path=location, compression="snappy"
    )
    return _start_query(writer.partitionBy(*partition_cols), location, trigger_seconds)


def read_appended(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read the committed rows. The explicit schema keeps partition values like '02' as strings."""
    return spark.read.schema(to_ddl(schema)).parquet(files.escape_glob(location))


def for_each_batch(
    df: DataFrame,
    location: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_seconds: int | None,
) -> StreamingQuery:
    """Call a handler with each micro-batch and its ID. A restart may replay the last batch."""
    return _start_query(
        df.writeStream.foreachBatch(batch_handler), location, trigger_seconds
    )


def merge_messages(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, int], None],
    trigger_seconds: int | None,
) -> StreamingQuery:
    """Call ``merge`` with a materialized summary of each batch's valid messages and the batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(summarise(usable_messages(spread(batch_df)))) as summary:
            merge(summary, batch_id)

    stream_df = source.open(spark, checkpoint_path(location))
    return for_each_batch(stream_df, location, process_batch, trigger_seconds)


def fold_into(
    table: Table,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    summary: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a batch summary exactly once, combining it with existing rows that share its keys.

    All state lives in the table, so late messages are never dropped and memory use stays bounded.
    The batch ID is recorded in the commit and on the merged rows, so a replayed batch is a no-op.
    """

    def merge_rows(matched_df: DataFrame) -> DataFrame:
        merged_df = combine(matched_df.drop("batch_id").unionByName(summary))
        return merged_df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    if table.progress().get("batch_id") != batch_id:
        merge_keys_df = summary.select(
            *dict.fromkeys([*table.folders, *keys])
        ).distinct()
        table.merge(merge_keys_df, merge_rows, batch_id=batch_id)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
