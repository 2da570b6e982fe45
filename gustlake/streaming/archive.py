"""Archive of live messages, partitioned by UTC event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count_distinct,
    lit,
    nvl2,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from gustlake.functions import clock
from gustlake.operators.joins import join_lookup
from gustlake.operators.messages import parse_messages, rejection_reason
from gustlake.schemas import MESSAGE_LOG, PAYLOAD, Schema
from gustlake.sources import files
from gustlake.sources.live import MessageSource
from gustlake.sources.scratch import materialized
from gustlake.sources.table import ROWS_PER_FILE
from gustlake.streaming.sinks import (
    DAILY_TRIGGER_SECONDS,
    append_rows,
    checkpoint_path,
    read_appended,
)

DAY_PARTITION_SCHEMA: Schema = {"year": "string", "month": "string", "day": "string"}
ARCHIVE: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp",
    **PAYLOAD,
    "run_number": "int",
    **DAY_PARTITION_SCHEMA,
}
VALIDATED: Schema = ARCHIVE | MESSAGE_LOG | {"reason": "string", "output": "string"}
# Hash partitioning is only roughly even, so leave headroom when splitting a day across files.
TARGET_FILL_RATIO = 0.9


def _read_parsed_stream(
    spark: SparkSession, source: MessageSource, location: str
) -> DataFrame:
    """Return the parsed message stream, tagged with the consumer's run number."""
    checkpoint = checkpoint_path(location)
    run_number = files.MetadataLog(spark, f"{checkpoint}/starts").append({})
    messages = parse_messages(source.open(spark, checkpoint))
    return messages.withColumn("run_number", lit(run_number))


def archive_messages(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Append every message to the archive. Messages without an event time share one partition."""
    partition_cols = clock.date_partition_columns(clock.utc_date(col("event_ts")))
    df = (
        _read_parsed_stream(spark, source, location)
        .withColumns(partition_cols)
        .select(*ARCHIVE)
    )
    return append_rows(df, location, [*DAY_PARTITION_SCHEMA], trigger_seconds)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read a live or compacted archive."""
    return read_appended(spark, location, ARCHIVE)


def validate_messages(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Archive valid messages and route the rest to a dead-letter table partitioned by arrival date.

    The two tables are the ``output=archive`` and ``output=dead_letters`` partitions of one sink, so
    each batch is parsed once and committed to both atomically.
    """
    is_rejected = col("reason").isNotNull()
    partition_ts = when(is_rejected, col("received_at")).otherwise(col("event_ts"))
    routing_cols = {
        "output": when(is_rejected, "dead_letters").otherwise("archive"),
        "payload": when(is_rejected, col("payload")),
        **clock.date_partition_columns(clock.utc_date(partition_ts)),
    }
    validated_df = _read_parsed_stream(spark, source, location).withColumn(
        "reason", rejection_reason()
    )
    routed_df = validated_df.withColumns(routing_cols).select(*VALIDATED)
    return append_rows(
        routed_df, location, ["output", *DAY_PARTITION_SCHEMA], trigger_seconds
    )


def _read_output(spark: SparkSession, location: str, output: str) -> DataFrame:
    return read_appended(spark, location, VALIDATED).filter(col("output") == output)


def read_validated_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid messages archived by :func:`validate_messages`."""
    return _read_output(spark, location, "archive").select(*ARCHIVE)


def read_dead_letters(spark: SparkSession, location: str) -> DataFrame:
    """Read the messages rejected by :func:`validate_messages`, with their original payloads."""
    dead_letters_df = _read_output(spark, location, "dead_letters")
    return dead_letters_df.select("message_id", "received_at", "reason", "payload")


def _with_archive_day(archive: DataFrame) -> DataFrame:
    label = nvl2("year", concat_ws("-", *DAY_PARTITION_SCHEMA), lit("none"))
    return archive.withColumn("archive_day", label)


def compact_archive(
    archive: DataFrame, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Refresh a compacted archive copy with as few files per day as ``rows_per_file`` allows.

    The live archive is only read, so its consumer can keep running and an interruption loses no
    data. It is append-only, so only days whose row count differs from the copy's are rewritten.
    """
    spark = archive.sparkSession
    files.make_directory(spark, target_path)
    live_df = _with_archive_day(archive)
    target_counts = (
        _with_archive_day(read_archive(spark, target_path))
        .groupBy("archive_day")
        .count()
    )
    stale_days = (
        live_df.groupBy("archive_day")
        .count()
        .join(target_counts, target_counts.columns, "left_anti")
    )

    count = col("count")
    num_files = when(
        count > rows_per_file, ceil(count / (rows_per_file * TARGET_FILL_RATIO))
    )
    with materialized(
        stale_days.select("archive_day", num_files.otherwise(1).alias("shares"))
    ) as plan_df:
        (
            join_lookup(live_df, plan_df, ["archive_day"], "inner")
            .repartition("archive_day", pmod(xxhash64("message_id"), "shares"))
            .sortWithinPartitions(*DAY_PARTITION_SCHEMA, "city", "ts")
            .select(*ARCHIVE)
            .write.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
            )
            .parquet(target_path, "overwrite", [*DAY_PARTITION_SCHEMA], "snappy")
        )


def describe_archive(archive: DataFrame) -> DataFrame:
    """Return the message count, message ID range and file count per day.

    ``archive`` must be read directly from files, as this uses the ``_metadata`` column.
    """
    df = archive.withColumn("file", col("_metadata.file_path"))
    return (
        _with_archive_day(df)
        .groupBy("archive_day")
        .agg(
            F.count("*").alias("message_count"),
            F.min("message_id").alias("min_message_id"),
            F.max("message_id").alias("max_message_id"),
            count_distinct("file").alias("file_count"),
        )
    )
