"""Streaming message sources. Each source returns ``message_id, received_at, payload``."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from gustlake.operators.joins import join_lookup
from gustlake.schemas import MESSAGE_LOG
from gustlake.sources import files
from gustlake.sources.inputs import stream_files

OFFSET_BITS = 48


class MessageSource(Protocol):
    """Interface for a streaming source of messages."""

    def open(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Open the stream for the consumer that tracks its progress in ``checkpoint_dir``."""


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Partition and offset form an ID unique within a topic."""
    message_id = shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")
    return records_df.select(
        message_id.alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """Message source backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    skip_backlog: bool = True
    more_options: dict[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if self.skip_backlog else "earliest",
            **self.more_options,
        }

    def open(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        # Without minPartitions, a single-partition topic would be parsed by a single task.
        parallelism = spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option("minPartitions", parallelism)
        return from_kafka_records(reader.options(**self.options).load())


@dataclass(frozen=True)
class MessageLog:
    """Message source backed by an append-only log of Parquet files.

    With ``skip_backlog``, a consumer records the existing files on its first start and permanently
    skips them. Files added later are read in full, regardless of their timestamps. Restarts resume
    from the consumer's checkpoint.
    """

    path: str
    skip_backlog: bool = False
    files_per_batch: int | None = None

    def append(self, messages_df: DataFrame) -> None:
        messages_df.select(*MESSAGE_LOG).write.parquet(self.path, mode="append")

    def open(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        stream_df = stream_files(
            spark, files.escape_glob(self.path), self.files_per_batch, MESSAGE_LOG
        )
        file_col = col("_metadata.file_path").alias("file")
        backlog_path = f"{checkpoint_dir}/backlog"
        startup_log = files.MetadataLog(spark, f"{checkpoint_dir}/first_start")
        if startup_log.latest() is None:
            if self.skip_backlog:
                reader = spark.read.format("binaryFile").option(
                    "recursiveFileLookup", True
                )
                reader.load(files.escape_glob(self.path)).select(
                    file_col
                ).write.parquet(backlog_path, "overwrite")
            startup_log.append({"has_backlog": self.skip_backlog})
        if not startup_log.latest()["has_backlog"]:
            return stream_df
        backlog_df = spark.read.schema("file string").parquet(
            files.escape_glob(backlog_path)
        )
        return join_lookup(
            stream_df.select("*", file_col), backlog_df, ["file"], "left_anti"
        ).drop("file")
