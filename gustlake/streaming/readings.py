"""Streaming upserts from the live feed into the readings, latest conditions and silver tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gustlake.functions import clock
from gustlake.operators.dedup import keep_latest
from gustlake.operators.joins import join_lookup
from gustlake.operators.messages import messages_to_readings
from gustlake.plans.silver import upsert_readings
from gustlake.schemas import PAYLOAD, SILVER_KEY, Schema
from gustlake.sources.live import MessageSource
from gustlake.sources.scratch import materialized
from gustlake.sources.table import Table
from gustlake.streaming.sinks import (
    BATCH_ID,
    DAILY_TRIGGER_SECONDS,
    fold_into,
    merge_messages,
)

# Deduplication keeps the message from the latest poll for each reading.
PRECEDENCE = ("ts", "message_id")
READING: Schema = {"event_ts": "timestamp", "message_id": "bigint"} | {
    name: dtype for name, dtype in PAYLOAD.items() if name != "datetime_utc"
}
COUNTED_READING: Schema = (
    READING | {"event_date": "date", "message_count": "bigint"} | BATCH_ID
)


def readings_table(spark: SparkSession, location: str) -> Table:
    """Return the deduplicated readings table, with one row per city and event time."""
    return Table(
        spark,
        f"{location}/readings",
        COUNTED_READING,
        ("event_date",),
        SILVER_KEY,
        ranged=True,
    )


def conditions_table(spark: SparkSession, location: str) -> Table:
    """Return the latest conditions table, with one row per city."""
    return Table(spark, f"{location}/conditions", READING, order=("city",))


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return keep_latest(
        readings, SILVER_KEY, PRECEDENCE, message_count=F.sum("message_count")
    )


def _distinct_readings(messages: DataFrame) -> DataFrame:
    deduped_df = _deduplicate_readings(
        messages.select(*READING, lit(1).alias("message_count"))
    )
    return deduped_df.withColumn("event_date", clock.utc_date(col("event_ts")))


def keep_distinct_readings(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Deduplicate repeated polls and redeliveries by city and event time, with a message count."""
    merge_batch = partial(
        fold_into, readings_table(spark, location), SILVER_KEY, _deduplicate_readings
    )
    return merge_messages(
        spark, source, location, _distinct_readings, merge_batch, trigger_seconds
    )


def keep_latest_conditions(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Maintain the latest reading for each city. Replaying a batch is idempotent."""
    table = conditions_table(spark, location)

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        return keep_latest(
            readings.select(*READING), ["city"], ["event_ts", *PRECEDENCE]
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(
            batch_df.select("city"),
            lambda existing_df: get_latest_readings(existing_df.unionByName(batch_df)),
        )

    return merge_messages(
        spark, source, location, get_latest_readings, merge_batch, trigger_seconds
    )


def feed_silver(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    silver: Table,
    cities: DataFrame,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Upsert the live readings of configured cities into the silver table.

    Silver does not record which poll a row came from, but the readings table under ``location``
    does. Batches are deduplicated against that table before the upsert, so a late-arriving older
    poll never overwrites a newer one.
    """
    readings = readings_table(spark, location)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fold_into(readings, SILVER_KEY, _deduplicate_readings, batch_df, batch_id)
        changed_df = readings.read_matching(batch_df.select("event_date", *SILVER_KEY))
        matched_df = join_lookup(
            changed_df, cities.select("city"), ["city"], "left_semi"
        )
        with materialized(messages_to_readings(matched_df)) as updates_df:
            upsert_readings(silver, updates_df, dt.datetime.now(dt.UTC))

    return merge_messages(
        spark, source, location, _distinct_readings, merge_batch, trigger_seconds
    )
