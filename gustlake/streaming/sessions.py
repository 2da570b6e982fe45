"""Sessionize polling activity per city. Gaps between sessions indicate outages.

Spark's session windows evict state once the watermark passes, but a late message can bridge two
old sessions. Sessions are therefore stored in a table, split at midnight: each batch rewrites only
the days it has polls for, and the partial sessions are merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from gustlake.functions import clock
from gustlake.schemas import Schema
from gustlake.sources.live import MessageSource
from gustlake.sources.table import Table
from gustlake.streaming.sinks import (
    BATCH_ID,
    DAILY_TRIGGER_SECONDS,
    fold_into,
    merge_messages,
)

# Five two-minute polling intervals.
SESSION_GAP_SECONDS = 600
CITY_DAY = ("city", "poll_date")
PARTIAL_SESSIONS: Schema = {
    "city": "string",
    "poll_date": "date",
    "first_poll": "timestamp",
    "last_poll": "timestamp",
    "message_count": "bigint",
    **BATCH_ID,
}


def _partial_sessions_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        f"{location}/sessions",
        PARTIAL_SESSIONS,
        ("poll_date",),
        ("city", "first_poll"),
    )


def _pieces(messages: DataFrame) -> DataFrame:
    """Pre-aggregate polls into partial sessions using tumbling windows as long as the session gap.

    Polls in the same window always share a session, so each city-day yields at most 144 rows.
    """
    poll_ts = col("poll")
    return (
        messages.select("city", clock.from_epoch_millis(col("ts")).alias("poll"))
        .filter(poll_ts.isNotNull())
        .groupBy(
            "city",
            clock.utc_date(poll_ts).alias("poll_date"),
            clock.periods_since_epoch(poll_ts, SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min(poll_ts).alias("first_poll"),
            F.max(poll_ts).alias("last_poll"),
            count("*").alias("message_count"),
        )
        .drop("slot")
    )


def _merge_sessions(pieces: DataFrame, keys: Sequence[str] = CITY_DAY) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_poll")
    previous_end = F.max("last_poll").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = clock.seconds_between(previous_end, col("first_poll"))
    session_start = when(gap_seconds <= SESSION_GAP_SECONDS, None).otherwise(
        col("first_poll")
    )
    return (
        pieces.withColumn("opening", session_start)
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*keys, col("opening").alias("first_poll"))
        .agg(
            F.max("last_poll").alias("last_poll"),
            F.sum("message_count").alias("message_count"),
        )
    )


def keep_poll_sessions(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Create, extend and merge sessions as messages arrive."""
    merge_batch = partial(
        fold_into, _partial_sessions_table(spark, location), CITY_DAY, _merge_sessions
    )
    return merge_messages(
        spark, source, location, _pieces, merge_batch, trigger_seconds
    )


def read_poll_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Read all sessions, including those that may still be active."""
    return _merge_sessions(_partial_sessions_table(spark, location).read(), ["city"])
