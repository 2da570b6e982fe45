"""Hourly temperature and wind metrics per city, either updated indefinitely or published once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gustlake.functions import clock
from gustlake.functions.clock import SECONDS_PER_HOUR
from gustlake.schemas import MESSAGE_LOG, Schema
from gustlake.sources.live import MessageSource
from gustlake.sources.table import Table
from gustlake.streaming import sinks

CITY_HOUR = ("city", "hour_start")
EXTREMES: Schema = {
    "min_temp": "double",
    "max_temp": "double",
    "max_wind_speed": "double",
}
HOURLY_COUNTS: Schema = {
    "city": "string",
    "hour_start": "timestamp",
    "message_count": "bigint",
}
HOURLY_METRICS: Schema = (
    HOURLY_COUNTS | {"reading_count": "bigint", "avg_temp": "double"} | EXTREMES
)
PARTIAL_AGGREGATES: Schema = {
    **HOURLY_COUNTS,
    "seconds": "array<smallint>",
    "temp_sum": "double",
    "temp_count": "bigint",
    **EXTREMES,
    "event_date": "date",
    **sinks.BATCH_ID,
}
REJECTED_MESSAGES: Schema = MESSAGE_LOG | {
    "city": "string",
    "hour_start": "timestamp",
    "reason": "string",
}
# The three outputs of publish_final_hours share a table so that they are committed atomically.
OUTPUT_SCHEMA: Schema = {"output": "string"} | PARTIAL_AGGREGATES | REJECTED_MESSAGES
OPEN = "open"
PUBLISHED = "published"
ASIDE = "set_aside"


def _partial_aggregate_exprs() -> list[Column]:
    """Return mergeable partial aggregate expressions.

    Event times are whole seconds, so ``seconds`` holds at most 3,600 values per hour.
    """
    second_of_hour = pmod(unix_seconds("event_ts"), SECONDS_PER_HOUR).cast("smallint")
    return [
        count("*").alias("message_count"),
        collect_set(second_of_hour).alias("seconds"),
        F.sum("temp_c").alias("temp_sum"),
        F.sum(col("temp_c").isNotNull().cast("int")).alias("temp_count"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.max("wind_speed").alias("max_wind_speed"),
    ]


def _finalize_metrics(totals: DataFrame) -> DataFrame:
    derived_cols = {
        "reading_count": size("seconds").cast("bigint"),
        "avg_temp": try_divide("temp_sum", "temp_count"),
    }
    return totals.withColumns(derived_cols).select(*HOURLY_METRICS)


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", clock.utc_date(col("hour_start")))


def _with_hour_start(messages: DataFrame) -> DataFrame:
    return messages.withColumn("hour_start", clock.hour_start(col("event_ts")))


def _partial_aggregates_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, f"{location}/hours", PARTIAL_AGGREGATES, ("event_date",), CITY_HOUR
    )


def _aggregate_hourly(messages: DataFrame) -> DataFrame:
    return _with_event_date(
        _with_hour_start(messages).groupBy(*CITY_HOUR).agg(*_partial_aggregate_exprs())
    )


def _merge_partial_aggregates(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates. Each city-hour has at most two rows: one stored and one new."""
    return totals.groupBy(*CITY_HOUR, "event_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("message_count", "temp_sum", "temp_count")
        ),
        array_distinct(flatten(collect_list("seconds"))).alias("seconds"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )


def keep_hourly_summary(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = sinks.DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Incrementally update hourly metrics by event time, with no limit on lateness."""
    merge_batch = partial(
        sinks.fold_into,
        _partial_aggregates_table(spark, location),
        CITY_HOUR,
        _merge_partial_aggregates,
    )
    return sinks.merge_messages(
        spark, source, location, _aggregate_hourly, merge_batch, trigger_seconds
    )


def read_hourly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Read the current metrics for every city-hour."""
    return _finalize_metrics(_partial_aggregates_table(spark, location).read())


@dataclass(frozen=True)
class LatenessPolicy:
    """Thresholds, in seconds, that determine when an hourly window closes.

    A message is accepted if it reached the broker less than ``grace`` after its window ended and
    its event time is at most ``clock_error`` ahead of its arrival time. Without that bound, a
    far-future event would close all windows at once. A window stays open for an extra ``disorder``
    seconds in case the source delivers out of order. Messages read after that are rejected as
    'hour_closed'.
    """

    grace: int = 1800
    clock_error: int = 300
    disorder: int = 600

    @property
    def delay(self) -> int:
        """Watermark delay: how far the latest event time must pass a window's end to close it."""
        return self.grace + self.clock_error + self.disorder

    def reason(self, watermark: int | None) -> Column:
        """Return the rejection reason, or null if accepted. ``watermark`` is in epoch seconds."""
        received_at = col("received_at")
        arrival_offset = clock.seconds_between(col("hour_start"), received_at)
        clock_skew = clock.seconds_between(received_at, col("event_ts"))
        return (
            when(arrival_offset >= SECONDS_PER_HOUR + self.grace, "after_cutoff")
            .when(clock_skew > self.clock_error, "from_the_future")
            .when(_has_window_ended(watermark), "hour_closed")
        )


def _has_window_ended(epoch_second: int | None) -> Column:
    return unix_seconds("hour_start") + SECONDS_PER_HOUR <= lit(epoch_second).cast(
        "bigint"
    )


def _output_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        f"{location}/final_hours",
        OUTPUT_SCHEMA,
        ("output", "event_date"),
        CITY_HOUR,
    )


def publish_final_hours(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    trigger_seconds: int | None = sinks.DAILY_TRIGGER_SECONDS,
    cutoff: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Publish each hourly window's metrics once, when it closes, and reject late messages.

    Every valid message is accounted for in exactly one output: published windows, open windows or
    rejected messages. Each batch rewrites only the open windows. Spark's built-in watermark would
    silently drop late rows, so this job commits its own watermark with the table instead.
    """
    table = _output_table(spark, location)

    def with_rejection_reason(messages: DataFrame) -> DataFrame:
        reason = cutoff.reason(table.progress().get("closed_until"))
        return (
            _with_hour_start(messages)
            .withColumn("reason", reason)
            .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
            .select(*REJECTED_MESSAGES, "event_ts", "temp_c", "wind_speed")
        )

    merge_batch = partial(_process_batch, table, cutoff)
    return sinks.merge_messages(
        spark, source, location, with_rejection_reason, merge_batch, trigger_seconds
    )


def _process_batch(
    table: Table, cutoff: LatenessPolicy, messages: DataFrame, batch_id: int
) -> None:
    """Merge a batch into the open windows and publish any that close. A replay is a no-op."""
    progress = table.progress()
    if progress.get("batch_id") == batch_id:
        return
    accepted_df = messages.filter("reason IS NULL")
    rejected_df = messages.filter("reason IS NOT NULL")
    batch_watermark = unix_seconds(F.max("event_ts")) - cutoff.delay
    (watermark,) = accepted_df.agg(
        greatest(batch_watermark, lit(progress.get("closed_until")))
    ).first()

    def build_outputs(open_hours_df: DataFrame) -> DataFrame:
        updates_df = _aggregate_hourly(accepted_df)
        rejected_output_df = _with_event_date(
            rejected_df.select(*REJECTED_MESSAGES, lit(ASIDE).alias("output"))
        )
        return (
            _merge_partial_aggregates(
                open_hours_df.select(updates_df.columns).unionByName(updates_df)
            )
            .withColumn(
                "output", when(_has_window_ended(watermark), PUBLISHED).otherwise(OPEN)
            )
            .unionByName(rejected_output_df, allowMissingColumns=True)
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    keys_df = table.spark.range(1, numPartitions=1).select(lit(OPEN).alias("output"))
    table.merge(keys_df, build_outputs, batch_id=batch_id, closed_until=watermark)


def _read_output(spark: SparkSession, location: str, output: str) -> DataFrame:
    return _output_table(spark, location).read().filter(col("output") == output)


def read_published_hours(spark: SparkSession, location: str) -> DataFrame:
    """Read the final metrics for closed hourly windows."""
    return _finalize_metrics(_read_output(spark, location, PUBLISHED))


def read_rejected_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the rejected messages with their rejection reasons."""
    return _read_output(spark, location, ASIDE).select(*REJECTED_MESSAGES)


def read_open_hours(spark: SparkSession, location: str) -> DataFrame:
    """Read the message counts for city-hours that are still open."""
    return _read_output(spark, location, OPEN).select(*HOURLY_COUNTS)
