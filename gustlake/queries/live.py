"""Queries that run the streaming jobs over the stored feed and return their output tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gustlake.operators.messages import readings_to_messages, usable_messages
from gustlake.operators.records import API_PRECEDENCE, flatten_api
from gustlake.operators.reports import union_with_label
from gustlake.operators.scoring import exact_bounds
from gustlake.operators.sketches import feed_health
from gustlake.plans.silver import adopt_silver
from gustlake.queries.stages import create_lake, silver_rows
from gustlake.schemas import PAYLOAD, SILVER_KEY
from gustlake.sources import files
from gustlake.sources.inputs import read_table, table_path
from gustlake.sources.live import MessageLog
from gustlake.sources.scratch import materialized, new_scratch_path
from gustlake.streaming import api_days, archive, hourly, readings, sessions, wind
from gustlake.streaming.replay import replay, split_by_arrival_time, split_evenly
from gustlake.streaming.sinks import await_termination

FIRST_START = dt.datetime(2025, 10, 19, tzinfo=dt.UTC)
FIRST_STOP = dt.datetime(2025, 10, 26, tzinfo=dt.UTC)
REPLAY_STRETCHES = 3
READING_COLUMNS = (
    *SILVER_KEY,
    "message_id",
    "temp_c",
    "humidity",
    "pressure",
    "wind_speed",
)

StreamingJob = Callable[..., StreamingQuery]


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: StreamingJob, *arguments: object
) -> str:
    """Run a streaming job directly on the message table and return the output path."""
    source = MessageLog(table_path(data_dir, "weather_messages"))
    output_path = new_scratch_path(spark, "stream")
    await_termination(job(spark, source, output_path, *arguments, trigger_seconds=None))
    return output_path


def _run_in_arrival_order(spark: SparkSession, data_dir: str, job: StreamingJob) -> str:
    """Like :func:`_run_streaming_job`, but replay the messages in batches, in arrival order."""
    log = MessageLog(new_scratch_path(spark, "log"))
    output_path = new_scratch_path(spark, "stream")
    batches = split_evenly(
        read_table(spark, data_dir, "weather_messages"), REPLAY_STRETCHES
    )
    replay(batches, log, partial(job, spark, log, output_path, trigger_seconds=None))
    return output_path


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of all messages, parsed and partitioned by event date."""
    archive_df = archive.read_archive(
        spark, _run_streaming_job(spark, data_dir, archive.archive_messages)
    )
    return archive_df.select("message_id", *PAYLOAD, *archive.DAY_PARTITION_SCHEMA)


def stream_archive_restart(
    spark: SparkSession,
    data_dir: str,
    first_start: dt.datetime = FIRST_START,
    first_stop: dt.datetime = FIRST_STOP,
) -> DataFrame:
    """Return the archive written by a consumer that skips the backlog, stops and later resumes."""
    messages_df = read_table(spark, data_dir, "weather_messages")
    backlog_df, uptime_df, downtime_df = split_by_arrival_time(
        messages_df, [first_start, first_stop]
    )
    log = MessageLog(new_scratch_path(spark, "log"), skip_backlog=True)
    output_path = new_scratch_path(spark, "stream")
    start_query = partial(archive.archive_messages, spark, log, output_path)

    log.append(backlog_df)
    first_run = start_query(trigger_seconds=0)
    try:
        log.append(uptime_df)
        first_run.processAllAvailable()
    finally:
        first_run.stop()
    log.append(downtime_df)
    await_termination(start_query(trigger_seconds=None))
    await_termination(start_query(trigger_seconds=None))
    archive_df = archive.read_archive(spark, output_path)
    return archive_df.select(
        "message_id",
        "city",
        "datetime_utc",
        *archive.DAY_PARTITION_SCHEMA,
        "run_number",
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with their rejection reasons. Valid messages are archived."""
    return archive.read_dead_letters(
        spark, _run_streaming_job(spark, data_dir, archive.validate_messages)
    )


def stream_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an archive written in batches and return its daily message and file counts."""
    output_path = _run_in_arrival_order(spark, data_dir, archive.archive_messages)
    compacted_path = new_scratch_path(spark, "compacted")
    archive.compact_archive(archive.read_archive(spark, output_path), compacted_path)
    return archive.describe_archive(archive.read_archive(spark, compacted_path))


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently polled reading and the message count per city and event time."""
    output_path = _run_streaming_job(spark, data_dir, readings.keep_distinct_readings)
    return (
        readings.readings_table(spark, output_path)
        .read()
        .select(*READING_COLUMNS, "message_count")
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city."""
    output_path = _run_streaming_job(spark, data_dir, readings.keep_latest_conditions)
    return readings.conditions_table(spark, output_path).read().select(*READING_COLUMNS)


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after upserting live readings for the configured cities."""
    silver_table = adopt_silver(
        read_table(spark, data_dir, "observations"), create_lake(spark).silver
    )
    _run_streaming_job(
        spark,
        data_dir,
        readings.feed_silver,
        silver_table,
        read_table(spark, data_dir, "cities"),
    )
    return silver_table.read().drop("etl_run_ts")


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind metrics per city and hour, including late messages."""
    return hourly.read_hourly_summary(
        spark, _run_streaming_job(spark, data_dir, hourly.keep_hourly_summary)
    )


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise messages by city, hour and status, with a cutoff 30 minutes after the hour ends.

    ``status`` is 'published' for finalised hourly metrics, 'open' for messages still pending at
    the end of the log, and 'set_aside' for messages rejected as late.
    """
    output_path = _run_in_arrival_order(spark, data_dir, hourly.publish_final_hours)
    rejected_by_hour = hourly.read_rejected_messages(spark, output_path).groupBy(
        *hourly.CITY_HOUR
    )
    return union_with_label(
        "status",
        published=hourly.read_published_hours(spark, output_path),
        open=hourly.read_open_hours(spark, output_path),
        set_aside=rejected_by_hour.agg(count("*").alias("message_count")),
    )


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's polling sessions, split on gaps longer than ten minutes."""
    output_path = _run_streaming_job(spark, data_dir, sessions.keep_poll_sessions)
    return sessions.read_poll_sessions(spark, output_path)


def stream_wind_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message's wind power against its city's historical bounds."""
    with materialized(exact_bounds(silver_rows(spark, data_dir))) as bounds_df:
        output_path = _run_streaming_job(
            spark, data_dir, wind.score_live_wind, bounds_df
        )
    return wind.read_wind_scores(spark, output_path).drop("event_date")


def stream_api_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather per configured city, using the latest version of each API reading."""
    api_path = files.escape_glob(table_path(data_dir, "api_readings"))
    output_path = new_scratch_path(spark, "stream")
    cities_df = read_table(spark, data_dir, "cities")
    await_termination(
        api_days.maintain_api_daily_weather(
            spark, api_path, output_path, cities_df, None
        )
    )
    return api_days.daily_weather_table(spark, output_path).read()


def feed_health_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's daily volume, distinct city and reading counts, and latency."""
    return feed_health(usable_messages(read_table(spark, data_dir, "weather_messages")))


def api_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each successful API call to a single message in the poller's format."""
    readings_df = flatten_api(
        read_table(spark, data_dir, "api_readings"), ["city", *API_PRECEDENCE]
    )
    return readings_to_messages(readings_df)
