"""Tests for streaming jobs with multiple batches, out-of-order data, restarts and batch replay."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gustlake.operators.messages import parse_messages
from gustlake.operators.scoring import exact_bounds
from gustlake.plans.silver import adopt_silver
from gustlake.queries import bronze_sql, live, live_sql
from gustlake.queries.stages import silver_rows
from gustlake.session import BROADCAST_BYTES, GROUP_ROWS
from gustlake.sources.inputs import read_table
from gustlake.sources.live import KafkaTopic, MessageLog, from_kafka_records
from gustlake.sources.scratch import materialize
from gustlake.streaming import api_days, archive, hourly, readings, sessions, wind
from gustlake.streaming.replay import replay
from gustlake.streaming.sinks import checkpoint_path, await_termination
from tests.building import at, to_epoch_seconds, make_df, make_message
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    count_rows,
    run_sql,
)


@pytest.fixture
def location(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def log(tmp_path) -> MessageLog:
    (tmp_path / "log").mkdir()
    return MessageLog(f"{tmp_path}/log")


@pytest.fixture
def feed_roughly(awkward_dir, log, location):
    """Stream a table in three shuffled batches, forcing a replay of the second on restart."""

    def run_batches(start_query, table: str = "weather_messages") -> None:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
        for batch_id in range(3):
            pq.write_table(
                rows.take(shuffled_indices[batch_id::3]),
                f"{log.path}/{batch_id}.parquet",
            )
            await_termination(start_query())
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    Path(checkpoint_path(location), "commits", name).unlink(
                        missing_ok=name != "1"
                    )

    return run_batches


def assert_stored_matches_sql(stored_df, sql: str, data_dir: str) -> None:
    assert_matches_sql(
        stored_df.select(*run_sql(sql, data_dir).column_names), sql, data_dir
    )


JOBS = {
    "archive": (
        archive.archive_messages,
        archive.read_archive,
        live_sql.STREAM_ARCHIVE,
    ),
    "readings": (
        readings.keep_distinct_readings,
        lambda *args: readings.readings_table(*args).read(),
        live_sql.STREAM_DISTINCT_READINGS,
    ),
    "conditions": (
        readings.keep_latest_conditions,
        lambda *args: readings.conditions_table(*args).read(),
        live_sql.STREAM_LATEST_CONDITIONS,
    ),
    "hours": (
        hourly.keep_hourly_summary,
        hourly.read_hourly_summary,
        live_sql.STREAM_HOURLY_SUMMARY,
    ),
    "sessions": (
        sessions.keep_poll_sessions,
        sessions.read_poll_sessions,
        live_sql.STREAM_POLL_SESSIONS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batching_and_replay(
    spark, awkward_dir, log, location, feed_roughly, name
):
    job, read_output, sql = JOBS[name]
    feed_roughly(lambda: job(spark, log, location, None))
    assert_stored_matches_sql(read_output(spark, location), sql, awkward_dir)


def test_routes_each_message_to_either_archive_or_dead_letters(
    spark, awkward_dir, log, location, feed_roughly
):
    feed_roughly(lambda: archive.validate_messages(spark, log, location, None))
    dead_letters = archive.read_dead_letters(spark, location)
    assert_stored_matches_sql(dead_letters, live_sql.STREAM_DEAD_LETTERS, awkward_dir)
    valid_messages_sql = (
        f"SELECT message_id, city, year, month, day FROM ({live_sql.USABLE_MESSAGES})"
    )
    assert_stored_matches_sql(
        archive.read_validated_archive(spark, location), valid_messages_sql, awkward_dir
    )


def test_older_poll_does_not_overwrite_silver(
    spark, awkward_dir, log, location, feed_roughly
):
    silver = adopt_silver(
        read_table(spark, awkward_dir, "observations"), f"{location}-silver"
    )
    cities = read_table(spark, awkward_dir, "cities")
    feed_roughly(
        lambda: readings.feed_silver(spark, log, location, silver, cities, None)
    )
    assert_stored_matches_sql(silver.read(), live_sql.STREAM_TO_SILVER, awkward_dir)


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES: 0, GROUP_ROWS: 5}],
    ids=["broadcast", "busy cities apart"],
)
def test_wind_scores_are_appended_exactly_once(
    spark, awkward_dir, log, location, feed_roughly, configure, limits
):
    bounds = materialize(exact_bounds(silver_rows(spark, awkward_dir)))
    for name, value in limits.items():
        configure(name, value)
    feed_roughly(lambda: wind.score_live_wind(spark, log, location, bounds, None))
    assert_stored_matches_sql(
        wind.read_wind_scores(spark, location), live_sql.STREAM_WIND_SCORE, awkward_dir
    )


def test_daily_weather_excludes_superseded_api_readings(
    spark, awkward_dir, log, location, feed_roughly
):
    job_args = (
        spark,
        log.path,
        location,
        read_table(spark, awkward_dir, "cities"),
        None,
    )
    feed_roughly(lambda: api_days.maintain_api_daily_weather(*job_args), "api_readings")
    daily_weather = api_days.daily_weather_table(spark, location).read()
    assert_stored_matches_sql(
        daily_weather, live_sql.STREAM_API_DAILY_WEATHER, awkward_dir
    )


@pytest.fixture
def deliver(spark, log, location):
    def run_batch(job, *messages: dict) -> None:
        batch = make_df(spark, "weather_messages", [*messages])
        replay([batch], log, lambda: job(spark, log, location, None))

    return run_batch


def test_late_poll_merges_sessions_across_midnight(spark, location, deliver):
    start_time = "2025-10-22T23:50"
    middle_time = "2025-10-23T00:00"
    end_time = "2025-10-23T00:10"
    message_after_gap = make_message(
        3, "A", end_time, ts=to_epoch_seconds(end_time) * 1000 + 600_001
    )
    initial_messages = (
        make_message(1, "A", start_time),
        make_message(2, "A", end_time),
        message_after_gap,
    )
    deliver(sessions.keep_poll_sessions, *initial_messages)
    assert sessions.read_poll_sessions(spark, location).count() == 3
    deliver(
        sessions.keep_poll_sessions,
        make_message(4, "A", middle_time, received="2025-11-30"),
    )
    assert_rows_equal(
        sessions.read_poll_sessions(spark, location).select("message_count"),
        [(3,), (1,)],
    )


def test_hourly_window_is_published_once_and_evicted_from_state(
    spark, location, deliver
):
    def make_timestamp(time: str) -> str:
        return f"2025-10-22T{time}"

    job = hourly.publish_final_hours
    deliver(
        job,
        make_message(1, "A", make_timestamp("10:10")),
        make_message(2, "A", "2031-01-01", received=make_timestamp("10:20")),
    )
    assert hourly.read_published_hours(spark, location).isEmpty()
    deliver(
        job,
        make_message(
            3,
            "A",
            make_timestamp("10:20"),
            received=make_timestamp("11:29:59"),
            temp_c=20.0,
        ),
        make_message(4, "A", make_timestamp("10:30"), received=make_timestamp("11:30")),
        make_message(5, "B", make_timestamp("12:00")),
    )
    deliver(
        job,
        make_message(6, "A", make_timestamp("10:40"), received=make_timestamp("12:05")),
    )

    published_hours = hourly.read_published_hours(spark, location)
    assert_rows_equal(
        published_hours.select("city", "message_count", "avg_temp"), [("A", 2, 15.0)]
    )
    assert_rows_equal(
        hourly.read_open_hours(spark, location),
        [("B", dt.datetime(2025, 10, 22, 12), 1)],
    )
    reasons = hourly.read_rejected_messages(spark, location).select(
        "message_id", "reason"
    )
    assert_rows_equal(
        reasons, [(2, "from_the_future"), (4, "after_cutoff"), (6, "after_cutoff")]
    )


def test_rejects_message_processed_after_its_window_closes(spark, location, deliver):
    deliver(hourly.publish_final_hours, make_message(1, "A", "2025-10-22T20:00"))
    deliver(hourly.publish_final_hours, make_message(2, "A", "2025-10-22T10:00"))
    assert_rows_equal(
        hourly.read_rejected_messages(spark, location).select("message_id", "reason"),
        [(2, "hour_closed")],
    )


def test_published_open_and_rejected_counts_reconcile_with_valid_input(
    spark, awkward_dir, log, location, feed_roughly
):
    feed_roughly(lambda: hourly.publish_final_hours(spark, log, location, None))
    published_hours, open_hours = (
        read_output(spark, location).collect()
        for read_output in (hourly.read_published_hours, hourly.read_open_hours)
    )
    rejected = hourly.read_rejected_messages(spark, location)
    assert len({hour[:2] for hour in published_hours + open_hours}) == len(
        published_hours + open_hours
    )
    accepted_count = sum(hour.message_count for hour in published_hours + open_hours)
    assert accepted_count + rejected.count() == len(
        run_sql(live_sql.USABLE_MESSAGES, awkward_dir)
    )
    assert (
        published_hours
        and open_hours
        and rejected.filter("reason = 'hour_closed'").count() > 0
    )


def test_skips_backlog_by_log_position_not_timestamp(spark, log, location):
    def append_and_archive(*times: str) -> None:
        messages = [
            make_message(int(time[-2:]), "A", f"2025-10-22T{time}") for time in times
        ]
        log.append(make_df(spark, "weather_messages", messages))
        await_termination(
            archive.archive_messages(
                spark, replace(log, skip_backlog=True), location, None
            )
        )

    append_and_archive("06:08", "06:10")
    append_and_archive("06:10", "06:09", "06:11")
    assert_rows_equal(
        archive.read_archive(spark, location).select("message_id"), [(9,), (10,), (11,)]
    )


def test_deduplication_rewrites_only_files_with_matching_readings(location, deliver):
    deliver(
        readings.keep_distinct_readings,
        *(make_message(n, f"{n}", "2025-10-22") for n in range(50)),
    )
    deliver(readings.keep_distinct_readings, make_message(50, "A", "2025-10-22"))
    files_before = list_data_files(location)
    deliver(readings.keep_distinct_readings, make_message(51, "A", "2025-10-22"))
    assert (
        count_rows(files_before),
        count_rows(list_data_files(location) - files_before),
    ) == (51, 1)


def test_backfill_is_appended_to_live_archive_with_unique_ids(
    spark, tiny_dir, log, location
):
    live_messages = read_table(spark, tiny_dir, "weather_messages")
    backfill = live.api_as_messages(spark, tiny_dir)
    skip_backlog_source = replace(log, skip_backlog=True)
    replay(
        [live_messages.limit(9), live_messages, backfill],
        log,
        lambda: archive.archive_messages(spark, skip_backlog_source, location, None),
    )
    ids = archive.read_archive(spark, location).select("message_id")
    assert (
        ids.count()
        == ids.distinct().count()
        == live_messages.count() + backfill.count()
    )


def test_compacts_live_archive_incrementally(spark, location, deliver):
    target = f"{location}-compacted"

    def compact() -> dict[str, tuple[int, int]]:
        archive.compact_archive(
            archive.read_archive(spark, location), target, rows_per_file=10
        )
        assert_rows_equal(
            archive.read_archive(spark, target), archive.read_archive(spark, location)
        )
        daily_stats = archive.describe_archive(
            archive.read_archive(spark, target)
        ).collect()
        return {
            row.archive_day: (row.message_count, row.file_count) for row in daily_stats
        }

    invalid_message = make_message(0, "A", "2025-10-01") | {"payload": None}
    deliver(
        archive.archive_messages,
        invalid_message,
        *(make_message(n, "A", "2025-10-01") for n in range(1, 6)),
    )
    deliver(
        archive.archive_messages,
        *(make_message(n, "A", "2025-10-01") for n in range(6, 11)),
    )
    assert compact() == {"none": (1, 1), "2025-10-01": (10, 1)}

    compacted_files = list_data_files(target)
    deliver(
        archive.archive_messages,
        *(make_message(n, "A", "2025-10-02") for n in range(11, 46)),
    )
    assert compact()["2025-10-02"][0] == 35
    assert compacted_files < list_data_files(target)
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(target)) == 10
    )

    # Simulate a compaction interrupted while replacing a daily partition's files.
    min(compacted_files).unlink()
    assert compact()["2025-10-01"] == (10, 1)


def test_converts_kafka_records_to_log_rows(spark):
    now = at("2025-10-22")
    records = spark.createDataFrame(
        [(0, 5, now, "ñ".encode()), (1, 5, now, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_rows_equal(
        from_kafka_records(records).drop("received_at"), [(5, "ñ"), (2**48 + 5, None)]
    )
    assert KafkaTopic("broker:9092", "weather").options["startingOffsets"] == "latest"


def test_api_responses_round_trip_through_messages(spark, configure, awkward_dir):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    successful_calls_sql = f"""
        SELECT DISTINCT (record_id - {2**63})::BIGINT AS message_id, extracted_at AS received_at,
            city, event_ts, lat, lon, epoch_ms(extracted_at) AS ts, temp AS temp_c,
            humidity::DOUBLE AS humidity, pressure::DOUBLE AS pressure, wind_speed
        FROM ({bronze_sql.API_DELIVERIES}) WHERE event_ts IS NOT NULL
    """
    parsed = parse_messages(live.api_as_messages(spark, awkward_dir))
    assert_stored_matches_sql(parsed, successful_calls_sql, awkward_dir)
