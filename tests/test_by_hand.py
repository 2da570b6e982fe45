"""Test the analytics operators on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, year

from gustlake.operators import answers, reports, siting, timeline
from tests.building import make_observation, make_silver_df
from tests.comparing import assert_rows_equal


def day(offset: int) -> dt.date:
    return dt.date(2024, 12, 30) + dt.timedelta(offset)


def hour(offset: int) -> dt.datetime:
    return dt.datetime(2024, 12, 31) + dt.timedelta(hours=offset)


def reading(hours: float, name: str = "A", **measures) -> dict:
    return make_observation(name, hour(hours).replace(tzinfo=dt.UTC), **measures)


def make_daily_scores(spark, scores: dict[int, float]):
    rows = [("A", day(offset), score) for offset, score in scores.items()]
    return spark.createDataFrame(
        rows, "city_name string, event_date date, rps_day double"
    )


def test_solar_band_is_one_sample_stddev_across_months(spark):
    rows = [("A", 9, 0.0), ("A", 9, 0.0), ("A", 9, 0.9), ("A", 10, 0.5)]
    solar_df = spark.createDataFrame(
        rows, "city_name string, local_hour int, solar_idx_mean double"
    )
    stddev = math.sqrt((0.09 + 0.09 + 0.36) / 2)
    assert_rows_equal(
        reports.solar_hour_band(solar_df),
        [
            ("A", 9, 3, 0.3, stddev, 0.3 - stddev, 0.3 + stddev),
            ("A", 10, 1, 0.5, None, None, None),
        ],
    )


def test_peak_is_earliest_hour_with_highest_mean_across_months(spark):
    rows = [
        ("A", 9, 0.9, 1.0),
        ("A", 9, 0.1, None),
        ("A", 11, 0.6, 2.0),
        ("A", 10, 0.6, 1.5),
    ]
    schema = "city_name string, local_hour int, solar_idx_mean double, wind_power_wm2_mean double"
    peaks_df = reports.peak_hours(
        spark.createDataFrame([*rows, ("B", 2, None, 0.0)], schema)
    )
    assert_rows_equal(
        peaks_df,
        [("A", "solar", 10, 0.6), ("A", "wind", 11, 2.0), ("B", "wind", 2, 0.0)],
    )


def test_condition_score_is_compared_to_overall_monthly_mean(spark):
    rows = [(1, "Clear", 0.8), (1, "Clear", 0.4), (1, "Rain", 0.3), (2, "Rain", 0.0)]
    hourly_df = spark.createDataFrame(
        rows, "event_month int, weather_main string, rps_hour double"
    )
    hourly_df = hourly_df.withColumns({"city_name": lit("A"), "event_year": lit(2025)})
    assert_rows_equal(
        answers.score_by_condition(hourly_df).drop("city_name", "year"),
        [
            (1, "Clear", 0.6, 0.5, 20.0),
            (1, "Rain", 0.3, 0.5, -40.0),
            (2, "Rain", 0.0, 0.0, None),
        ],
    )


def test_low_score_streak_spans_year_boundary_and_ends_at_threshold_or_gap(spark):
    scores = {0: 0.1, 1: 0.0, 2: 0.17, 3: 0.2, 4: 0.1, 5: 0.1, 7: 0.1}
    assert_rows_equal(
        siting.low_score_spells(make_daily_scores(spark, scores)),
        [("A", day(0), day(2), 3, 0.09)],
    )


def test_rolling_means_use_calendar_windows_and_skip_missing_days(spark):
    rolling_df = siting.rolling_scores(
        make_daily_scores(spark, {0: 0.9, 6: 0.3, 7: 0.0, 30: 0.6})
    )
    assert_rows_equal(
        rolling_df.drop("city_name", "event_date"),
        [
            (0.9, 1, 0.9, 1, 0.9),
            (0.3, 2, 0.6, 2, 0.6),
            (0.0, 2, 0.15, 3, 0.4),
            (0.6, 1, 0.6, 3, 0.3),
        ],
    )


def test_wind_rose_is_centred_on_north(spark):
    winds = [
        (345, 2.0),
        (360, 2.0),
        (14, 1.0),
        (15, 10.0),
        (90, 0.0),
        (999, 3.0),
        (None, 3.0),
    ]
    rows = [
        reading(n, wind_deg=degrees, wind_speed=speed)
        for n, (degrees, speed) in enumerate(winds)
    ]
    wind_rose_df = siting.wind_rose(make_silver_df(spark, rows))
    # At 15 °C and 1013 hPa the usable power is 0.18 * 1.22472 kg/m³ times the cubed speed.
    rounded_df = wind_rose_df.withColumn(
        "wind_power_wm2_mean", F.round("wind_power_wm2_mean", 1)
    )
    assert_rows_equal(
        rounded_df, [("A", 0, "<2.5", 3, 0.75, 1.2), ("A", 1, "10.0+", 1, 0.25, 220.4)]
    )


def test_hourly_grid_interpolates_gaps_of_at_most_six_hours(spark):
    temps = {0.5: 1.0, 2.5: 5.0, 3: None, 9: 0.0, 15: 12.0}
    grid_df = timeline.hourly_grid(
        make_silver_df(spark, [reading(n, temp=temp) for n, temp in temps.items()])
    )
    interpolated = [("A", hour(n), 2.0 * (n - 9), 9 < n < 15) for n in range(9, 16)]
    assert_rows_equal(
        grid_df, [("A", hour(1), 2.0, True), ("A", hour(2), 4.0, True), *interpolated]
    )


def test_finds_gaps_between_observed_hours_including_across_years(spark):
    rows = [*map(reading, (20, 21.9, 23.1, 23.2, 50)), reading(5, "Lone")]
    assert_rows_equal(
        timeline.find_gaps(make_silver_df(spark, rows)),
        [("A", hour(22), hour(23), 1), ("A", hour(24), hour(50), 26)],
    )


def test_tied_sites_share_rank_and_next_rank_is_skipped(spark):
    rows = [
        ("A", day(2), 0.2, 9.0),
        ("A", day(2), 0.8, None),
        ("B", day(2), 0.5000001, None),
    ]
    rows += [
        ("C", day(2), 0.1, 10.0),
        ("C", day(40), 0.1, 30.0),
        ("C", day(0), 0.0, 0.0),
    ]
    hourly_df = spark.createDataFrame(
        rows,
        "city_name string, event_date date, rps_hour double, wind_power_wm2 double",
    )
    with_date_parts_df = hourly_df.withColumns(
        {"event_year": year("event_date"), "event_month": month("event_date")}
    )
    assert_rows_equal(
        siting.site_ranking(with_date_parts_df),
        [
            ("A", 2025, 1, 0.5, 9.0, 1, 2),
            ("B", 2025, 1, 0.5000001, None, 1, None),
            ("C", 2025, 2, 0.1, 20.0, 3, 1),
            ("C", 2024, 1, 0.0, 0.0, 1, 1),
        ],
    )
