"""Tests for energy yield and storage sizing against published values and a daily simulation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gustlake.functions.energy import Turbine
from gustlake.operators import yields
from tests.building import make_observation, make_silver_df
from tests.comparing import assert_rows_equal


def test_capacity_factor_follows_power_curve(spark):
    speeds = {
        "calm": 2.9,
        "breeze": 6.0,
        "gale": 24.9,
        "storm": 25.0,
        "broken": -9999.0,
    }
    rows = [
        make_observation(name, "2025-10-01", wind_speed=speed, pressure=0)
        for name, speed in speeds.items()
    ]
    actual = yields.turbine_yield(make_silver_df(spark, rows), Turbine(hub_height=10))
    expected = [("calm", 0.0), ("breeze", 1 / 9), ("gale", 1.0), ("storm", 0.0)]
    assert_rows_equal(actual.select("city", "capacity_factor"), expected)
    with pytest.raises(ValueError, match="ascend"):
        Turbine(rated_speed=2)


def test_days_are_weighted_equally_regardless_of_reading_count(spark):
    rows = [
        make_observation("A", f"2025-10-01T0{hour}:00", wind_speed=15.0)
        for hour in range(9)
    ]
    rows.append(make_observation("A", "2025-10-02", wind_speed=0.0))
    actual = yields.turbine_yield(make_silver_df(spark, rows))
    assert_rows_equal(actual.select("obs_days", "annual_mwh"), [(2, 0.5 * 3 * 8766)])


def test_irradiation_in_the_tropics_and_at_the_poles(spark):
    rows = [
        make_observation("Tropic", "2025-09-03T12:00", lat=-20.0, clouds_pct=0),
        make_observation("Polar night", "2025-12-21T12:00", lat=90.0),
        make_observation("Midnight sun", "2025-12-21T12:00", lat=-80.0),
        make_observation("Night only", "2025-12-21T02:00"),
    ]
    rows_by_city = {
        row.city: row
        for row in yields.solar_irradiation(make_silver_df(spark, rows)).collect()
    }
    # The FAO paper's example for this day gives 32.2 MJ of extraterrestrial radiation and 11.7 daylight hours.
    assert rows_by_city["Tropic"].kwh_per_m2_day == pytest.approx(
        0.75 * 32.2 / 3.6, abs=0.02
    )
    assert rows_by_city["Tropic"].day_length_hours == pytest.approx(11.7, abs=0.05)
    assert rows_by_city["Polar night"].kwh_per_m2_day == 0
    assert rows_by_city["Midnight sun"].day_length_hours == pytest.approx(24)
    assert "Night only" not in rows_by_city


def test_required_storage_matches_daily_simulation(spark):
    rng = random.Random(8)
    scores_by_city = {
        "changeable": [rng.random() ** 2 for _ in range(200)],
        "poor start": [0.0, 0.1, 0.9, 1.0, 0.9],
        "steady": [0.5] * 5,
        "barren": [0.0] * 3,
    }
    dates = [dt.date(2024, 12, 1) + dt.timedelta(days=2 * n) for n in range(200)]

    def simulate(scores: list[float]) -> tuple:
        demand = 0.8 * sum(scores) / len(scores)
        deficit = 0.0
        max_deficit = 0.0
        max_deficit_date = None
        for date, score in zip(dates, scores, strict=False):
            deficit = max(0.0, deficit + demand - score)
            if deficit > max_deficit:
                max_deficit, max_deficit_date = deficit, date
        return (
            len(scores),
            demand,
            max_deficit / demand if demand else None,
            max_deficit_date,
        )

    rows = [
        (name, dates[n], score)
        for name in scores_by_city
        for n, score in enumerate(scores_by_city[name])
    ]
    daily_scores = spark.createDataFrame(
        rows, "city_name string, event_date date, rps_day double"
    )
    assert_rows_equal(
        yields.required_storage(daily_scores),
        [(name, *simulate(scores_by_city[name])) for name in scores_by_city],
    )
