"""Check approximate aggregates against exact results, within error tolerances."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from gustlake.queries import analysis, gold, live
from gustlake.queries.live_sql import USABLE_MESSAGES
from gustlake.queries.silver_sql import SILVER_ROWS
from tests.building import at, make_message, make_observation, write_tables
from tests.comparing import run_sql

RAW_COLUMNS = {"solar": "solar_potential_raw", "wind": "wind_power_wm2"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset with enough rows in one group to force every sketch to approximate."""
    rng, start = random.Random(5), at("2025-09-25")
    observations = [
        make_observation(
            "Busy",
            start + dt.timedelta(seconds=30 * n),
            wind_speed=rng.weibullvariate(3 + n / 10_000, 2),
            uv_index=rng.uniform(0, 11),
        )
        for n in range(40_000)
    ]
    messages = [
        make_message(
            n,
            f"Town {rng.randrange(12_000)}",
            start - dt.timedelta(seconds=int(rng.expovariate(1 / 900))),
            received="2025-09-25T00:00:00.25",
        )
        for n in range(30_000)
    ]
    directory = tmp_path_factory.mktemp("busy")
    return write_tables(directory, observations=observations, weather_messages=messages)


@pytest.fixture(params=["busy_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_sql_rows(sql: str, data_dir: str, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def ascending(rows: list[dict], column: str) -> list[float]:
    return sorted(row[column] for row in rows if row[column] is not None)


def value_at_rank(values: list[float], rank: int) -> float:
    return values[min(max(rank, 1), len(values)) - 1]


def assert_between(value: float, low: float, high: float) -> None:
    tolerance = 1e-9 * max(1, abs(value))
    assert low - tolerance <= value <= high + tolerance


def assert_quantile(estimate: float, values: list[float], quantile: float) -> None:
    low = value_at_rank(values, math.floor((quantile - 0.01) * len(values)))
    assert_between(
        estimate,
        low,
        value_at_rank(values, math.ceil((quantile + 0.01) * len(values)) + 1),
    )


def allowed_bounds(values: list[float], direction: int) -> tuple[float, float]:
    """Return the lowest (-1) or highest (+1) p5 and p95 within a relative rank error of 1/250."""
    if not values:
        return 0.0, 1.0
    rank_offset = direction * (len(values) // 250 + 1)
    low, high = (
        value_at_rank(values, -(-len(values) * p // 100) + rank_offset) for p in (5, 95)
    )
    return low, max(high, low + 1e-6)


def test_approximate_bounds(spark, data_dir):
    groups = group_sql_rows(SILVER_ROWS, data_dir, "city", "event_month")
    actual = gold.percentile_bounds_approx(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        for name, column in RAW_COLUMNS.items():
            values = ascending(groups[row.city, row.event_month], column)
            bounds = row[f"{name}_p5"], row[f"{name}_p95"]
            assert row[f"{name}_count"] == len(values)
            if not values:
                assert bounds == (None, None)
                continue
            limits = allowed_bounds(values, -1), allowed_bounds(values, 1)
            for bound_and_limits in zip(bounds, *limits, strict=True):
                assert_between(*bound_and_limits)


def test_approximate_daily_scores(spark, data_dir):
    limits = {
        (*city_month, name, direction): allowed_bounds(
            ascending(rows, column), direction
        )
        for city_month, rows in group_sql_rows(
            SILVER_ROWS, data_dir, "city", "event_month"
        ).items()
        for name, column in RAW_COLUMNS.items()
        for direction in (-1, 1)
    }

    def score(row: dict, direction: int) -> float:
        def normalize(name: str) -> float:
            value = row[RAW_COLUMNS[name]]
            low, high = limits[row["city"], row["event_month"], name, direction]
            can_normalize = value is not None and high - low >= 1e-9
            return min(max((value - low) / (high - low), 0), 1) if can_normalize else 0

        return (
            0.6 * normalize("solar") + 0.4 * normalize("wind")
            if row["is_daylight"]
            else normalize("wind")
        )

    rows_by_day = group_sql_rows(SILVER_ROWS, data_dir, "city", "event_date")
    actual = gold.daily_scores_approx(spark, data_dir).collect()
    assert len(actual) == len(rows_by_day)
    for day in actual:
        rows = rows_by_day[day.city_name, day.event_date]
        assert day.hours_observed == len(rows)
        assert (day.solar_idx_day is None) == (
            not any(row["is_daylight"] for row in rows)
        )
        score_bounds = (
            sum(score(row, direction) for row in rows) / len(rows)
            for direction in (1, -1)
        )
        assert_between(day.rps_day, *score_bounds)


def test_percentiles_from_monthly_summaries(spark, data_dir):
    rows_by_city = group_sql_rows(
        f"FROM ({SILVER_ROWS}) WHERE wind_power_wm2 IS NOT NULL", data_dir, "city"
    )
    actual = analysis.bounds_from_summaries(spark, data_dir).collect()
    assert len(actual) == len(rows_by_city)
    for city in actual:
        rows = rows_by_city[(city.city,)]
        months = {(row["event_year"], row["event_month"]) for row in rows}
        assert (city.month_count, city.value_count) == (len(months), len(rows))
        for percent in (5, 50, 95):
            assert_quantile(
                city[f"wind_p{percent}"],
                ascending(rows, RAW_COLUMNS["wind"]),
                percent / 100,
            )


def test_feed_health(spark, data_dir):
    messages_sql = f"SELECT *, received_at::DATE AS date FROM ({USABLE_MESSAGES})"
    rows_by_day = group_sql_rows(messages_sql, data_dir, "date")
    actual = live.feed_health_approx(spark, data_dir).collect()
    assert len(actual) == len(rows_by_day)
    for day in actual:
        rows = rows_by_day[(day.received_date,)]
        readings = {(row["city"], row["event_ts"]) for row in rows}
        assert day.message_count == len(rows)
        assert day.reading_count == pytest.approx(len(readings), rel=0.05, abs=2)
        assert day.city_count == pytest.approx(len(dict(readings)), rel=0.05, abs=2)
        delays = sorted(
            (row["received_at"] - row["event_ts"]).total_seconds() for row in rows
        )
        assert_quantile(day.delay_p50, delays, 0.5)
        assert_quantile(day.delay_p95, delays, 0.95)
