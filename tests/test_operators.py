"""Check generic operators against brute-force references, using both small- and large-data plans."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from gustlake.operators import answers, reports, star, timeline
from gustlake.operators.groups import GroupSelection
from gustlake.operators.joins import join_lookup
from gustlake.operators.percentiles import Percentiles
from gustlake.operators.ranking import with_preceding_weight
from gustlake.operators.scoring import Scoring, score_hours
from gustlake.queries import gold
from gustlake.session import BROADCAST_BYTES, GROUP_ROWS
from tests.building import at, city, make_observation, make_silver_df, write_tables
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("group_rows", "broadcast_bytes", "slots", "listed"),
    [
        (10**6, 10**6, 10**5, 99),
        (100, 10**6, 10**5, 99),
        (100, 0, 10**5, 99),
        (0, 10**6, 100, 2),
    ],
)
def test_percentiles_are_exact_for_any_group_size(
    spark, configure, monkeypatch, group_rows, broadcast_bytes, slots, listed
):
    configure(GROUP_ROWS, group_rows)
    configure(BROADCAST_BYTES, broadcast_bytes)
    monkeypatch.setattr("gustlake.operators.percentiles.SLOTS_PER_RANGE", slots)
    monkeypatch.setattr("gustlake.operators.groups.LISTED_GROUPS", listed)
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(3000)],
        "last digits only": [1 + rng.randrange(10**6) * 2**-52 for _ in range(900)]
        + [1.001],
        "extreme": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-320, 308) for _ in range(500)
        ],
        "mostly calm": [0.0] * 400 + [-0.0] * 50 + [rng.random() for _ in range(30)],
        "sixty": [float(n) for n in range(60)],
        "hundred": [float(n) for n in range(100)],
        "lone": [7.0, None],
        "blank": [None] * 150,
    }
    rows = [(name, value, None) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, x double, y double")

    def exact_percentile(values: list, percent: int) -> float | None:
        non_null = sorted(value for value in values if value is not None)
        return non_null[-(-len(non_null) * percent // 100) - 1] if non_null else None

    percents = (5, 7, 50, 95)
    percentiles = Percentiles(["name"], {"x": "x", "y": "y"}, percents)
    expected = {
        name: (
            *(exact_percentile(values, percent) for percent in percents),
            *[None] * len(percents),
        )
        for name, values in groups.items()
    }
    per_group = sorted(map(tuple, percentiles.per_group(df).collect()))
    assert per_group == sorted(
        (name, *quantiles) for name, quantiles in expected.items()
    )
    per_row = Counter(map(tuple, percentiles.per_row(df).collect()))
    assert per_row == Counter((*row, *expected[row[0]]) for row in rows)


@pytest.mark.parametrize("group_rows", [1, 1000])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, configure, monkeypatch, how, group_rows):
    configure(BROADCAST_BYTES, 0)
    configure(GROUP_ROWS, group_rows)
    monkeypatch.setattr("gustlake.operators.joins.BUSY_KEYS", 3)
    join_keys = ["busy"] * 50 + ["unknown"] * 40 + [None] * 30 + ["a", "a", "b", "c"]
    df = spark.createDataFrame(list(enumerate(join_keys)), "id int, name string")
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("a", 3), ("z", 4)], ["name", "x"]
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, ["name"], how), df.join(lookup_df, "name", how)
    )


@pytest.mark.parametrize(("listed", "named"), [(100, 100), (100, 1), (1, 100)])
def test_group_selection_splits_rows_for_any_group_count(
    spark, monkeypatch, listed, named
):
    monkeypatch.setattr("gustlake.operators.groups.LISTED_GROUPS", listed)
    monkeypatch.setattr("gustlake.operators.groups.LISTED_VALUES", named)
    selected = [("a", 1), ("b", 2)]
    unselected = [("a", 2), ("c", 1), (None, 1)]
    df = spark.createDataFrame(2 * selected + unselected, "name string, month int")
    selection = GroupSelection.of(spark.createDataFrame(selected, df.schema))
    assert_rows_equal(selection.within(df), 2 * selected)
    assert_rows_equal(selection.outside(df), unselected)
    assert GroupSelection.of(df.limit(0)) is None


def test_stuck_run_ends_at_value_change_gap_or_null(spark):
    temps = [5.0, 5.0, 5.0, 6.0, 6.0, None, 6.0, 6.0, 6.0, 6.0, 7.0, 7.0, 7.0]
    timestamps = [
        at("2025-10-01T23:00") + dt.timedelta(hours=n) for n in range(len(temps))
    ]
    rows = [
        make_observation("A", ts, temp=temp)
        for ts, temp in zip(timestamps, temps, strict=True)
    ]
    rows += [
        make_observation("A", "2025-10-02T00:30", temp=None),
        make_observation("A", "2025-10-02T10:30"),
    ]
    rows += [
        make_observation("Gappy", ts) for ts in (*timestamps[:2], *timestamps[3:5])
    ]
    runs_df = timeline.find_stuck_runs(
        make_silver_df(spark, rows), {"temp": 3}, longest_step=1
    )
    expected = [
        ("A", dt.datetime(2025, 10, 1, 23), 3),
        ("A", dt.datetime(2025, 10, 2, 5), 4),
    ]
    assert_rows_equal(runs_df.select("city", "first_hour", "hour_count"), expected)


def test_detects_stuck_run_with_three_hour_reporting_interval(spark):
    hours = [0, 3, 6, 9, 12, 16, 19]
    rows = [
        make_observation("A", f"2025-10-01T{hour:02}:00", wind_speed=hour / 2)
        for hour in hours
    ]
    runs_df = timeline.find_stuck_runs(make_silver_df(spark, rows))
    assert_rows_equal(runs_df.select("column_name", "hour_count"), [("temp", 13)])


def test_preceding_weight_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n % 3 // 2, n, n % 7) for n in range(300)]
    df = spark.createDataFrame(rows, "group int, level int, size int")
    expected = [
        (
            *row,
            sum(
                size
                for group, level, size in rows
                if group == row[0] and level > row[1]
            ),
        )
        for row in rows
    ]
    assert_rows_equal(
        with_preceding_weight(df, ["group"], [desc("level")], col("size")), expected
    )


def test_nearest_time_join_matches_brute_force(spark):
    rng, midnight = random.Random(2), at("2025-10-23")
    probe_offsets = [
        *rng.sample(range(-40_000, 40_000), 150),
        50_000,
        60_000,
        70_000,
        86_399,
    ]
    history_offsets = [
        rng.randrange(-40_000, 40_000) + fraction
        for _ in range(25)
        for fraction in (0, 0.25)
    ]
    history_offsets += [0.25, 0.5, 0.75, 49_000, 51_000, 61_800, 71_800.5, 86_500]

    def make_readings(offsets: list) -> list[dict]:
        timestamps = {float(n): midnight + dt.timedelta(seconds=n) for n in offsets}
        return [make_observation("A", ts, temp=n) for n, ts in timestamps.items()]

    def find_nearest(offset: int) -> float | None:
        distance, value = min(
            (abs(candidate - offset), float(candidate)) for candidate in history_offsets
        )
        return value if distance <= 1800 else None

    probe_df, history_df = (
        make_silver_df(spark, make_readings(offsets))
        for offsets in (probe_offsets, history_offsets)
    )
    actual_df = timeline.join_nearest_in_time(
        probe_df, history_df, "temp", 1800
    ).select("temp", "matched")
    assert_rows_equal(
        actual_df, [(float(offset), find_nearest(offset)) for offset in probe_offsets]
    )


def test_hourly_scores_match_hand_computed_values(spark):
    rows = [
        make_observation("A", "2025-10-01T06:00", wind_speed=2.0, clouds_pct=0),
        make_observation("A", "2025-10-01T07:00", wind_speed=0.0, clouds_pct=20),
        make_observation("A", "2024-10-01T19:00", wind_speed=4.0, clouds_pct=60),
        make_observation("B", "2025-10-01T12:00", wind_speed=90.0),
    ]
    silver_df = make_silver_df(spark, rows)
    scores_df = score_hours(silver_df).select(
        "hour", "solar_norm", "wind_norm", "rps_hour"
    )
    expected_city_a = [(6, 0.0, 0.125, 0.125), (7, 1.0, 0.0, 0.6), (19, 0.5, 1.0, 0.7)]
    assert_rows_equal(scores_df, [*expected_city_a, (12, 0.0, 0.0, 0.0)])
    solar_only_df = score_hours(silver_df, Scoring(solar_weight=1)).filter("hour = 19")
    assert solar_only_df.first().rps_hour == pytest.approx(0.5)


def test_ranked_days_break_ties_by_date_and_put_nulls_last(spark):
    temps = {1: None, 2: 5.0, 3: 5.0, 4: 5.0}
    rows = [
        make_observation("A", f"2025-10-0{day}T12:00", temp=temp)
        for day, temp in temps.items()
    ]
    daily_df = star.daily_facts(star.hourly_facts(make_silver_df(spark, rows)))
    assert_rows_equal(answers.coldest_days(daily_df, 2).select("day"), [(2,), (3,)])
    assert_rows_equal(answers.best_days(daily_df, 2).select("day"), [(1,), (2,)])
    assert answers.day_vs_last_year(daily_df).first().date == dt.date(2025, 10, 4)


def test_pivot_column_names_are_unique_per_city():
    names = reports.column_names(["St. Oda", "st oda", "St. Oda", "Local Hour", "..."])
    assert [*names.values()] == ["st_oda", "st_oda_", "local_hour_", "city"]


def test_duplicate_surrogate_key_raises(spark):
    dim_df = spark.createDataFrame(
        [(1, "A"), (1, "B")], "city_key bigint, city_name string"
    )
    with pytest.raises(Exception, match="share the city_key 1"):
        star.assert_unique_key(dim_df, "city_key").collect()


def _murmur3(text: str) -> int:
    data, mask = text.encode(), 2**32 - 1

    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> 32 - bits) & mask

    aligned_len = len(data) // 4 * 4
    blocks = [data[n : n + 4] for n in range(0, aligned_len, 4)] + [
        bytes([b]) for b in data[aligned_len:]
    ]
    state = 42
    for block in blocks:
        word = int.from_bytes(block, "little", signed=True) * 0xCC9E2D51 & mask
        state = (
            rotate_left(state ^ rotate_left(word, 15) * 0x1B873593 & mask, 13) * 5
            + 0xE6546B64
            & mask
        )
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)


def test_short_keys_match_reference_murmur3(spark, tmp_path):
    names = [f"Town {n}{'ñ' * (n % 3)}" for n in range(4000)] + [""]
    observations = [
        make_observation(name, "2025-10-01") for name in (names[0], "Only observed")
    ]
    data_dir = write_tables(
        tmp_path, cities=[*map(city, names)], observations=observations
    )
    short_keys = {
        name: abs(_murmur3(name)) % 10**6 for name in [*names, "Only observed"]
    }
    key_counts = Counter(short_keys.values())
    assert max(key_counts.values()) > 1
    expected = [(name, key, key_counts[key]) for name, key in short_keys.items()]
    assert_rows_equal(gold.short_key_collisions(spark, data_dir), expected)
