"""Tests for key migration, invalid value cleanup and bronze-to-silver reconciliation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, format_string, lit

from gustlake.functions import keys
from gustlake.plans.audit import audit_silver
from gustlake.plans.cleanup import clean_up, value_quarantine_table
from gustlake.plans.gold import DAILY, HOURLY, build_gold
from gustlake.plans.migration import (
    migrate_short_keys,
    summarise_migration,
    quarantine_table,
    write_short_key_gold,
)
from gustlake.plans.silver import adopt_silver, rebuild_silver
from gustlake.queries.gold import FACTS_ONLY
from gustlake.session import GROUP_ROWS
from gustlake.sources.api_files import land_api_readings
from gustlake.sources.lake import Lake
from gustlake.sources.table import Table
from tests.building import (
    make_api_reading,
    city,
    make_df,
    make_observation,
    make_silver_df,
    write_tables,
)
from tests.comparing import assert_rows_equal, list_data_files
from tests.test_gold_job import OPTIONS, assert_same_tables, make_history


def test_quarantines_facts_with_short_key_collisions_and_migrates_the_rest(
    spark, tmp_path
):
    names = spark.range(5000).select(format_string("Town %d", "id").alias("name"))
    names_by_key = names.groupBy(keys.short_key(col("name"))).agg(
        collect_list("name").alias("names")
    )
    first_city, second_city = names_by_key.filter("size(names) = 2").first().names
    rows = [
        make_observation(name, "2025-10-01") for name in (first_city, second_city, "A")
    ]
    rows += [
        make_observation("A", "2025-10-02", weather_main="a_b", weather_desc="c"),
        make_observation("A", "2025-10-03", weather_main="a", weather_desc="b_c"),
    ]
    current_gold = build_gold(
        make_silver_df(spark, rows), f"{tmp_path}/current", FACTS_ONLY
    )
    legacy_path = f"{tmp_path}/old"
    write_short_key_gold(current_gold, legacy_path)
    unlabelled = spark.read.parquet(f"{legacy_path}/{HOURLY}").filter(
        "date_key = 20251002"
    )
    unlabelled.withColumn("weather_key", lit(None).cast("int")).write.parquet(
        f"{legacy_path}/{HOURLY}", "append"
    )
    legacy_files = list_data_files(legacy_path)

    for _ in range(2):
        gold = migrate_short_keys(spark, legacy_path, f"{tmp_path}/new")

    assert list_data_files(legacy_path) == legacy_files
    assert_rows_equal(
        summarise_migration(gold).drop("short_key", "new_key"),
        [
            ("city", first_city, "", 2, 0, 2),
            ("city", second_city, "", 2, 0, 2),
            ("city", "A", "", 1, 2, 2),
            ("condition", "Clouds", "thin", 1, 1, 2),
            ("condition", "a_b", "c", 2, 0, 2),
            ("condition", "a", "b_c", 2, 0, 2),
        ],
    )
    hourly_with_conditions = gold.read(HOURLY).join(
        gold.read("dim_weather_condition"), "weather_key"
    )
    assert_rows_equal(
        hourly_with_conditions.select("weather_main"), [("Clouds",), ("Unknown",)]
    )
    assert_rows_equal(gold.read(DAILY), current_gold.read(DAILY, ["A"]))
    for name, expected_count in ((HOURLY, 4), (DAILY, 2)):
        quarantined = quarantine_table(gold, name).read()
        assert (
            quarantined.intersectAll(
                spark.read.parquet(f"{legacy_path}/{name}")
            ).count()
            == quarantined.count()
            == expected_count
        )


@pytest.mark.parametrize("stop_at", ["observations", "best_days"])
def test_resumed_cleanup_matches_full_build_and_is_idempotent(
    spark, tmp_path, monkeypatch, stop_at
):
    first, second, *other_rows = make_history()
    invalid_rows = [
        first | {"wind_speed": 500.0, "humidity": 255},
        second | {"temp": 60.0, "pressure": 0},
    ]
    cleaned_rows = [
        first | {"wind_speed": None, "humidity": None},
        second | {"temp": 60.0, "pressure": None},
    ]
    lake = Lake.under(str(tmp_path))
    original_commit = Table._commit
    silver = adopt_silver(
        make_df(spark, "observations", invalid_rows + other_rows), lake.silver
    )
    build_gold(silver.read(), lake.gold, OPTIONS)

    def commit_or_fail(table, version):
        if table.path.endswith(stop_at):
            raise InterruptedError
        original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", commit_or_fail)
        clean_up(spark, lake.silver, lake.gold, OPTIONS)
    gold = clean_up(spark, lake.silver, lake.gold, OPTIONS)

    expected = make_silver_df(spark, cleaned_rows + other_rows)
    columns = expected.drop("etl_run_ts").columns
    assert_rows_equal(silver.read().select(columns), expected.select(columns))
    assert_same_tables(gold, build_gold(expected, f"{tmp_path}/whole", OPTIONS))
    quarantined = (
        value_quarantine_table(spark, lake.silver)
        .read()
        .select("column_name", "problem", "bad_value")
    )
    assert_rows_equal(
        quarantined,
        [
            ("wind_speed", "too_high", 500.0),
            ("humidity", "too_high", 255.0),
            ("pressure", "too_low", 0.0),
        ],
    )
    files_before = list_data_files(tmp_path)
    clean_up(spark, lake.silver, lake.gold, OPTIONS)
    assert list_data_files(tmp_path) == files_before


def test_large_lake_cleanup_does_not_shuffle_silver_or_hourly_fact(
    spark, configure, tmp_path, monkeypatch, shuffles_of
):
    configure(GROUP_ROWS, 100)
    monkeypatch.setattr("gustlake.plans.gold.ROWS_PER_SHARE", 100)
    monkeypatch.setattr("gustlake.sources.table.LARGE_FILE_BYTES", 1)

    def make_readings(first_speed: float | None) -> list[dict]:
        return [
            make_observation(
                name, f"2025-0{month}-01T12:{n:02}", wind_speed=n / 9 or first_speed
            )
            for name in "AB"
            for month in (1, 2, 3, 4)
            for n in range(60)
        ]

    lake = Lake.under(str(tmp_path))
    silver = adopt_silver(
        make_df(spark, "observations", make_readings(500.0)), lake.silver
    )
    gold = build_gold(silver.read(), lake.gold, FACTS_ONLY)

    shuffle_row_counts = shuffles_of(
        lambda: clean_up(spark, lake.silver, lake.gold, FACTS_ONLY)
    )

    assert max(shuffle_row_counts) < len(make_readings(None)) / 4
    expected = build_gold(
        make_silver_df(spark, make_readings(None)), f"{tmp_path}/whole", FACTS_ONLY
    )
    for name in (HOURLY, DAILY):
        assert_rows_equal(
            gold.read(name).drop("revision"), expected.read(name).drop("revision")
        )


def test_audit_reports_bronze_readings_not_loaded_into_silver(spark, tmp_path):
    def land_readings(*readings: tuple[int, int, float | None]) -> None:
        rows = [
            make_api_reading(record_id, "A", f"2025-10-22T0{hour}:00", temp)
            for record_id, hour, temp in readings
        ]
        land_api_readings(make_df(spark, "api_readings", rows), lake.bronze)

    lake = Lake.under(f"{tmp_path}/lake")
    cities = make_df(spark, "cities", [city("A")])
    land_readings((1, 1, None), (2, 2, 0.0), (3, 3, 5.0))
    rebuild_silver(spark, lake.bronze, lake.silver, cities)
    land_readings((4, 2, -0.0), (5, 3, None), (6, 4, 1.0))
    files_before = list_data_files(f"{tmp_path}/lake")

    daily_summary = audit_silver(
        spark, lake.bronze, lake.silver, cities, f"{tmp_path}/audit"
    )

    assert_rows_equal(daily_summary.drop("event_date"), [("A", 2, 1, 1, 0)])
    findings = spark.read.parquet(f"{tmp_path}/audit/findings").select(
        F.hour("event_ts"), "outcome"
    )
    assert_rows_equal(findings, [(3, "different"), (4, "missing")])
    assert list_data_files(f"{tmp_path}/lake") == files_before
