"""Tests for full, selective and incremental gold builds, the daily run, and the report job."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from gustlake.plans import schedule
from gustlake.plans.gold import GoldOptions, build_gold, refresh_gold
from gustlake.plans.report import build_reports, write_reports
from gustlake.plans.silver import adopt_silver
from gustlake.sources.api_files import land_api_readings
from gustlake.sources.lake import (
    COMPARISON_TABLE,
    GOLD_TABLES,
    Gold,
    Lake,
    silver_table,
)
from tests.building import (
    make_api_reading,
    at,
    city,
    make_df,
    make_observation,
    make_silver_df,
)
from tests.comparing import assert_rows_equal, list_data_files

OPTIONS = GoldOptions(compare_date=dt.date(2025, 10, 2), top_k=2, rows_per_file=20)


def make_history() -> list[dict]:
    rng = random.Random(3)
    return [
        make_observation(
            name,
            f"{month}-0{day}T{hour:02}:00",
            wind_speed=rng.uniform(0, 9),
            clouds_pct=rng.randrange(101),
            temp=rng.uniform(0, 30),
            lat=rng.random(),
            weather_main=rng.choice([None, "Clear", f"Only in {name}"]),
        )
        for name in "AB"
        for month in ("2024-09", "2024-10", "2025-10")
        for day in (1, 2, 3)
        for hour in (3, 15, 9)
    ]


def assert_same_tables(actual: Gold, expected: Gold) -> None:
    for name in GOLD_TABLES:
        assert_rows_equal(
            *(gold.table(name).read().drop("revision") for gold in (actual, expected))
        )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Gold:
    return build_gold(
        make_silver_df(spark, make_history()),
        str(tmp_path_factory.mktemp("gold")),
        OPTIONS,
    )


def test_each_fact_joins_to_exactly_one_row_per_dimension(built):
    fact_df = built.table("fact_weather_hourly").read()
    for name in ("dim_date", "dim_city", "dim_weather_condition"):
        dim_df = built.table(name).read()
        assert fact_df.join(dim_df, dim_df.columns[0]).count() == len(make_history())


def test_files_respect_row_limit_and_profile_sort_order(built):
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(built.location))
        <= 20
    )
    for file in list_data_files(built.table("wind_hour_by_month").path):
        assert pq.ParquetFile(file).read()["local_hour"].to_pylist() == [3, 9, 15] * 2
    assert built.table("best_days").read().count() == 2 * 3 * OPTIONS.top_k


def test_resumed_refresh_matches_full_build(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gustlake.sources.lake.ROWS_PER_BUCKET_FOLDER", 1)
    monkeypatch.setattr("gustlake.sources.lake.READINGS_PER_SUMMARY", 1)
    overrides = dict(etl_run_ts=at("2025-11-01"), wind_speed=30.0, weather_main="Gale")
    late_rows = [
        make_observation(name, "2023-10-05T12:00", **overrides) for name in "AC"
    ]
    silver_df = make_silver_df(spark, make_history() + late_rows)
    location = f"{tmp_path}/refreshed"
    initial_gold = refresh_gold(
        make_silver_df(spark, make_history()), location, OPTIONS
    )
    assert (
        initial_gold.table("best_days").buckets == initial_gold.state.hourly_buckets > 1
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Gold, "write_snapshot", raise_interrupted)
        refresh_gold(silver_df, location, OPTIONS)
    gold = refresh_gold(silver_df, location, OPTIONS)
    assert_same_tables(gold, build_gold(silver_df, f"{tmp_path}/whole", OPTIONS))
    assert (
        gold.table("fact_weather_daily").read().filter("revision = 1").count() == 6 + 2
    )

    files_before = list_data_files(location)
    refresh_gold(silver_df, location, OPTIONS)
    assert list_data_files(location) == files_before


def test_refresh_without_new_rows_backfills_skipped_tables(spark, tmp_path, built):
    late_rows = [row | {"etl_run_ts": at("2025-11-01")} for row in make_history()[:4]]
    silver_df = make_silver_df(spark, late_rows + make_history()[4:])
    location = str(tmp_path)
    build_gold(make_silver_df(spark, make_history()[4:]), location, OPTIONS)
    refresh_gold(silver_df, location, replace(OPTIONS, only_answers=("best_days",)))
    with pytest.raises(FileNotFoundError, match="wind_hour_by_month"):
        build_reports(spark, location)
    assert_same_tables(refresh_gold(silver_df, location, OPTIONS), built)

    gold = refresh_gold(
        silver_df, location, replace(OPTIONS, compare_date=dt.date(2025, 10, 3))
    )
    assert gold.read(COMPARISON_TABLE).filter("date = '2025-10-03'").count() == 2


def test_snapshots_accumulate_and_default_to_the_latest_date(spark, tmp_path):
    silver_df = make_silver_df(spark, make_history())
    for date in (None, dt.date(2025, 10, 1), dt.date(2020, 1, 1), None):
        gold = build_gold(
            silver_df,
            str(tmp_path),
            GoldOptions(date, only_answers=(COMPARISON_TABLE,)),
        )
    counts_df = gold.table(COMPARISON_TABLE).read().groupBy("date").count()
    assert_rows_equal(counts_df, [(dt.date(2025, 10, 1), 2), (dt.date(2025, 10, 3), 2)])
    assert gold.table("fact_weather_hourly").read().count() == len(make_history())
    with pytest.raises(FileNotFoundError, match="best_days"):
        build_reports(spark, str(tmp_path))


@pytest.mark.parametrize(
    "bad", [{"top_k": 0}, {"rows_per_file": 0}, {"only_answers": ("x",)}]
)
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError):
        GoldOptions(**bad)


def test_reports_apply_city_filter(spark, built):
    all_reports = build_reports(spark, built.location)
    assert len(all_reports) == 11
    assert all_reports["solar_month_pivot"].columns == ["local_hour", "a", "b"]
    assert all_reports["solar_month_pivot"].count() == 2
    filtered_reports = build_reports(spark, built.location, ["B", "Nowhere"])
    assert_rows_equal(
        filtered_reports["record_temperature_days"].select("city_name").distinct(),
        [("B",)],
    )
    with pytest.raises(ValueError, match="Nowhere"):
        build_reports(spark, built.location, ["Nowhere"])


def test_written_reports_preserve_order_with_unusual_city_names(spark, built, tmp_path):
    pivot_cities = ["A", "007", "Peña 1e3"]
    write_reports(
        spark, build_reports(spark, built.location, (), pivot_cities), str(tmp_path)
    )
    pivot = pq.read_table(tmp_path / "solar_month_pivot")
    assert pivot.column_names == ["local_hour", "a", "007", "peña_1e3"]
    months = pq.read_table(tmp_path / "score_delta_monthly")["year_month"].to_pylist()
    assert months == ["2024-09", "2024-10", "2025-10"] * 2


@pytest.mark.parametrize(
    ("failures", "expected_calls"),
    [(1, ["load_silver"] * 2 + ["build_gold"] * 2), (2, ["load_silver"] * 2)],
)
def test_daily_run_retries_each_stage_once(
    spark, tmp_path, monkeypatch, failures, expected_calls
):
    lake, calls = Lake.under(str(tmp_path)), []
    adopt_silver(make_df(spark, "observations", make_history()), lake.silver)
    api_df = make_df(spark, "api_readings", [make_api_reading(1, "A", "2025-10-04")])
    land_api_readings(api_df, lake.bronze)

    def inject_failure_after_stage(name: str) -> None:
        stage = getattr(schedule, name)

        def flaky_stage(*args):
            result = stage(*args)
            calls.append(name)
            if calls.count(name) <= failures:
                raise InterruptedError
            return result

        monkeypatch.setattr(schedule, name, flaky_stage)

    inject_failure_after_stage("load_silver")
    inject_failure_after_stage("build_gold")
    args = (spark, lake, make_df(spark, "cities", [city("A")]), "2025-10-04")
    if failures == 1:
        assert schedule.run_day(*args, retry_seconds=0).rows_kept == 1
        assert Gold(spark, lake.gold).table(COMPARISON_TABLE).read().count() == 1
    else:
        with pytest.raises(InterruptedError):
            schedule.run_day(*args, retry_seconds=0)
    assert calls == expected_calls
    assert silver_table(spark, lake.silver).read().count() == len(make_history()) + 1
