"""End-to-end CLI tests for batch (bronze to reports) and streaming (log to live tables) jobs."""

from __future__ import annotations

import pytest

from gustlake.cli import build_parser, main
from gustlake.plans.migration import quarantine_table
from gustlake.plans.summaries import read_wind_percentiles
from gustlake.queries import gold_sql, reports_sql
from gustlake.sources.api_files import land_api_readings
from gustlake.sources.inputs import read_table
from gustlake.sources.lake import COMPARISON_TABLE, Gold, silver_table
from gustlake.sources.upload_files import land_uploads
from gustlake.streaming import api_days, archive, wind
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path, tiny_dir):
    land_api_readings(read_table(spark, tiny_dir, "api_readings"), f"{tmp_path}/bronze")
    path_args = {
        name: f"--{name} {tmp_path}/{name}" for name in ("bronze", "silver", "gold")
    }
    path_args["cities"] = f"--cities-table {tiny_dir}/cities.parquet"
    path_args["log"] = f"--log {tiny_dir}/weather_messages.parquet"
    return lambda command: main(
        command.format(**path_args, data=tiny_dir, out=tmp_path).split()
    )


def test_adopt_daily_and_report_commands(spark, run, tmp_path, tiny_dir, capsys):
    run("adopt --observations {data}/observations.parquet {silver}")
    run("gold {silver} {gold} --top-k 5 --max-records-per-file 50000")
    run(
        "report {gold} --output {out}/reports --compare Zelvarra,Orquivel --month 2024-12"
    )
    pivot_df = spark.read.parquet(f"{tmp_path}/reports/solar_month_pivot")
    assert_matches_sql(pivot_df, reports_sql.SOLAR_MONTH_PIVOT, tiny_dir)

    run("export {gold} --output {out}/export --cities Orquivel")
    assert (tmp_path / "export/best_days/city_name=Orquivel").is_dir()

    run(
        "daily {bronze} {silver} {gold} {cities} --date 2025-10-23 --incremental --retry-seconds 0"
    )
    comparison_df = Gold(spark, f"{tmp_path}/gold").table(COMPARISON_TABLE).read()
    assert_matches_sql(comparison_df, gold_sql.DAILY_RUN, tiny_dir)

    run("show --table {out}/gold/dim_city --last-by city_name --rows 20")
    stdout = capsys.readouterr().out
    assert "rows read" in stdout and "city_key: long" in stdout and "Zelvarra" in stdout


def test_load_and_rebuild(spark, run, tmp_path, tiny_dir):
    land_uploads(read_table(spark, tiny_dir, "history_uploads"), f"{tmp_path}/bronze")
    run(
        "silver --mode day_mode {bronze} {silver} {cities} --city Zelvarra --date 2025-10-23"
    )
    run(
        "gold {silver} {gold} --cities Zelvarra --years-keep 2025 --only-answers best_days"
    )
    assert Gold(spark, f"{tmp_path}/gold").table("dim_city").read().count() == 1

    run("rebuild {bronze} {silver} {gold} {cities} --only-answers best_days")
    run("refresh {silver} {gold} --percentile-accuracy 250")
    facts_df = Gold(spark, f"{tmp_path}/gold").table("fact_weather_hourly").read()
    assert (
        facts_df.count()
        == silver_table(spark, f"{tmp_path}/silver").read().count()
        > 400
    )

    run("relayout {silver} --planned-rows 1000000000")
    run("audit {bronze} {silver} {cities} --output {out}/audit")
    assert spark.read.parquet(f"{tmp_path}/audit/findings").isEmpty()
    run("export-short-keys {gold} --output {out}/old")
    run("migrate --old {out}/old --gold {out}/migrated")
    migrated = Gold(spark, f"{tmp_path}/migrated")
    quarantined_count = quarantine_table(migrated, "fact_weather_hourly").read().count()
    assert (
        migrated.read("fact_weather_hourly").count()
        == facts_df.count() - quarantined_count
        > 400
    )


def test_streaming_jobs(spark, run, tmp_path):
    run("consume archive {log} --output {out}/skipped --once")
    assert archive.read_archive(spark, f"{tmp_path}/skipped").isEmpty()
    run("consume archive {log} --output {out}/archive --once --from-start")
    run("compact --archive {out}/archive --output {out}/compacted")
    assert archive.read_archive(spark, f"{tmp_path}/compacted").count() == 500

    run("adopt --observations {data}/observations.parquet {silver}")
    run("summarise {silver} --output {out}/summaries --cities Orquivel")
    assert read_wind_percentiles(spark, f"{tmp_path}/summaries").count() == 1
    run("live-wind {log} {silver} --output {out}/wind --once --from-start")
    assert not wind.read_wind_scores(spark, f"{tmp_path}/wind").isEmpty()
    run(
        "live-silver {log} {silver} {cities} --output {out}/readings --once --from-start"
    )
    assert silver_table(spark, f"{tmp_path}/silver").read().count() > 3000

    run("watch-api --files {out}/bronze {cities} --output {out}/days --once")
    assert not api_days.daily_weather_table(spark, f"{tmp_path}/days").read().isEmpty()


def test_runs_query_by_name(spark, run, tmp_path, tiny_dir, capsys):
    run("query dim_date --data {data} --output {out}/dates")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/dates"), gold_sql.DIM_DATE, tiny_dir
    )
    run("query wind_rose --data {data} --rows 1")
    assert "sector" in capsys.readouterr().out


def test_consumer_trigger_interval_defaults_to_one_day():
    args = build_parser().parse_args("consume archive --log in --output out".split())
    assert args.trigger_seconds == 86_400


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("silver --mode weekly {bronze} {silver} {cities}", "invalid choice"),
        (
            "silver --mode historical_mode {bronze} {silver} {cities}",
            "needs an ingest date",
        ),
        ("gold {silver} {gold} --years-keep last", "not a whole number"),
        ("gold {silver} {gold}", "no silver table"),
        (
            "consume archive --kafka broker:9092 --output {out}/archive",
            "needs a --topic",
        ),
    ],
)
def test_invalid_commands_exit_with_descriptive_error(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
