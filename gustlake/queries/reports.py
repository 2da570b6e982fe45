"""Queries for the individual report tables and the job that builds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.operators import answers, reports
from gustlake.operators.enrich import with_finite_measures, with_utc_date
from gustlake.operators.quality import control_totals
from gustlake.plans.gold import MONTHLY_ANSWERS, GoldOptions, build_gold
from gustlake.plans.report import build_reports, write_reports
from gustlake.queries.stages import (
    daily_rows,
    hourly_rows,
    create_lake,
    silver_rows,
    round_trip_gold_table,
)
from gustlake.sources.inputs import read_table
from gustlake.sources.scratch import new_scratch_path

COMPARED_CITIES = ("Zelvarra", "Orquivel")
PIVOT_YEAR, PIVOT_MONTH = 2024, 12

# The column whose absolute values are summed for each report's control total.
CONTROL_COLUMNS = {
    "solar_month_pivot": "zelvarra",
    "solar_hour_band": "solar_mean",
    "solar_band_pivot": "zelvarra_mean",
    "solar_monthly_mean": "solar_idx_mean",
    "wind_hour_profile": "wind_power_wm2_mean",
    "wind_monthly_mean": "wind_power_wm2_mean",
    "peak_hours": "peak_value",
    "score_delta_monthly": "rps_delta_pct",
    "best_worst_summary": "rps_day",
    "record_temperature_days": "temp",
    "monthly_temperature_extremes": "max_temp",
}


def _solar(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.solar_hour_by_month(hourly_rows(spark, data_dir))


def _wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.wind_hour_by_month(hourly_rows(spark, data_dir))


def _daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    observations_df = with_finite_measures(read_table(spark, data_dir, "observations"))
    return answers.daily_temperatures(
        with_utc_date(observations_df).withColumnRenamed("city", "city_name")
    )


def solar_month_pivot(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = COMPARED_CITIES,
    year: int = PIVOT_YEAR,
    month: int = PIVOT_MONTH,
) -> DataFrame:
    """Return one month's hourly solar profiles from the gold table, pivoted by city."""
    solar_df = round_trip_gold_table("solar_hour_by_month", _solar(spark, data_dir))
    return reports.solar_month_pivot(solar_df, cities, year, month)


def solar_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean solar profile with a standard deviation band across months."""
    return reports.solar_hour_band(_solar(spark, data_dir))


def solar_band_pivot(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = COMPARED_CITIES
) -> DataFrame:
    """Return all-time hourly solar means and standard deviations, pivoted by city."""
    return reports.solar_band_pivot(_solar(spark, data_dir), cities)


def solar_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean solar potential per city and month."""
    return reports.solar_monthly_mean(_solar(spark, data_dir))


def wind_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wind index and power per city and hour of day."""
    return reports.wind_hour_profile(_wind(spark, data_dir))


def wind_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wind index and power per city and month."""
    return reports.wind_monthly_mean(_wind(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hours of peak solar potential and peak wind power for each city."""
    return reports.peak_hours(
        answers.hourly_solar_wind_profiles(hourly_rows(spark, data_dir))
    )


def score_delta_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score delta from baseline across weather conditions, per city and month."""
    return reports.score_delta_monthly(
        answers.score_by_condition(hourly_rows(spark, data_dir))
    )


def best_worst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean scores of each city's best days and worst days."""
    return reports.best_worst_summary(
        answers.best_and_worst_days(daily_rows(spark, data_dir))
    )


def record_temperature_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest and five coldest city-days overall."""
    daily_df = _daily_temperatures(spark, data_dir).dropna(
        subset=["max_temp", "min_temp"]
    )
    return reports.record_temperature_days(daily_df, daily_df)


def monthly_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum temperature per city and month."""
    return reports.monthly_temperature_extremes(_daily_temperatures(spark, data_dir))


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold and report jobs and return each report's row count and control total."""
    gold_path = create_lake(spark).gold
    build_gold(
        silver_rows(spark, data_dir),
        gold_path,
        GoldOptions(only_answers=MONTHLY_ANSWERS),
    )
    report_dfs = build_reports(
        spark, gold_path, (), COMPARED_CITIES, (PIVOT_YEAR, PIVOT_MONTH)
    )
    tables = write_reports(spark, report_dfs, new_scratch_path(spark, "reports"))
    return control_totals(
        "report_name",
        {name: (table, F.abs(CONTROL_COLUMNS[name])) for name, table in tables.items()},
    )
