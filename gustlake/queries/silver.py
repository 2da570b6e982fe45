"""Queries for silver loads, derived columns and data quality checks on stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, explode, when

from gustlake.operators import enrich, quality, timeline
from gustlake.operators.selection import Selection
from gustlake.plans.silver import LoadReport, Mode, load_silver, with_merge_outcomes
from gustlake.queries.stages import create_seeded_lake, silver_rows
from gustlake.schemas import SILVER_KEY
from gustlake.sources.bronze import CityChoice
from gustlake.sources.inputs import read_table
from gustlake.sources.lake import silver_table

MAIN_COLUMNS = (
    *SILVER_KEY,
    "temp",
    "pressure",
    "wind_speed",
    "clouds_pct",
    "weather_main",
    "src_system",
)
SELECTIONS = {
    "all": Selection.parse(),
    "season": Selection.parse(years="2024, 2025", months="8,9,10,"),
    "pair": Selection.parse(years="2024,2025", cities=" Zelvarra,,Orquivel ,Zelvarra"),
}


def _run_silver_load(
    spark: SparkSession, data_dir: str, mode: Mode, *tables: str
) -> tuple[DataFrame, LoadReport]:
    lake = create_seeded_lake(spark, data_dir, *tables)
    cities = CityChoice(read_table(spark, data_dir, "cities"))
    report = load_silver(spark, mode, lake.bronze, lake.silver, cities, dates=None)
    return silver_table(spark, lake.silver).read(), report


def silver_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded files into an empty silver table and return the result."""
    silver_df, _ = _run_silver_load(spark, data_dir, Mode.HISTORY, "history_uploads")
    return silver_df.drop("etl_run_ts")


def silver_history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after overwriting every city-day present in the uploads."""
    silver_df, _ = _run_silver_load(
        spark, data_dir, Mode.HISTORY, "history_uploads", "observations"
    )
    return silver_df.select(*MAIN_COLUMNS)


def silver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after upserting the uploads, with each row's merge outcome."""
    silver_df, report = _run_silver_load(
        spark, data_dir, Mode.HISTORY_MERGE, "history_uploads", "observations"
    )
    pre_merge_df = read_table(spark, data_dir, "observations")
    return with_merge_outcomes(silver_df, pre_merge_df, report.loaded_at).select(
        *MAIN_COLUMNS, "outcome"
    )


def silver_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after upserting the API readings for all sync dates."""
    silver_df, _ = _run_silver_load(
        spark, data_dir, Mode.DAY, "api_readings", "observations"
    )
    return silver_df.drop("etl_run_ts")


def _observations_with_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_local_time(
        enrich.with_utc_date(read_table(spark, data_dir, "observations"))
    )


def _observations_with_finite_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_finite_measures(read_table(spark, data_dir, "observations"))


def local_time_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's UTC calendar columns, local time and daylight flag."""
    utc_columns = ("event_date", "hour", "event_year", "event_month", "event_day")
    local_columns = ("local_ts", "local_hour", "is_daylight")
    return _observations_with_time_columns(spark, data_dir).select(
        *SILVER_KEY, *utc_columns, *local_columns
    )


def energy_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precipitation, solar potential, air density and usable wind power per observation."""
    solar_columns = ("solar_uv_proxy", "solar_cloud_proxy", "solar_potential_raw")
    wind_columns = ("air_density", "wind_power_wm2")
    return silver_rows(spark, data_dir).select(
        *SILVER_KEY, "precip_1h", *solar_columns, *wind_columns
    )


def weather_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's cloud cover, wind speed and humidity bins."""
    binned_df = enrich.with_bins(_observations_with_finite_measures(spark, data_dir))
    return binned_df.select(*SILVER_KEY, "cloud_bin", "wind_bin", "humidity_bin")


def silver_selection(
    spark: SparkSession, data_dir: str, selections: dict[str, Selection] = SELECTIONS
) -> DataFrame:
    """Return the city-months that match each selection, using a single scan."""
    monthly_df = (
        _observations_with_time_columns(spark, data_dir)
        .groupBy("city", "event_year", "event_month")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    matched_names = array(
        *(when(selection.condition(), name) for name, selection in selections.items())
    )
    return monthly_df.select(
        explode(array_compact(matched_names)).alias("selection"), "*"
    )


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation coverage per city and month."""
    return timeline.month_coverage(_observations_with_time_columns(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly time series."""
    return timeline.find_gaps(_observations_with_time_columns(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant temperature, wind speed or humidity for each city."""
    return timeline.find_stuck_runs(_observations_with_finite_measures(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to an hourly grid, interpolating gaps of up to six hours."""
    return timeline.hourly_grid(_observations_with_finite_measures(spark, data_dir))


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each observation column: data type, missing and distinct counts, and range."""
    return quality.profile_columns(read_table(spark, data_dir, "observations"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored measurements outside their physically plausible range."""
    return quality.find_out_of_range_values(read_table(spark, data_dir, "observations"))
