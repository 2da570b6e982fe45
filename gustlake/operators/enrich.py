"""Transformations that derive silver columns from a reading's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, day, lit, month, when, year

from gustlake.functions import clock, energy
from gustlake.functions.numeric import bin_label, finite_or_null
from gustlake.schemas import MEASUREMENT_COLUMNS, SILVER

# Inclusive range of local hours treated as daylight, regardless of season or latitude.
DAYLIGHT_HOURS = (7, 19)

# Bin edges for percentages and wind speeds.
PERCENT_BIN_EDGES = (20, 40, 60, 80)
WIND_BIN_EDGES = (2.5, 5.0, 7.5, 10.0)


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null. Finite values are kept, even if implausible."""
    double_columns = [name for name in MEASUREMENT_COLUMNS if SILVER[name] == "double"]
    return readings.withColumns(
        {name: finite_or_null(col(name)) for name in double_columns}
    )


def with_utc_date(readings: DataFrame) -> DataFrame:
    """Add the UTC date, year, month and day used to partition readings."""
    date = clock.utc_date(col("event_ts"))
    return readings.withColumns(
        {
            "event_date": date,
            "event_year": year(date),
            "event_month": month(date),
            "event_day": day(date),
        }
    )


def with_local_time(
    readings: DataFrame, daylight: tuple[int, int] = DAYLIGHT_HOURS
) -> DataFrame:
    """Add the UTC hour, local time and the daylight flag."""
    event_ts = col("event_ts")
    local_ts = clock.add_seconds(event_ts, col("timezone_off"))
    local_hour = clock.utc_hour(local_ts)
    return readings.withColumns(
        {
            "hour": clock.utc_hour(event_ts),
            "local_ts": local_ts,
            "local_hour": local_hour,
            "is_daylight": local_hour.between(*daylight).cast("int"),
        }
    )


def with_precipitation(readings: DataFrame) -> DataFrame:
    """Add hourly precipitation as the sum of rain and snow, treating nulls as 0."""
    precipitation = coalesce("rain_1h", lit(0.0)) + coalesce("snow_1h", lit(0.0))
    return readings.withColumn("precip_1h", precipitation)


def with_solar_potential(readings: DataFrame) -> DataFrame:
    """Add solar potential: the UV index, falling back to the clear-sky fraction in daylight."""
    uv_index = col("uv_index")
    use_cloud_proxy = uv_index.isNull() & (col("is_daylight") == 1)
    cloud_proxy = when(use_cloud_proxy, energy.clear_sky_fraction(col("clouds_pct")))
    cloud_proxy = cloud_proxy.otherwise(0.0)
    return readings.withColumns(
        {
            "solar_uv_proxy": uv_index,
            "solar_cloud_proxy": cloud_proxy,
            "solar_potential_raw": coalesce(uv_index, cloud_proxy),
        }
    )


def with_wind_power(readings: DataFrame, temp: str = "temp") -> DataFrame:
    """Add air density and usable wind power density."""
    density = energy.air_density(col("pressure"), col(temp))
    power = energy.usable_wind_power(col("air_density"), col("wind_speed"))
    return readings.withColumn("air_density", density).withColumn(
        "wind_power_wm2", power
    )


def with_bins(readings: DataFrame) -> DataFrame:
    """Add bin labels for cloud cover, wind speed and humidity."""
    return readings.withColumns(
        {
            "cloud_bin": bin_label(col("clouds_pct"), PERCENT_BIN_EDGES),
            "wind_bin": bin_label(col("wind_speed"), WIND_BIN_EDGES),
            "humidity_bin": bin_label(col("humidity"), PERCENT_BIN_EDGES),
        }
    )


def with_derived_measures(
    readings: DataFrame, daylight: tuple[int, int] = DAYLIGHT_HOURS
) -> DataFrame:
    """Add all derived silver columns except the date columns."""
    return (
        readings.transform(with_finite_measures)
        .transform(with_local_time, daylight)
        .transform(with_precipitation)
        .transform(with_solar_potential)
        .transform(with_wind_power)
        .transform(with_bins)
    )


def enrich(
    readings: DataFrame, daylight: tuple[int, int] = DAYLIGHT_HOURS
) -> DataFrame:
    """Add all derived silver columns. Spark prunes any that are unused downstream."""
    return with_derived_measures(with_utc_date(readings), daylight)
