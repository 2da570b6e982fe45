"""Estimate energy yield and storage requirements for each city.

Scores are normalised per city, so the windiest hour at a low-wind site scores as high as at a
high-wind site. These yields are in physical units and are comparable across cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    min_by,
    month,
    struct,
    when,
    year,
)

from gustlake.functions import energy, sun
from gustlake.functions.numeric import MIN_BASELINE, round_score
from gustlake.operators.quality import VALID_RANGES

HOURS_PER_YEAR = 8766


def _is_in_valid_range(measure: str) -> Column:
    return col(measure).between(*VALID_RANGES[measure])


def turbine_yield(
    silver: DataFrame, turbine: energy.Turbine = energy.Turbine()
) -> DataFrame:
    """Estimate the turbine's capacity factor and annualised energy output per city and year.

    Observed days are weighted equally. Readings without a valid wind speed are excluded. Standard
    air density is used when temperature or pressure is missing or out of range.
    """
    has_valid_density = _is_in_valid_range("temp") & _is_in_valid_range("pressure")
    density = when(has_valid_density, col("air_density")).otherwise(
        energy.STANDARD_DENSITY
    )
    hub_speed = turbine.hub_speed(col("wind_speed"))
    return (
        silver.filter(_is_in_valid_range("wind_speed"))
        .select(
            "city", "event_date", hub_speed.alias("speed"), density.alias("density")
        )
        .groupBy("city", "event_date")
        .agg(
            avg("speed").alias("speed"),
            avg(turbine.load(col("speed"), col("density"))).alias("load"),
        )
        .groupBy("city", year("event_date").alias("year"))
        .agg(
            count("*").alias("obs_days"),
            avg("speed").alias("hub_speed_mean"),
            avg("load").alias("capacity_factor"),
            (avg("load") * turbine.rated_mw * HOURS_PER_YEAR).alias("annual_mwh"),
        )
    )


def solar_irradiation(silver: DataFrame) -> DataFrame:
    """Estimate mean day length and daily horizontal irradiation per city and month.

    A day is included if it has a daylight reading with a valid latitude and cloud cover.
    """
    date, lat = col("event_date"), col("lat")
    irradiation = sun.daily_irradiation(
        lat, date, energy.clear_sky_fraction(col("clouds_pct"))
    )
    return (
        silver.filter((col("is_daylight") == 1) & lat.between(-90, 90))
        .filter(_is_in_valid_range("clouds_pct"))
        .groupBy("city", date)
        .agg(avg(lat).alias("lat"), avg("clouds_pct").alias("clouds_pct"))
        .groupBy("city", year(date).alias("year"), month(date).alias("month"))
        .agg(
            count("*").alias("obs_days"),
            avg(sun.day_length(lat, date)).alias("day_length_hours"),
            avg(irradiation).alias("kwh_per_m2_day"),
        )
    )


def required_storage(daily: DataFrame, demand_ratio: float = 0.8) -> DataFrame:
    """Compute the storage each city needs to meet a constant demand on every observed day.

    Supply is the daily score, and demand is ``demand_ratio`` times its mean. Storage starts full,
    and its capacity is the maximum cumulative shortfall in days of demand. ``emptiest_date`` is the
    first date of that maximum, or null if there was no shortfall. Unobserved days are skipped.
    """
    if demand_ratio <= 0:
        raise ValueError(f"the demand share must be above 0, got {demand_ratio}")
    city_window = Window.partitionBy("city_name")
    cumulative_window = city_window.orderBy("event_date")
    demand = col("demand")
    balance = col("balance")
    shortfall = col("shortfall")
    rounded_shortfall = round_score(shortfall)
    shortfall_sort_key = when(
        rounded_shortfall > 0, struct(-rounded_shortfall, "event_date")
    )
    return (
        daily.withColumn("demand", demand_ratio * avg("rps_day").over(city_window))
        .withColumn("balance", F.sum(col("rps_day") - demand).over(cumulative_window))
        .withColumn(
            "shortfall",
            greatest(F.max(balance).over(cumulative_window), lit(0.0)) - balance,
        )
        .groupBy("city_name")
        .agg(
            count("*").alias("day_count"),
            F.max(demand).alias("daily_demand"),
            F.max(when(demand >= MIN_BASELINE, shortfall / demand)).alias(
                "storage_days"
            ),
            min_by("event_date", shortfall_sort_key).alias("emptiest_date"),
        )
    )
