"""Build the star schema: three dimensions, plus hourly and daily fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    day,
    explode,
    format_string,
    lit,
    make_date,
    max_by,
    month,
    raise_error,
    sequence,
    unix_micros,
    when,
    year,
)

from gustlake.functions import keys
from gustlake.functions.numeric import bitset_agg
from gustlake.operators.joins import join_lookup
from gustlake.operators.percentiles import PartitioningHints
from gustlake.operators.scoring import Scoring, score_hours

# The smallest normalised value that exceeds 0.6 after rounding to nine decimals.
STRONG_NORM_THRESHOLD = 0.6000000005


def date_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per UTC date with readings, including its key and date parts."""
    date = col("date")
    return (
        silver.select(col("event_date").alias("date"))
        .distinct()
        .select(
            keys.date_key(date).alias("date_key"),
            date,
            year(date).alias("year"),
            month(date).alias("month"),
            day(date).alias("day"),
        )
    )


def _latest_position(ts_alias: str) -> list[Column]:
    position_ts = when(col("lat").isNotNull() & col("lon").isNotNull(), col("event_ts"))
    coordinates = (max_by(axis, position_ts).alias(axis) for axis in ("lat", "lon"))
    return [*coordinates, F.max(position_ts).alias(ts_alias)]


def city_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per city with its latest complete coordinates, as of ``position_ts``."""
    cities = silver.groupBy(col("city").alias("city_name")).agg(
        *_latest_position("position_ts")
    )
    return cities.select(keys.city_key(col("city_name")).alias("city_key"), "*")


def summarise_silver(silver: DataFrame) -> DataFrame:
    """Summarise silver per city-month and condition.

    Each row has the ``count``, a ``days`` bitset, the latest coordinates and the ``newest`` load
    time. One scan of silver is then enough to plan a gold run and build its dimensions.
    """
    return silver.groupBy(
        "city", "event_year", "event_month", "weather_main", "weather_desc"
    ).agg(
        count("*").alias("count"),
        bitset_agg(day("event_date")).alias("days"),
        unix_micros(F.max("etl_run_ts")).alias("newest"),
        *_latest_position("event_ts"),
    )


def dates_from_summary(summary: DataFrame) -> DataFrame:
    """Return each distinct ``event_date`` encoded in a :func:`summarise_silver` result."""
    months = summary.groupBy("event_year", "event_month").agg(
        bit_or("days").alias("days")
    )
    days = months.withColumn("day", explode(sequence(lit(1), lit(31))))
    date = make_date("event_year", "event_month", "day").alias("event_date")
    return days.filter(bit_get("days", "day") == 1).select(date)


def _conditions_or_unknown() -> dict[str, Column]:
    return {
        name: keys.coalesce_unknown(col(name))
        for name in ("weather_main", "weather_desc")
    }


def _weather_key() -> Column:
    return keys.weather_key(col("weather_main"), col("weather_desc"))


def condition_dimension(silver: DataFrame) -> DataFrame:
    """Build one keyed row per condition and description, using 'Unknown' for missing values."""
    conditions = silver.withColumns(_conditions_or_unknown()).select(
        "weather_main", "weather_desc"
    )
    return conditions.distinct().select(_weather_key().alias("weather_key"), "*")


def assert_unique_key(dimension: DataFrame, key: str) -> DataFrame:
    """Fail the job in the unlikely event of a hash key collision between dimension rows."""
    is_duplicate = count("*").over(Window.partitionBy(key)) > 1
    collision_error = raise_error(format_string(f"two members share the {key} %s", key))
    return dimension.withColumn(
        key, when(is_duplicate, collision_error).otherwise(col(key))
    )


def hourly_facts(
    silver: DataFrame,
    scoring: Scoring = Scoring(),
    partitioning: PartitioningHints = PartitioningHints(),
) -> DataFrame:
    """Score the readings and add dimension surrogate keys alongside the natural keys."""
    city = col("city")
    return score_hours(silver, scoring, partitioning).withColumns(
        {
            "city_name": city,
            "city_key": keys.city_key(city),
            "date_key": keys.date_key(col("event_date")),
            "weather_key": _weather_key(),
            **_conditions_or_unknown(),
        }
    )


def daily_measures() -> list[Column]:
    """Return the twelve daily aggregate expressions over hourly facts, weighting rows equally."""
    is_daylight = col("is_daylight") == 1

    def fraction_above_threshold(norm_col: str) -> Column:
        return avg((col(norm_col) >= STRONG_NORM_THRESHOLD).cast("double"))

    return [
        count("*").alias("hours_observed"),
        avg(when(is_daylight, col("solar_norm"))).alias("solar_idx_day"),
        avg("wind_norm").alias("wind_idx_day"),
        avg("rps_hour").alias("rps_day"),
        F.sum("precip_1h").alias("precip_1d_sum"),
        count_if(is_daylight).alias("hours_daylight"),
        avg("clouds_pct").alias("avg_clouds"),
        avg("humidity").alias("avg_humidity"),
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        fraction_above_threshold("solar_norm").alias("pct_sunny_hours"),
        fraction_above_threshold("wind_norm").alias("pct_windy_hours"),
    ]


def daily_facts(hourly: DataFrame, city_col: str = "city_name") -> DataFrame:
    """Aggregate hourly facts by UTC date and ``city_col``, which may be a name or key column."""
    # Including the month in the grouping keys avoids a second shuffle right after scoring.
    daily = hourly.groupBy(city_col, "event_year", "event_month", "event_date").agg(
        *daily_measures()
    )
    return daily.withColumn("date_key", keys.date_key(col("event_date")))


def with_city_names(totals: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Join city names to daily or monthly rows. The date range bounds rows per key, so no skew."""
    return totals.join(dim_city.select("city_key", "city_name"), "city_key", "left")


def join_dimension(hourly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join hourly facts to a stored dimension, using its first column as the join key."""
    return join_lookup(hourly, dimension, dimension.columns[:1])


def short_key_collisions(cities: DataFrame) -> DataFrame:
    """Return each distinct ``city``, its six-digit key and the number of cities sharing it."""
    return (
        cities.select(col("city").alias("city_name"))
        .distinct()
        .withColumn("short_key", keys.short_key(col("city_name")))
        .withColumn("cities_sharing", count("*").over(Window.partitionBy("short_key")))
    )
