"""Gold-layer business queries over the hourly and daily fact tables.

``city`` is the name of the column that identifies a city. Stored facts are aggregated by city key,
and city names are joined only onto the small result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    bit_count,
    col,
    day,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from gustlake.functions import clock
from gustlake.functions.numeric import round_score, bitset_agg, percent_change
from gustlake.operators.ranking import top_n_per_group
from gustlake.schemas import DAILY_MEASURES

TOP_DAYS = 5
BY_NAME = "city_name"


def city_month_columns(city: str = BY_NAME) -> list[Column]:
    """Return the city, UTC year and UTC month columns, aliased to their output names."""
    return [
        col(city),
        col("event_year").alias("year"),
        col("event_month").alias("month"),
    ]


def count_distinct_days() -> Column:
    """Count the distinct dates in a group. The group must fall within a single month."""
    return bit_count(bitset_agg(day("event_date"))).cast("bigint")


def _solar_measures() -> list[Column]:
    def when_daylight(value: Column | str) -> Column:
        return when(
            col("is_daylight") == 1, col(value) if isinstance(value, str) else value
        )

    return [
        avg(when_daylight("solar_norm")).alias("solar_idx_mean"),
        avg(when_daylight("clouds_pct")).alias("avg_clouds"),
        avg(when_daylight("precip_1h")).alias("precip_1h_mean"),
        bit_count(bitset_agg(when_daylight(day("event_date"))))
        .cast("bigint")
        .alias("obs_days"),
    ]


def _wind_measures() -> list[Column]:
    mean_power = avg("wind_power_wm2").alias("wind_power_wm2_mean")
    return [avg("wind_norm").alias("wind_idx_mean"), mean_power]


def solar_hour_by_month(hourly: DataFrame, city: str = BY_NAME) -> DataFrame:
    """Aggregate solar potential by city, month and local hour, for daylight hours only."""
    daylight = hourly.filter(col("is_daylight") == 1)
    return daylight.groupBy(*city_month_columns(city), "local_hour").agg(
        *_solar_measures()
    )


def wind_hour_by_month(hourly: DataFrame, city: str = BY_NAME) -> DataFrame:
    """Aggregate wind potential by city, month and local hour, including night hours."""
    return hourly.groupBy(*city_month_columns(city), "local_hour").agg(
        *_wind_measures()
    )


def hourly_solar_wind_profiles(hourly: DataFrame, city: str = BY_NAME) -> DataFrame:
    """Compute the solar and wind profiles in one pass. The solar measures are null at night."""
    return hourly.groupBy(*city_month_columns(city), "local_hour").agg(
        *_solar_measures(), *_wind_measures()
    )


def daily_temperatures(hourly: DataFrame) -> DataFrame:
    """Return the maximum and minimum temperature per city-day. The input need not be scored."""
    return hourly.groupBy(*city_month_columns(), col("event_date").alias("date")).agg(
        F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp")
    )


def score_totals() -> list[Column]:
    """Return the aggregate expressions required by :func:`compare_to_baseline`."""
    return [F.count("*").alias("row_count"), F.sum("rps_hour").alias("rps_sum")]


def compare_to_baseline(totals: DataFrame, baseline_keys: Sequence[str]) -> DataFrame:
    """Compare each group's mean score to the mean of its ``baseline_keys`` partition.

    The baseline is rolled up from the group totals, which avoids a second scan of the facts.
    """
    baseline_window = Window.partitionBy(*baseline_keys)
    means = {
        "rps_mean": col("rps_sum") / col("row_count"),
        "rps_baseline": F.sum("rps_sum").over(baseline_window)
        / F.sum("row_count").over(baseline_window),
    }
    delta = percent_change(col("rps_mean"), col("rps_baseline"))
    return totals.withColumns(means).withColumn("rps_delta_pct", delta).drop("rps_sum")


def score_by_condition(hourly: DataFrame, city: str = BY_NAME) -> DataFrame:
    """Compare the mean score for each weather condition to the city's monthly baseline."""
    totals = hourly.groupBy(*city_month_columns(city), "weather_main").agg(
        *score_totals()
    )
    return compare_to_baseline(totals, [city, "year", "month"]).drop("row_count")


def every_day_vs_last_year(daily: DataFrame, city: str = BY_NAME) -> DataFrame:
    """Compute the year-over-year score comparison for every city-day.

    The prior-year date key is lower by 10,000 (10,001 for a leap day), so a window over the city's
    calendar month can look it up. This avoids a self-join, which would compute the facts twice.
    """
    month_window = Window.partitionBy(city, "event_month").orderBy("date_key")

    def score_at_offset(key_offset: int) -> Column:
        return F.max("rps_day").over(month_window.rangeBetween(key_offset, key_offset))

    is_leap_day = col("date_key") % 10_000 == 229
    today = col("rps_today")
    last_year = col("rps_last_year")
    return daily.select(
        city,
        col("event_date").alias("date"),
        clock.year_earlier(col("event_date")).alias("last_year_date"),
        col("rps_day").alias("rps_today"),
        when(is_leap_day, score_at_offset(-10_001))
        .otherwise(score_at_offset(-10_000))
        .alias("rps_last_year"),
    ).withColumns(
        {"diff_abs": today - last_year, "diff_pct": percent_change(today, last_year)}
    )


def day_vs_last_year(
    daily: DataFrame, compare_date: dt.date | None = None, city: str = BY_NAME
) -> DataFrame:
    """Compare one date (default: the latest) year over year. Scans only two month partitions."""
    date = lit(compare_date or daily.agg(F.max("event_date")).first()[0]).cast("date")
    comparison_days = daily.filter(
        col("event_year").between(F.year(date) - 1, F.year(date))
        & (col("event_month") == F.month(date))
        & col("event_date").isin(date, clock.year_earlier(date))
    )
    comparison = every_day_vs_last_year(comparison_days, city)
    return comparison.filter(col("date") == date).drop("last_year_date")


def _rank_days(daily: DataFrame, order: Column, count: int, city: str) -> DataFrame:
    """Return the top ``count`` days per city-month by ``order``, breaking ties by earliest date."""
    _, year, month = city_month_columns(city)
    date = col("event_date")
    days = daily.select(
        city, date.alias("date"), year, month, day(date).alias("day"), *DAILY_MEASURES
    )
    return top_n_per_group(days, [city, "year", "month"], [order, "date"], count)


def best_days(
    daily: DataFrame, count: int = TOP_DAYS, city: str = BY_NAME
) -> DataFrame:
    """Return the highest-scoring days per city-month."""
    return _rank_days(daily, round_score(col("rps_day")).desc(), count, city)


def worst_days(
    daily: DataFrame, count: int = TOP_DAYS, city: str = BY_NAME
) -> DataFrame:
    """Return the lowest-scoring days per city-month."""
    return _rank_days(daily, round_score(col("rps_day")).asc(), count, city)


def best_and_worst_days(daily: DataFrame, count: int = TOP_DAYS) -> DataFrame:
    """Return the best and worst days in one pass, labelled by ``type``. A day may be in both."""
    month_window = Window.partitionBy(BY_NAME, "event_year", "event_month")
    score = round_score(col("rps_day"))
    ranked = daily.withColumns(
        {
            "best": row_number().over(month_window.orderBy(score.desc(), "event_date")),
            "worst": row_number().over(month_window.orderBy(score.asc(), "event_date")),
        }
    )
    labels = array(*(when(col(label) <= count, label) for label in ("best", "worst")))
    return ranked.select(*daily.columns, explode(array_compact(labels)).alias("type"))


def hottest_days(
    daily: DataFrame, count: int = TOP_DAYS, city: str = BY_NAME
) -> DataFrame:
    """Return the hottest days per city-month. Null temperatures rank last."""
    return _rank_days(daily, desc_nulls_last("max_temp"), count, city)


def coldest_days(
    daily: DataFrame, count: int = TOP_DAYS, city: str = BY_NAME
) -> DataFrame:
    """Return the coldest days per city-month. Null temperatures rank last."""
    return _rank_days(daily, asc_nulls_last("min_temp"), count, city)
