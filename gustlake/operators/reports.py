"""Build the datasets for charts and summaries from the gold answer tables.

These are unweighted means of the gold means, so sparse and complete months have equal weight. For
profiles that weight every observation equally, see ``siting.weighted_hour_profile``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    make_date,
    row_number,
    stddev_samp,
    when,
)

from gustlake.functions import clock
from gustlake.functions.numeric import round_score
from gustlake.operators.ranking import top_n_per_group
from gustlake.schemas import CITY_MONTH

TOP_N_EXTREME_DAYS = 5


def union_with_label(label_col: str, **tables: DataFrame) -> DataFrame:
    """Union the tables with each table's name in a leading column. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def column_names(cities: Sequence[str]) -> dict[str, str]:
    """Map each city to a lower-case column name, appending underscores to resolve collisions."""
    names: dict[str, str] = {}
    for city in dict.fromkeys(cities):
        name = re.sub(r"\W+", "_", city.lower()).strip("_") or "city"
        while name == "local_hour" or name in names.values():
            name += "_"
        names[city] = name
    return names


def _pivot_by_city(
    df: DataFrame, cities: Sequence[str], suffixes: dict[str, str]
) -> DataFrame:
    """Pivot to one row per local hour, with a column per city and entry in ``suffixes``."""
    if not cities:
        return df.select("local_hour").limit(0)
    agg_exprs = [
        avg(when(col("city_name") == city, col(column))).alias(name + suffix)
        for city, name in column_names(cities).items()
        for column, suffix in suffixes.items()
    ]
    return (
        df.filter(col("city_name").isin(*cities)).groupBy("local_hour").agg(*agg_exprs)
    )


def _year_month() -> Column:
    return clock.year_month_label(col("year"), col("month")).alias("year_month")


def _means(*names: str) -> list[Column]:
    return [avg(name).alias(name) for name in names]


def solar_month_pivot(
    solar: DataFrame, cities: Sequence[str], year: int, month: int
) -> DataFrame:
    """Pivot one month's hourly solar profiles to one column per city."""
    month_df = solar.filter((col("year") == year) & (col("month") == month))
    return _pivot_by_city(month_df, cities, {"solar_idx_mean": ""})


def solar_hour_band(solar: DataFrame) -> DataFrame:
    """Compute each city's solar profile, with a band of one standard deviation across months."""
    mean = col("solar_mean")
    stddev = col("solar_std")
    return (
        solar.groupBy("city_name", "local_hour")
        .agg(
            count("*").alias("months"),
            avg("solar_idx_mean").alias("solar_mean"),
            stddev_samp("solar_idx_mean").alias("solar_std"),
        )
        .withColumns({"band_lo": mean - stddev, "band_hi": mean + stddev})
    )


def solar_band_pivot(solar: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Pivot the all-time hourly solar mean and standard deviation to two columns per city."""
    suffixes = {"solar_mean": "_mean", "solar_std": "_std"}
    return _pivot_by_city(solar_hour_band(solar), cities, suffixes)


def solar_monthly_mean(solar: DataFrame) -> DataFrame:
    """Average the solar index per city and month, weighting local hours equally."""
    monthly = solar.groupBy(*CITY_MONTH).agg(*_means("solar_idx_mean"))
    return monthly.select(*CITY_MONTH, _year_month(), "solar_idx_mean")


def wind_hour_profile(wind: DataFrame) -> DataFrame:
    """Average the wind index and power per city and local hour, across all months."""
    means = _means("wind_idx_mean", "wind_power_wm2_mean")
    return wind.groupBy("city_name", "local_hour").agg(*means)


def wind_monthly_mean(wind: DataFrame) -> DataFrame:
    """Average the wind index and power per city and month, weighting local hours equally."""
    month_start = make_date("year", "month", lit(1)).alias("month_start")
    means = _means("wind_idx_mean", "wind_power_wm2_mean")
    return wind.groupBy(*CITY_MONTH, month_start).agg(*means)


def peak_hours(monthly_profiles: DataFrame) -> DataFrame:
    """Find each city's peak local hour for solar index and wind power. Ties go to the earliest.

    ``monthly_profiles`` may hold the two measures in the same rows or in separate rows.
    """
    profiles = (
        monthly_profiles.groupBy("city_name", col("local_hour").alias("peak_hour"))
        .agg(
            avg("solar_idx_mean").alias("solar"),
            avg("wind_power_wm2_mean").alias("wind"),
        )
        .unpivot(["city_name", "peak_hour"], ["solar", "wind"], "measure", "peak_value")
        .dropna(subset="peak_value")
    )
    order_by = [round_score(col("peak_value")).desc(), "peak_hour"]
    peaks = top_n_per_group(profiles, ["city_name", "measure"], order_by, 1)
    return peaks.select("city_name", "measure", "peak_hour", "peak_value")


def score_delta_monthly(by_condition: DataFrame) -> DataFrame:
    """Average the conditions' percentage deviation from the baseline per city and month."""
    return by_condition.groupBy("city_name", _year_month()).agg(
        *_means("rps_delta_pct")
    )


def best_worst_summary(ranked: DataFrame) -> DataFrame:
    """Compute the day count and mean score per city and ``type`` ('best' or 'worst')."""
    return ranked.groupBy("city_name", "type").agg(
        count("*").alias("day_count"), *_means("rps_day")
    )


def record_temperature_days(
    hot_days: DataFrame, cold_days: DataFrame, n: int = TOP_N_EXTREME_DAYS
) -> DataFrame:
    """Return the ``n`` hottest and coldest city-days. Inputs must include each month's top ``n``."""
    order_by = [desc("severity"), "date", "city_name"]

    def get_top_days(days: DataFrame, column: str, sign: int) -> DataFrame:
        temperatures = days.select(
            "city_name", "date", "year", "month", col(column).alias("temp")
        )
        with_severity = temperatures.dropna(subset="temp").withColumn(
            "severity", sign * col("temp")
        )
        return with_severity.orderBy(*order_by).limit(n)

    extremes = union_with_label(
        "type",
        hot=get_top_days(hot_days, "max_temp", 1),
        cold=get_top_days(cold_days, "min_temp", -1),
    )
    position = (
        row_number()
        .over(Window.partitionBy("type").orderBy(*order_by))
        .alias("position")
    )
    return extremes.select(
        "type", position, "city_name", "date", "year", "month", "temp"
    )


def monthly_temperature_extremes(days: DataFrame) -> DataFrame:
    """Return a 'hot' row (max temperature) and a 'cold' row (min temperature) per city-month."""
    is_hot = col("type") == "hot"
    return (
        days.groupBy(*CITY_MONTH)
        .agg(F.max("max_temp").alias("highest"), F.min("min_temp").alias("lowest"))
        .withColumn("type", explode(lit(["hot", "cold"])))
        .select(
            *CITY_MONTH,
            "type",
            when(is_hot, col("highest")).alias("max_temp"),
            when(~is_hot, col("lowest")).alias("min_temp"),
        )
    )
