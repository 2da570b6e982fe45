"""Analyses for site selection and storage sizing.

Window functions run over each city's daily rows, so the date range bounds the partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    desc,
    floor,
    least,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from gustlake.functions import clock
from gustlake.functions.keys import coalesce_unknown
from gustlake.functions.numeric import round_score
from gustlake.operators.answers import (
    compare_to_baseline,
    count_distinct_days,
    score_totals,
)
from gustlake.operators.ranking import with_preceding_weight
from gustlake.operators.star import daily_measures
from gustlake.sources.scratch import materialize

RANK_DECIMALS = 6
MIN_STDDEV = 1e-6
FACTOR_BINS = {"cloud": "cloud_bin", "wind": "wind_bin", "humidity": "humidity_bin"}


def _aggregate_pooled_means(
    hourly: DataFrame, group_col: str, mean_cols: dict[str, str]
) -> DataFrame:
    """Roll up monthly totals into row counts, distinct days and means per city and ``group_col``."""
    monthly_keys = dict.fromkeys(["city_name", group_col, "event_year", "event_month"])
    monthly = hourly.groupBy(*monthly_keys).agg(
        count("*").alias("row_count"),
        count_distinct_days().alias("obs_days"),
        *(F.sum(column).alias(f"{name}_sum") for name, column in mean_cols.items()),
        *(count(column).alias(f"{name}_count") for name, column in mean_cols.items()),
    )
    return monthly.groupBy("city_name", group_col).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("obs_days").alias("obs_days"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in mean_cols
        ),
    )


def weighted_hour_profile(hourly: DataFrame) -> DataFrame:
    """Compute each city's all-time profile by local hour, weighting observations equally."""
    mean_cols = {
        "solar_idx_mean": "solar_norm",
        "wind_idx_mean": "wind_norm",
        "rps_mean": "rps_hour",
        "wind_power_wm2_mean": "wind_power_wm2",
    }
    return _aggregate_pooled_means(hourly, "local_hour", mean_cols)


def site_ranking(hourly: DataFrame) -> DataFrame:
    """Rank all cities within each year, by score and by wind power. Ties share a rank."""
    mean_cols = {"rps_mean": "rps_hour", "wind_power_wm2_mean": "wind_power_wm2"}
    rank_metrics = {"score_rank": "rps_mean", "wind_rank": "wind_power_wm2_mean"}
    yearly = _aggregate_pooled_means(hourly, "event_year", mean_cols).withColumnRenamed(
        "event_year", "year"
    )
    rounded_metrics = {
        rank_col: F.round(metric, RANK_DECIMALS)
        for rank_col, metric in rank_metrics.items()
    }
    yearly = materialize(yearly.withColumns(rounded_metrics))

    unpivoted = yearly.unpivot("year", [*rank_metrics], "ranking", "level").dropna(
        subset="level"
    )
    tie_counts = unpivoted.groupBy("year", "ranking", "level").count()
    preceding_counts = with_preceding_weight(
        tie_counts, ["year", "ranking"], [desc("level")], col("count")
    )
    for rank_col in rank_metrics:
        rank = (col("ahead") + 1).cast("int").alias(rank_col)
        rank_lookup = preceding_counts.filter(col("ranking") == rank_col).select(
            "year", "level", rank
        )
        with_join_key = yearly.withColumnRenamed(rank_col, "level")
        yearly = with_join_key.join(rank_lookup, ["year", "level"], "left").drop(
            "level"
        )
    return yearly.select("city_name", "year", "obs_days", *mean_cols, *rank_metrics)


def low_score_spells(
    daily: DataFrame, threshold: float = 0.2, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive low-score days that storage would need to cover."""
    date = col("event_date")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = unix_date(date) - row_number().over(
        Window.partitionBy("city_name").orderBy(date)
    )
    return (
        daily.filter(round_score(col("rps_day")) < threshold)
        .withColumn("run", run_id)
        .groupBy("city_name", "run")
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("end_date"),
            count("*").alias("day_count"),
            avg("rps_day").alias("rps_mean"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def rolling_scores(
    daily: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute rolling mean daily scores over trailing calendar days. Missing days are skipped."""
    city_window = Window.partitionBy("city_name").orderBy("day_number")
    rolling_cols: list[Column] = []
    for days in window_days:
        rolling_window = city_window.rangeBetween(1 - days, Window.currentRow)
        rolling_cols.append(count("*").over(rolling_window).alias(f"days_{days}"))
        rolling_cols.append(avg("rps_day").over(rolling_window).alias(f"rps_{days}"))
    with_day_number = daily.withColumn("day_number", unix_date("event_date"))
    return with_day_number.select("city_name", "event_date", "rps_day", *rolling_cols)


def wind_rose(silver: DataFrame, num_sectors: int = 12) -> DataFrame:
    """Aggregate each city's wind by direction and speed bin. Sector 0 is centred on north."""
    sector_width = 360 / num_sectors
    sector = floor((col("wind_deg") + sector_width / 2) % 360 / sector_width).cast(
        "int"
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("city"))
    return (
        silver.filter((col("wind_speed") > 0) & col("wind_deg").between(0, 360))
        .groupBy("city", sector.alias("sector"), "wind_bin")
        .agg(
            count("*").alias("row_count"),
            avg("wind_power_wm2").alias("wind_power_wm2_mean"),
        )
        .withColumn("share", share)
        .select(
            "city", "sector", "wind_bin", "row_count", "share", "wind_power_wm2_mean"
        )
    )


def score_by_bins(scored: DataFrame) -> DataFrame:
    """Compare the score in each cloud, wind and humidity bin to the city's baseline."""
    # Pre-aggregate before unpivoting, since a city has at most 216 bin combinations.
    bin_cols = [
        coalesce_unknown(col(column)).alias(factor)
        for factor, column in FACTOR_BINS.items()
    ]
    totals = (
        scored.groupBy("city", *bin_cols)
        .agg(*score_totals())
        .unpivot(["city", "row_count", "rps_sum"], [*FACTOR_BINS], "factor", "bin")
        .groupBy("city", "factor", "bin")
        .agg(F.sum("row_count").alias("row_count"), F.sum("rps_sum").alias("rps_sum"))
    )
    return compare_to_baseline(totals, ["city", "factor"])


def solar_wind_correlation(daily: DataFrame) -> DataFrame:
    """Correlate daily solar and wind indices per city. Negative means they are complementary."""
    solar_std = col("solar_std")
    wind_std = col("wind_std")
    is_valid_sample = (col("day_count") >= 3) & (
        least(solar_std, wind_std) >= MIN_STDDEV
    )
    return (
        daily.filter(col("solar_idx_day").isNotNull())
        .groupBy("city_name")
        .agg(
            count("*").alias("day_count"),
            stddev_samp("solar_idx_day").alias("solar_std"),
            stddev_samp("wind_idx_day").alias("wind_std"),
            covar_samp("solar_idx_day", "wind_idx_day").alias("covariance"),
        )
        .withColumn(
            "correlation",
            when(is_valid_sample, col("covariance") / (solar_std * wind_std)),
        )
        .drop("covariance")
    )


def local_day_facts(hourly: DataFrame) -> DataFrame:
    """Aggregate the daily measures by each city's local date instead of the UTC date."""
    local_date = clock.utc_date(col("local_ts")).alias("local_date")
    return hourly.groupBy("city_name", local_date).agg(*daily_measures())
