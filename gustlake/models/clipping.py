"""Monthly temperature statistics after sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, stddev_samp

from gustlake.operators.iteration import iterate_until_converged

GROUP = ("city", "year", "month")
BOUND_TOLERANCE = 1e-9


def sigma_clip_temperatures(silver: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Iteratively remove temperature outliers per city-month and summarize the remaining values.

    The retained values always form a contiguous range, so removed values need not be tracked. Each
    iteration is one aggregation over the unconverged months, using only their previous statistics.
    """
    if num_stddevs < 1:
        raise ValueError("with less than one standard deviation no value might be left")
    temps = silver.filter(col("temp").isNotNull()).select(
        "city",
        col("event_year").alias("year"),
        col("event_month").alias("month"),
        "temp",
    )
    statistics = [
        count("*").alias("kept_count"),
        avg("temp").alias("mean_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        (num_stddevs * coalesce(stddev_samp("temp"), lit(0.0)) + BOUND_TOLERANCE).alias(
            "reach"
        ),
    ]
    mean = col("mean_temp")
    max_deviation = col("reach")
    min_temp = col("min_temp")
    max_temp = col("max_temp")

    def clip_outliers(readings: DataFrame) -> DataFrame:
        temp = col("temp")
        inliers = readings.filter(
            temp.between(min_temp, max_temp) & (F.abs(temp - mean) <= max_deviation)
        )
        iteration = (col("rounds") + 1).alias("rounds")
        return inliers.groupBy(*GROUP, "value_count", iteration).agg(*statistics)

    unclipped_stats = temps.groupBy(*GROUP).agg(*statistics)
    initial_state = unclipped_stats.withColumns(
        {"value_count": col("kept_count"), "rounds": lit(0)}
    )
    has_outlier = (min_temp < max_temp) & (
        greatest(max_temp - mean, mean - min_temp) > max_deviation
    )
    return iterate_until_converged(
        temps, initial_state, GROUP, clip_outliers, is_open=has_outlier
    ).select(
        *GROUP,
        "kept_count",
        (col("value_count") - col("kept_count")).alias("removed_count"),
        "rounds",
        mean,
        min_temp,
        max_temp,
    )
