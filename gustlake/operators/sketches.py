"""Approximate metrics from mergeable sketches, for data too large to rank or count exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    xxhash64,
)

from gustlake.functions import clock
from gustlake.schemas import Schema

# A KLL sketch of this size takes about 25 KB, with a maximum rank error of about 0.3%.
KLL_SIZE = 1024
# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
DELAY_ACCURACY = 1000
WIND_PERCENTS = (5, 50, 95)

WIND_SUMMARY_SCHEMA: Schema = {
    "city": "string",
    "event_year": "int",
    "event_month": "int",
    "value_count": "bigint",
    "sketch": "binary",
}


def monthly_wind_summaries(silver: DataFrame) -> DataFrame:
    """Build one KLL sketch of wind power per city and month."""
    return silver.groupBy("city", "event_year", "event_month").agg(
        count("wind_power_wm2").alias("value_count"),
        kll_sketch_agg_double("wind_power_wm2", KLL_SIZE).alias("sketch"),
    )


def wind_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate each city's wind power percentiles by merging its non-empty monthly sketches."""
    estimates = {
        f"wind_p{percent}": kll_sketch_get_quantile_double("sketch", lit(percent / 100))
        for percent in WIND_PERCENTS
    }
    non_empty = summaries.filter(col("value_count") > 0)
    merged = non_empty.groupBy("city").agg(
        count("*").alias("month_count"),
        F.sum("value_count").alias("value_count"),
        kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )
    return merged.withColumns(estimates).drop("sketch")


def feed_health(messages: DataFrame) -> DataFrame:
    """Summarise valid messages, distinct cities and readings, and delay per arrival date."""

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K))

    delay = clock.seconds_between(col("event_ts"), col("received_at"))
    delay_percentiles = percentile_approx(delay, [0.5, 0.95], DELAY_ACCURACY)
    return messages.groupBy(
        clock.utc_date(col("received_at")).alias("received_date")
    ).agg(
        count("*").alias("message_count"),
        estimate_distinct("city").alias("city_count"),
        estimate_distinct("city", "event_ts").alias("reading_count"),
        delay_percentiles[0].alias("delay_p50"),
        delay_percentiles[1].alias("delay_p95"),
    )
