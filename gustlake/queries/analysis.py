"""Site assessment and modelling queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gustlake.models.clipping import sigma_clip_temperatures
from gustlake.models.clusters import cluster_profiles
from gustlake.models.conditions import classify_conditions
from gustlake.models.forecast import forecast_scores
from gustlake.models.weibull import fit_weibull
from gustlake.operators import siting, yields
from gustlake.operators.scoring import score_hours
from gustlake.plans.summaries import read_wind_percentiles, summarise_wind
from gustlake.queries.gold import DAILY_SCORES
from gustlake.queries.stages import daily_rows, hourly_rows, report_metrics, silver_rows
from gustlake.schemas import SILVER_KEY
from gustlake.sources.scratch import new_scratch_path

FORECAST_FROM = dt.date(2025, 10, 10)


def site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities within each year, by score and by wind power."""
    return siting.site_ranking(hourly_rows(spark, data_dir))


def low_score_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days with a low combined solar and wind score."""
    return siting.low_score_spells(daily_rows(spark, data_dir))


def rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day averages of each city's daily score."""
    return siting.rolling_scores(daily_rows(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and mean power density per city, direction sector and speed bin."""
    return siting.wind_rose(silver_rows(spark, data_dir))


def score_by_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score in each cloud, wind and humidity bin with the city's baseline."""
    return siting.score_by_bins(score_hours(silver_rows(spark, data_dir)))


def solar_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily solar and wind scores per city."""
    return siting.solar_wind_correlation(daily_rows(spark, data_dir))


def local_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and temperatures by city and local date."""
    daily = siting.local_day_facts(hourly_rows(spark, data_dir))
    return daily.select(
        "city_name", "local_date", *DAILY_SCORES, "max_temp", "min_temp"
    )


def weighted_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's all-time hourly profile, weighting months by observation count."""
    return siting.weighted_hour_profile(hourly_rows(spark, data_dir))


def wind_turbine_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity factor and annual energy of a 3 MW turbine, per city and year."""
    return yields.turbine_yield(silver_rows(spark, data_dir))


def solar_irradiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily solar irradiation per city-month from latitude, season and cloud cover."""
    return yields.solar_irradiation(silver_rows(spark, data_dir))


def storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days of storage each city needs to meet constant demand from solar and wind."""
    return yields.required_storage(daily_rows(spark, data_dir))


def bounds_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wind power sketch per city-month and derive all-time percentiles from them."""
    path = new_scratch_path(spark, "summaries")
    summarise_wind(silver_rows(spark, data_dir), path)
    return read_wind_percentiles(spark, path)


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each city's wind speeds, for use in yield estimates."""
    return fit_weibull(silver_rows(spark, data_dir))


def temperature_spike_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics after iteratively sigma-clipping sensor spikes."""
    return sigma_clip_temperatures(silver_rows(spark, data_dir))


def city_profile_clusters(
    spark: SparkSession, data_dir: str, centres_path: str | None = None
) -> DataFrame:
    """Cluster cities by hourly score profile and write the cluster centres to Parquet."""
    clustering = cluster_profiles(weighted_hour_profile(spark, data_dir))
    centres_path = centres_path or new_scratch_path(spark, "cluster-centres")
    clustering.centres.write.parquet(centres_path)
    report_metrics(spark, "city_profile_clusters", centres_path=centres_path)
    return clustering.cities


def next_day_score_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = FORECAST_FROM
) -> DataFrame:
    """Forecast each city's next-day score from ``test_from`` onward, training on earlier days."""
    metrics = vars(forecast_scores(daily_rows(spark, data_dir), test_from)).copy()
    predictions = metrics.pop("predictions")
    report_metrics(spark, "next_day_score_forecast", **metrics)
    return predictions


def condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weather condition for unlabelled and held-out observations."""
    metrics = vars(classify_conditions(silver_rows(spark, data_dir))).copy()
    predictions = metrics.pop("predictions")
    report_metrics(spark, "condition_classifier", **metrics)
    return predictions.select(*SILVER_KEY, "weather_main", "predicted_main")
