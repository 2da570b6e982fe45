"""Check fitted models against brute-force references, model invariants and holdout data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from gustlake.models.clipping import sigma_clip_temperatures
from gustlake.models.clusters import cluster_profiles
from gustlake.models.conditions import classify_conditions
from gustlake.models.forecast import forecast_scores
from gustlake.models.weibull import fit_weibull
from gustlake.queries.analysis import FORECAST_FROM
from gustlake.queries.stages import daily_rows, silver_rows
from gustlake.sources.scratch import materialize
from tests.building import at, make_observation, make_silver_df
from tests.comparing import assert_rows_equal


def make_time_series(spark, column: str, values_by_city: dict[str, list]):
    start = at("2025-10-01")
    rows = [
        make_observation(name, start + dt.timedelta(seconds=n), **{column: value})
        for name, values in values_by_city.items()
        for n, value in enumerate(values)
    ]
    return make_silver_df(spark, rows)


def fit_weibull_by_bisection(speeds: list[float]) -> tuple[float, float]:
    log_speeds = np.log(speeds) - np.log(max(speeds))
    low, high = 1e-6, 1e12
    for _ in range(200):
        shape = (low * high) ** 0.5
        weights = np.exp(shape * log_speeds)
        if np.average(log_speeds, weights=weights) - 1 / shape < log_speeds.mean():
            low = shape
        else:
            high = shape
    return shape, float(max(speeds) * weights.mean() ** (1 / shape))


def test_weibull_fit_matches_bisection(spark):
    rng = random.Random(6)
    typical_speeds = [round(rng.weibullvariate(6, 2), 1) + 0.1 for _ in range(2000)]
    eligible = {
        "usual": typical_speeds,
        "doubled": [2 * speed for speed in typical_speeds],
        "gusty": [rng.weibullvariate(3, 0.4) for _ in range(30)],
        "one spike": [*typical_speeds, 9999.0],
        "stuck but one higher": [4.2] * 500 + [4.21],
        "stuck but one lower": [4.2] * 500 + [4.19],
        "stuck but one far lower": [4.2] * 40 + [0.01],
        "two levels": [0.01] * 300 + [80.0] * 3,
        "astronomic": [10.0**exponent for exponent in range(-150, 150, 10)],
    }
    excluded = {
        "stuck": [3.3] * 50,
        "few": [*typical_speeds[:29], 0.0, -1.0, None, float("nan")],
    }
    expected = [
        (name, len(eligible[name]), *fit_weibull_by_bisection(eligible[name]))
        for name in eligible
    ]
    assert_rows_equal(
        fit_weibull(make_time_series(spark, "wind_speed", eligible | excluded)),
        expected,
    )


def test_sigma_clipping_removes_masked_outliers_in_later_iterations(spark):
    inliers = [10.0, 11.0, 12.0] * 20
    temps_by_city = {
        "nested": [*inliers, 1e30, -1e6, 3000.0, 40.0, None],
        "lone": [5.0],
        "stuck": [0.1] * 99,
    }
    assert_rows_equal(
        sigma_clip_temperatures(make_time_series(spark, "temp", temps_by_city)).drop(
            "year", "month"
        ),
        [
            ("nested", 60, 4, 4, 11.0, 10.0, 12.0),
            ("lone", 1, 0, 0, 5.0, 5.0, 5.0),
            ("stuck", 99, 0, 0, 0.1, 0.1, 0.1),
        ],
    )


@pytest.mark.parametrize(("cities", "noise"), [(120, 0.1), (3, 0.1), (12, 0.0)])
def test_clustering_converges_and_is_no_worse_than_quintile_baseline(
    spark, cities, noise
):
    rng = np.random.default_rng(7)
    profiles = rng.random((3, 24))[np.arange(cities) % 3] + rng.normal(
        0, noise, (cities, 24)
    )
    rows = [
        (f"{n:03}", hour, float(score)) for (n, hour), score in np.ndenumerate(profiles)
    ]
    rows += [("lacks an hour", hour, 0.5) for hour in range(23)]
    df = spark.createDataFrame(
        rows, "city_name string, local_hour int, rps_mean double"
    )

    clustering = cluster_profiles(df)
    assignments = clustering.cities.orderBy("city_name").collect()
    labels = np.array([row.cluster for row in assignments])

    def centroid_distances(cluster_ids: np.ndarray) -> np.ndarray:
        assigned_centroids = np.array(
            [profiles[cluster_ids == cluster].mean(axis=0) for cluster in cluster_ids]
        )
        return np.linalg.norm(profiles - assigned_centroids, axis=1)

    assert len(assignments) == cities and set(labels) <= set(range(5))
    assert [row.distance for row in assignments] == pytest.approx(
        centroid_distances(labels), abs=1e-9
    )
    quintiles = 5 * profiles.mean(axis=1).argsort(kind="stable").argsort() // cities
    assert (centroid_distances(labels) ** 2).sum() <= (
        centroid_distances(quintiles) ** 2
    ).sum() + 1e-9
    centroids = {int(label): profiles[labels == label].mean(axis=0) for label in labels}
    for centroid in centroids.values():
        assert (
            centroid_distances(labels) - np.linalg.norm(profiles - centroid, axis=1)
        ).max() <= 0.01
    expected = [
        (label, *entry)
        for label in centroids
        for entry in enumerate(centroids[label].tolist())
    ]
    assert_rows_equal(clustering.centres, expected)


def test_forecast_outperforms_both_baselines(spark, data_root):
    forecast = forecast_scores(
        daily_rows(spark, str(data_root / "sf0.1")), FORECAST_FROM
    )
    predictions = forecast.predictions.toPandas()
    assert predictions.rps_predicted.between(0, 1).all()
    rmse = ((predictions.rps_predicted - predictions.rps_day) ** 2).mean() ** 0.5
    assert forecast.model_error == pytest.approx(rmse)
    assert rmse < min(forecast.previous_day_error, forecast.training_mean_error)


def test_forecast_does_not_leak_same_day_or_future_data(spark, small_dir):
    daily_df = materialize(daily_rows(spark, small_dir))
    cutoff = lit(dt.date(2025, 10, 15))
    overrides = {
        name: when(col("event_date") < cutoff, col(name)).otherwise(1)
        for name in ("rps_day", "wind_idx_day", "solar_idx_day", "hours_observed")
    }
    original_df, perturbed_df = (
        forecast_scores(df, FORECAST_FROM).predictions.where(
            col("event_date") <= cutoff
        )
        for df in (daily_df, daily_df.withColumns(overrides))
    )
    assert not original_df.isEmpty()
    assert_rows_equal(original_df.drop("rps_day"), perturbed_df.drop("rps_day"))


@pytest.mark.parametrize("first_day", [9, 8, 7])
def test_forecast_handles_minimal_training_data(spark, first_day):
    scores = {7: 0.3, 8: 0.3, 9: 0.9, 10: 0.1, 11: 0.5, 13: 0.2}
    rows = [
        ("A", dt.date(2025, 10, n), x, x, 24)
        for n, x in scores.items()
        if n >= first_day
    ]
    columns = ["city_name", "event_date", "rps_day", "wind_idx_day", "hours_observed"]
    daily_df = spark.createDataFrame(rows, columns)
    predictions = forecast_scores(daily_df, FORECAST_FROM).predictions.collect()
    assert sorted(row.event_date.day for row in predictions) == [10, 11]
    assert all(0 <= row.rps_predicted <= 1 for row in predictions)
    if first_day == 9:
        assert all(row.rps_predicted == row.rps_previous for row in predictions)


def test_classifier_outperforms_baseline_without_label_leakage(spark, small_dir):
    silver_df = silver_rows(spark, small_dir)
    result = classify_conditions(silver_df)
    assert result.accuracy > result.commonest_label_accuracy + 0.1

    masked_label = when(col("event_day") % 5 != 0, col("weather_main"))
    masked_result = classify_conditions(
        silver_df.withColumn("weather_main", masked_label)
    )
    columns = ("city", "event_ts", "predicted_main")
    assert_rows_equal(
        masked_result.predictions.select(*columns), result.predictions.select(*columns)
    )


def test_classifier_predicts_known_label_for_every_non_training_row(spark, awkward_dir):
    silver_df = silver_rows(spark, awkward_dir)
    train_df = silver_df.where(
        "weather_main NOT IN ('', 'Unknown') AND event_day % 5 != 0"
    )
    predicted = [
        row.predicted_main
        for row in classify_conditions(silver_df).predictions.collect()
    ]
    assert len(predicted) == silver_df.count() - train_df.count()
    assert set(predicted) <= {row.weather_main for row in train_df.collect()}

    unlabelled_df = make_silver_df(
        spark, [make_observation("A", "2025-10-01", weather_main="Unknown")]
    )
    assert classify_conditions(unlabelled_df).predictions.first().predicted_main is None
