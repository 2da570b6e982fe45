"""Day-ahead linear forecast of each city's daily score."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    unix_date,
)

from gustlake.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAILING_DAYS = (3, 7, 30, 1096)
FEATURES = (
    "rps_previous",
    "wind_previous",
    "trusted_departure",
    *(f"rps_last_{days}" for days in TRAILING_DAYS),
)
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Forecast:
    """Test set predictions, with model and baseline RMSEs (None if the test set is empty)."""

    predictions: DataFrame
    model_error: float | None
    previous_day_error: float | None
    training_mean_error: float | None


def build_forecast_features(daily: DataFrame) -> DataFrame:
    """Build features for each city-day that follows an observed day, using only earlier days."""
    city_window = Window.partitionBy("city_name").orderBy("day_number")

    def lag_one_day(column: str) -> Column:
        return avg(column).over(city_window.rangeBetween(-1, -1))

    def trailing_sum(value: Column, days: int) -> Column:
        """Subtract two cumulative sums, since a sliding frame would be recomputed for every row."""
        end_frame, start_frame = (
            city_window.rangeBetween(Window.unboundedPreceding, -n)
            for n in (1, days + 1)
        )
        return F.sum(value).over(end_frame) - coalesce(
            F.sum(value).over(start_frame), lit(0)
        )

    def trailing_mean_score(days: int) -> Column:
        score = col("rps_day")
        return try_divide(
            trailing_sum(score, days), trailing_sum(score.isNotNull().cast("int"), days)
        )

    features = daily.withColumn("day_number", unix_date("event_date")).select(
        "city_name",
        "event_date",
        "rps_day",
        lag_one_day("rps_day").alias("rps_previous"),
        lag_one_day("wind_idx_day").alias("wind_previous"),
        lag_one_day("hours_observed").alias("hours_previous"),
        *(
            trailing_mean_score(days).alias(f"rps_last_{days}")
            for days in TRAILING_DAYS
        ),
    )
    # Weight by coverage: a day with one or two readings is less informative than a complete day.
    coverage = least(col("hours_previous") / 24, lit(1.0))
    deviation = col("rps_previous") - col("rps_last_30")
    return features.dropna(subset="rps_previous").withColumn(
        "trusted_departure", coverage * deviation
    )


def forecast_scores(daily: DataFrame, test_start_date: dt.date) -> Forecast:
    """Train on the days before ``test_start_date``, then predict and evaluate on the rest."""
    features = materialize(build_forecast_features(daily))
    is_test = col("event_date") >= test_start_date
    train_df = features.filter(~is_test)
    train_mean, train_stddev = train_df.agg(
        avg("rps_day"), stddev_pop("rps_day")
    ).first()
    if train_mean is None:
        predicted = col("rps_previous")
    else:
        predicted = _fit_ridge(train_df) if train_stddev > 1e-6 else lit(train_mean)

    predictions = features.filter(is_test).select(
        "city_name",
        "event_date",
        "rps_day",
        "rps_previous",
        predicted.alias("rps_predicted"),
    )
    prediction_columns = (col("rps_predicted"), col("rps_previous"), lit(train_mean))
    rmses = predictions.agg(
        *(sqrt(avg((col("rps_day") - pred) ** 2)) for pred in prediction_columns)
    ).first()
    log.info("test errors: model %s, previous day %s, training mean %s", *rmses)
    return Forecast(predictions, *rmses)


def _fit_ridge(train_df: DataFrame) -> Column:
    """Fit ridge regression in one pass with the normal equations and return a prediction column."""
    assembled = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol="rps_day", solver="normal", regParam=RIDGE_PENALTY
    ).fit(assembled)
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    prediction = sum(
        (weight * col(name) for name, weight in weights), lit(model.intercept)
    )
    return least(greatest(prediction, lit(0.0)), lit(1.0))
