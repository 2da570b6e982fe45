"""Maximum-likelihood Weibull fits of each city's wind speeds.

Let y be the mean-centred log speeds, and E(k) and V(k) the mean and variance of y under the weights
exp(k*y). The shape k solves E(k) = 1/k. Since V is the derivative of E, each iteration linearizes E
and solves the resulting quadratic. An iteration is one aggregation over all unconverged cities.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from gustlake.operators.iteration import iterate_until_converged
from gustlake.sources.scratch import materialized

MIN_SPEED_SAMPLES = 30
# Convergence is quadratic, so a step this small gives about twelve correct digits.
CONVERGENCE_TOLERANCE = 1e-6
STATE_COLUMNS = ("city", "speed_count", "log_mean", "log_max", "shape", "low", "high")


def fit_weibull(silver: DataFrame, min_samples: int = MIN_SPEED_SAMPLES) -> DataFrame:
    """Fit shape and scale for each city with enough positive speeds that are not all equal."""
    positive_speeds = silver.filter(col("wind_speed") > 0)
    speed_counts = positive_speeds.groupBy("city", "wind_speed").count()
    log_speeds = speed_counts.select(
        "city", log("wind_speed").alias("log_speed"), "count"
    )
    with materialized(log_speeds) as speeds:
        initial_state = _initial_estimate(speeds).filter(
            col("speed_count") >= min_samples
        )
        fitted = iterate_until_converged(
            speeds,
            initial_state,
            ["city"],
            _refine_estimate,
            is_open=col("scale").isNull(),
        )
    return fitted.select(
        "city",
        "speed_count",
        col("shape").alias("weibull_shape"),
        col("scale").alias("weibull_scale"),
    )


def _initial_estimate(speeds: DataFrame) -> DataFrame:
    """Compute each city's initial shape estimate and root bracket.

    The log of a Weibull variable has standard deviation pi / (k * sqrt(6)), and k * max(y) lies
    between 1 and 1 + ln(n).
    """
    count = col("count")
    log_speed = col("log_speed")
    log_mean = col("log_mean")
    log_max = col("log_max")
    moments = speeds.groupBy("city").agg(
        F.sum(count).alias("speed_count"),
        (F.sum(count * log_speed) / F.sum(count)).alias("log_mean"),
        (F.sum(count * log_speed * log_speed) / F.sum(count)).alias("log_square"),
        F.min(log_speed).alias("log_min"),
        F.max(log_speed).alias("log_max"),
    )
    log_stddev = sqrt(F.abs(col("log_square") - log_mean * log_mean))
    low = try_divide(lit(1.0), log_max - log_mean)
    high = low * (1 + log("speed_count"))
    moment_estimate = try_divide(lit(math.pi / math.sqrt(6)), log_stddev)
    # A stuck sensor's shape is almost at the lower bound, so widen the bracket to keep it inside.
    initial_values = {
        "shape": least(greatest(moment_estimate, low), high),
        "low": low / 2,
        "high": high,
    }
    non_constant = moments.filter((col("log_min") < log_max) & (log_mean < log_max))
    return non_constant.withColumns(initial_values).select(
        *STATE_COLUMNS, lit(None).cast("double").alias("scale")
    )


def _refine_estimate(speeds: DataFrame) -> DataFrame:
    shape = col("shape")
    low = col("low")
    high = col("high")
    # Subtract the maximum to avoid overflow: no weight exceeds its count, regardless of the shape.
    shifted_log = col("log_speed") - col("log_max")
    weight = col("count") * exp(shape * shifted_log)
    moments = speeds.groupBy(*STATE_COLUMNS).agg(
        F.sum(weight).alias("weight"),
        (F.sum(weight * shifted_log) / F.sum(weight)).alias("mean_drop"),
        (F.sum(weight * shifted_log * shifted_log) / F.sum(weight)).alias(
            "square_drop"
        ),
    )

    shifted_mean = col("mean_drop")
    mean = shifted_mean + col("log_max") - col("log_mean")
    variance = F.abs(col("square_drop") - shifted_mean * shifted_mean)
    intercept = mean - variance * shape
    discriminant = intercept * intercept + 4 * variance
    is_too_low = mean * shape < 1
    bracketed = moments.withColumns(
        {
            "root": try_divide(lit(2.0), intercept + sqrt(discriminant)),
            "low": when(is_too_low, shape).otherwise(low),
            "high": when(is_too_low, high).otherwise(shape),
        }
    )

    root = col("root")
    step = root - shape
    has_converged = (F.abs(step) <= CONVERGENCE_TOLERANCE * shape) | (
        high - low <= CONVERGENCE_TOLERANCE**2 * shape
    )
    log_mean_weight = log(col("weight") / col("speed_count")) + step * (
        shifted_mean + step * variance / 2
    )
    is_in_bracket = (root > low) & (root < high)
    return bracketed.withColumns(
        {
            "scale": when(has_converged, exp(col("log_max") + log_mean_weight / root)),
            "shape": when(has_converged | is_in_bracket, root).otherwise(
                sqrt(low * high)
            ),
        }
    ).select(*STATE_COLUMNS, "scale")
