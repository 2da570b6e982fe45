"""Score each reading from 0 to 1, normalised by city and calendar month.

The bounds are the 5th and 95th percentiles for the city and calendar month across all years, so an
outlier from a faulty sensor does not compress the other scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    when,
)

from gustlake.functions.numeric import unit_scale
from gustlake.operators.joins import join_lookup, rebalance
from gustlake.operators.percentiles import Percentiles, PartitioningHints
from gustlake.sources.scratch import materialize

BOUND_KEYS = ("city", "event_month")
BOUND_PERCENTS = (5, 95)
BOUNDS = ("solar_p5", "solar_p95", "wind_p5", "wind_p95")
MEASURES = {"solar": "solar_potential_raw", "wind": "wind_power_wm2"}
EXACT_BOUNDS = Percentiles(BOUND_KEYS, MEASURES, BOUND_PERCENTS)
MIN_BOUND_GAP = 1e-6


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration.

    ``solar_weight`` is the solar share of a daytime score; the rest is wind. Night is wind only.
    Set ``accuracy`` to use approximate bounds, with a relative rank error of at most 1/accuracy.
    """

    solar_weight: float = 0.6
    accuracy: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.solar_weight <= 1:
            raise ValueError(
                f"the solar weight must be from 0 to 1, got {self.solar_weight}"
            )
        if self.accuracy is not None and self.accuracy < 1:
            raise ValueError(
                f"the percentile accuracy must be at least 1, got {self.accuracy}"
            )


def _enforce_min_bound_gap(bounds: DataFrame) -> DataFrame:
    return bounds.withColumns(
        {
            f"{name}_p95": greatest(f"{name}_p95", col(f"{name}_p5") + MIN_BOUND_GAP)
            for name in MEASURES
        }
    )


def exact_bounds(silver: DataFrame) -> DataFrame:
    """Compute exact bounds per city and calendar month; null for a measure with no values."""
    return _enforce_min_bound_gap(EXACT_BOUNDS.per_group(silver))


def approximate_bounds(silver: DataFrame, accuracy: int) -> DataFrame:
    """Estimate bounds in one pass using mergeable sketches, with an exact count per measure."""
    quantiles = [percent / 100 for percent in BOUND_PERCENTS]
    counts = [count(column).alias(f"{name}_count") for name, column in MEASURES.items()]
    bounds = [
        percentile_approx(column, quantiles, accuracy)[index].alias(
            f"{name}_p{percent}"
        )
        for name, column in MEASURES.items()
        for index, percent in enumerate(BOUND_PERCENTS)
    ]
    return _enforce_min_bound_gap(silver.groupBy(*BOUND_KEYS).agg(*counts, *bounds))


def normalise_measure(name: str) -> Column:
    """Scale the 'solar' or 'wind' measure by its bound columns. Null bounds default to 0 and 1."""
    lower_bound = coalesce(f"{name}_p5", lit(0.0))
    upper_bound = coalesce(f"{name}_p95", lit(1.0))
    return unit_scale(col(MEASURES[name]), lower_bound, upper_bound)


def score_hours(
    silver: DataFrame,
    scoring: Scoring = Scoring(),
    partitioning: PartitioningHints = PartitioningHints(),
) -> DataFrame:
    """Add ``solar_norm``, ``wind_norm`` and the renewable potential score ``rps_hour``.

    Evaluates the input eagerly, since group sizes determine how bounds are computed and joined.
    """
    if scoring.accuracy is None:
        with_bounds = _enforce_min_bound_gap(EXACT_BOUNDS.per_row(silver, partitioning))
    else:
        approx_bounds = approximate_bounds(silver, scoring.accuracy).select(
            *BOUND_KEYS, *BOUNDS
        )
        rebalanced = rebalance(silver, partitioning.gather_by)
        with_bounds = join_lookup(rebalanced, materialize(approx_bounds), BOUND_KEYS)

    is_daylight = col("is_daylight") == 1
    solar = col("solar_norm")
    wind = col("wind_norm")
    weighted_score = scoring.solar_weight * solar + (1 - scoring.solar_weight) * wind
    norm_cols = {
        "solar_norm": when(is_daylight, normalise_measure("solar")).otherwise(0.0),
        "wind_norm": normalise_measure("wind"),
    }
    return (
        with_bounds.withColumns(norm_cols)
        .withColumn("rps_hour", when(is_daylight, weighted_score).otherwise(wind))
        .drop(*BOUNDS)
    )
