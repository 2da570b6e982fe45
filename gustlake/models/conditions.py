"""Classify weather conditions from measurements using a decision table.

Measurements are binned, and each grid cell (a combination of bins) predicts its most frequent
training label. Cells with too few examples fall back to cloud cover and precipitation alone, then
to the overall majority label. Training takes a single counting pass over the rows for any number
of labels, and missing values get their own bin.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    nvl2,
    signum,
    struct,
    when,
)

from gustlake.functions.keys import UNKNOWN
from gustlake.operators.joins import join_lookup, estimate_row_bytes
from gustlake.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_BINS = 32
MIN_EXAMPLES = 8
HOLDOUT_DAY_INTERVAL = 5
FALLBACK_CELL = 0


def is_labelled() -> Column:
    return ~coalesce("weather_main", lit("")).isin("", UNKNOWN)


def _grid_cell_id(*scaled_features: Column) -> Column:
    """Encode a combination of bins as an integer. IDs never collide across feature counts."""
    cell_id = lit(1)
    for feature in scaled_features:
        bin_index = greatest(least(floor(feature), lit(NUM_BINS - 2)), lit(0))
        cell_id = cell_id * NUM_BINS + nvl2(feature, bin_index, lit(NUM_BINS - 1))
    return cell_id


def _grid_cell_columns() -> dict[str, Column]:
    """Return the grid cell ID columns, ordered from finest to coarsest."""
    sky_features = (
        col("clouds_pct") / 4,
        3 * log1p(4 * col("rain_1h")),
        signum("snow_1h"),
    )
    air_features = (col("humidity") / 8, col("wind_speed") / 3)
    return {
        "sky_and_air": _grid_cell_id(*sky_features, *air_features),
        "sky": _grid_cell_id(*sky_features),
    }


@dataclass(frozen=True)
class ConditionModel:
    """Decision table mapping grid cells to labels, with the majority label as the fallback."""

    rules: DataFrame
    rule_bytes: int
    commonest: str | None

    def predict(self, silver: DataFrame) -> DataFrame:
        """Add the predicted weather condition as ``predicted_main``."""
        cell_columns = _grid_cell_columns()
        df = silver.withColumns(cell_columns)
        for name in cell_columns:
            rules = self.rules.toDF(name, f"{name}_label")
            df = join_lookup(df, rules, [name], lookup_bytes=self.rule_bytes)
        candidate_labels = [
            *(f"{name}_label" for name in cell_columns),
            lit(self.commonest),
        ]
        return df.select(
            *silver.columns, coalesce(*candidate_labels).alias("predicted_main")
        )


def train_condition_model(silver: DataFrame) -> ConditionModel:
    """Train on the labelled rows, breaking ties between labels alphabetically."""
    cell_columns = _grid_cell_columns()
    counts = (
        silver.filter(is_labelled())
        .withColumns(cell_columns)
        .groupBy(*cell_columns, "weather_main")
        .count()
    )
    votes = (
        counts.withColumn("cell", explode(array(*cell_columns, lit(FALLBACK_CELL))))
        .groupBy("cell", "weather_main")
        .agg(F.sum("count").alias("votes"))
    )
    top_label = min_by("weather_main", struct(-col("votes"), "weather_main"))
    is_fallback = col("cell") == FALLBACK_CELL
    rules = materialize(
        votes.groupBy("cell")
        .agg(top_label.alias("label"), F.sum("votes").alias("examples"))
        .filter((col("examples") >= MIN_EXAMPLES) | is_fallback)
        .drop("examples")
    )
    fallback_label = F.max(when(is_fallback, col("label")))
    rule_bytes, majority_label = rules.agg(
        F.sum(estimate_row_bytes(rules)), fallback_label
    ).first()
    return ConditionModel(rules, rule_bytes or 0, majority_label)


@dataclass(frozen=True)
class Classification:
    """Predictions for the rows excluded from training, and accuracy on the labelled subset."""

    predictions: DataFrame
    accuracy: float | None
    commonest_label_accuracy: float | None


def classify_conditions(silver: DataFrame) -> Classification:
    """Classify unlabelled rows and evaluate on a holdout set of every fifth day of the month."""
    is_training = is_labelled() & (col("event_day") % HOLDOUT_DAY_INTERVAL != 0)
    model = train_condition_model(silver.filter(is_training))
    predictions = model.predict(silver.filter(~is_training))
    prediction_columns = (col("predicted_main"), lit(model.commonest))
    accuracy_exprs = (
        avg((col("weather_main") == pred).cast("double")) for pred in prediction_columns
    )
    accuracies = predictions.filter(is_labelled()).agg(*accuracy_exprs).first()
    log.info("held-out accuracy: model %s, commonest label %s", *accuracies)
    return Classification(predictions, *accuracies)
