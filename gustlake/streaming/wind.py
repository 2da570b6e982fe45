"""Score live wind readings against each city's historical bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month
from pyspark.sql.streaming import StreamingQuery

from gustlake.functions import clock
from gustlake.operators.enrich import with_wind_power
from gustlake.operators.joins import join_lookup, measure_size_bytes
from gustlake.operators.scoring import BOUND_KEYS, normalise_measure
from gustlake.schemas import Schema
from gustlake.sources.live import MessageSource
from gustlake.sources.table import Table
from gustlake.streaming.sinks import DAILY_TRIGGER_SECONDS, merge_messages

WIND_SCORES: Schema = {
    "message_id": "bigint",
    "city": "string",
    "event_ts": "timestamp",
    "air_density": "double",
    "wind_power_wm2": "double",
    "has_bounds": "boolean",
    "wind_norm": "double",
    "event_date": "date",
}


def _scores_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, f"{location}/scores", WIND_SCORES, ("event_date",), ("city", "event_ts")
    )


def _wind_readings(messages: DataFrame) -> DataFrame:
    event_date = clock.utc_date(col("event_ts"))
    return (
        with_wind_power(messages, temp="temp_c")
        .select("message_id", "city", "event_ts", "air_density", "wind_power_wm2")
        .withColumns({"event_date": event_date, "event_month": month(event_date)})
    )


def score_live_wind(
    spark: SparkSession,
    source: MessageSource,
    location: str,
    bounds: DataFrame,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Append a score for each valid message. Every batch reads ``bounds``, so materialize it first.

    The join runs per micro-batch so that, when ``bounds`` is too large to broadcast, skewed city
    keys can be detected and handled separately. A replayed batch is a no-op.
    """
    table = _scores_table(spark, location)
    wind_bounds_df = bounds.select(*BOUND_KEYS, "wind_p5", "wind_p95")
    bounds_bytes = measure_size_bytes(wind_bounds_df)
    score_cols = {
        "has_bounds": col("wind_p5").isNotNull(),
        "wind_norm": normalise_measure("wind"),
    }

    def append_scores(readings_df: DataFrame, batch_id: int) -> None:
        if table.progress().get("batch_id") != batch_id:
            joined_df = join_lookup(
                readings_df, wind_bounds_df, BOUND_KEYS, lookup_bytes=bounds_bytes
            )
            table.append(joined_df.withColumns(score_cols), batch_id=batch_id)

    return merge_messages(
        spark, source, location, _wind_readings, append_scores, trigger_seconds
    )


def read_wind_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read all wind scores written so far."""
    return _scores_table(spark, location).read()
