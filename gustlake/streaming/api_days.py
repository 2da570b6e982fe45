"""Daily weather aggregates per city, updated incrementally as API files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from gustlake.operators.dedup import keep_latest
from gustlake.operators.enrich import with_precipitation, with_utc_date, with_wind_power
from gustlake.operators.joins import join_lookup
from gustlake.operators.records import API_PRECEDENCE
from gustlake.schemas import SILVER_KEY, Schema
from gustlake.sources.api_files import (
    build_api_city_lookup,
    read_listed_files,
    watch_api_files,
)
from gustlake.sources.scratch import ScratchSpace
from gustlake.sources.table import Table
from gustlake.streaming.sinks import (
    BATCH_ID,
    DAILY_TRIGGER_SECONDS,
    fold_into,
    for_each_batch,
)

CITY_DAY: Schema = {"city": "string", "event_date": "date"}
READING_VERSION: Schema = {
    **CITY_DAY,
    "event_ts": "timestamp",
    "extracted_at": "timestamp",
    "record_id": "bigint",
    "temp": "double",
    "precip_1h": "double",
    "wind_power_wm2": "double",
}
DAILY_WEATHER: Schema = {
    **CITY_DAY,
    "reading_count": "bigint",
    "min_temp": "double",
    "max_temp": "double",
    "precip_1d_sum": "double",
    "wind_power_wm2_mean": "double",
}


def daily_weather_table(spark: SparkSession, location: str) -> Table:
    """Return the daily aggregates table, with one row per city and UTC date."""
    return Table(spark, f"{location}/days", DAILY_WEATHER, ("event_date",), ("city",))


def _keep_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_latest(versions, SILVER_KEY, API_PRECEDENCE)


def _aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*CITY_DAY).agg(
        count("*").alias("reading_count"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("precip_1h").alias("precip_1d_sum"),
        avg("wind_power_wm2").alias("wind_power_wm2_mean"),
    )


def maintain_api_daily_weather(
    spark: SparkSession,
    source_path: str,
    location: str,
    cities: DataFrame,
    trigger_seconds: int | None = DAILY_TRIGGER_SECONDS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream API files from ``source_path`` (a path or glob) and update the affected city-days.

    A correction may retract a minimum or maximum, which running aggregates cannot handle. The
    latest version of each reading is therefore stored too and used to recompute affected days.
    """
    state_table = Table(
        spark,
        f"{location}/readings",
        READING_VERSION | BATCH_ID,
        ("event_date",),
        SILVER_KEY,
    )
    daily_table = daily_weather_table(spark, location)

    def merge_batch(files_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            valid_df = read_listed_files(files_df, scratch.store).filter(
                col("event_ts").isNotNull()
            )
            enriched_df = with_wind_power(with_precipitation(with_utc_date(valid_df)))
            versions = enriched_df.select(
                "owner", *(name for name in READING_VERSION if name != "city")
            )
            latest_df = scratch.store(
                keep_latest(versions, ["owner", "event_ts"], API_PRECEDENCE)
            )
            updates_df = join_lookup(
                latest_df, build_api_city_lookup(cities), ["owner"], "inner"
            ).drop("owner")
            fold_into(
                state_table, SILVER_KEY, _keep_latest_versions, updates_df, batch_id
            )
            keys_df = updates_df.select(*CITY_DAY).distinct()
            daily_table.replace(
                _aggregate_daily_weather(state_table.read_matching(keys_df)), keys_df
            )

    file_stream = watch_api_files(spark, source_path, files_per_batch)
    return for_each_batch(file_stream, location, merge_batch, trigger_seconds)
