"""Remove out-of-range measurements from silver so they do not skew scores and record extremes."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from gustlake.operators import quality
from gustlake.operators.enrich import with_utc_date
from gustlake.plans.gold import GoldOptions, refresh_gold
from gustlake.plans.silver import CITY_DAY_KEYS
from gustlake.schemas import SILVER_KEY, Schema
from gustlake.sources.lake import FACT_PARTITION_COLUMNS, Gold, silver_table
from gustlake.sources.scratch import materialized
from gustlake.sources.table import Table

QUARANTINE_SCHEMA: Schema = {
    "city": "string",
    "event_ts": "timestamp",
    "column_name": "string",
    "problem": "string",
    "bad_value": "double",
    "src_system": "string",
    "event_year": "int",
    "event_month": "int",
}


def value_quarantine_table(spark: SparkSession, silver: str) -> Table:
    """Return the quarantine table, which holds every value removed by a cleanup."""
    return Table(
        spark,
        f"{silver}/quarantine",
        QUARANTINE_SCHEMA,
        FACT_PARTITION_COLUMNS,
        SILVER_KEY,
    )


def clean_up(
    spark: SparkSession, silver: str, gold: str, options: GoldOptions = GoldOptions()
) -> Gold:
    """Quarantine the values outside physical limits, null them in silver, and refresh gold.

    The steps run in this order and each is idempotent, so an interrupted run loses no data. Cleaned
    rows get a load timestamp after gold's watermark so that the refresh picks them up.
    """
    table = silver_table(spark, silver)
    with materialized(
        table.read().filter(quality.has_out_of_range_value())
    ) as invalid_df:
        if not invalid_df.isEmpty():
            bad_values = with_utc_date(
                quality.find_out_of_range_values(invalid_df)
            ).select(*QUARANTINE_SCHEMA)
            value_quarantine_table(spark, silver).replace(
                bad_values, bad_values.drop("problem", "src_system")
            )
            load_micros = max(
                time.time_ns() // 1000, (Gold(spark, gold).state.read_until or 0) + 1
            )
            cleaned_df = quality.nullify_out_of_range(invalid_df).withColumn(
                "etl_run_ts", timestamp_micros(lit(load_micros))
            )
            table.replace(cleaned_df, invalid_df.select(*CITY_DAY_KEYS, "event_ts"))
    return refresh_gold(table.read(), gold, options)
