"""Pipeline stages and setup helpers shared across queries."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gustlake.operators import star
from gustlake.operators.enrich import enrich
from gustlake.plans.silver import adopt_silver
from gustlake.plans.together import run_concurrently
from gustlake.sources.api_files import land_api_readings
from gustlake.sources.files import MetadataLog
from gustlake.sources.inputs import read_table
from gustlake.sources.lake import Gold, Lake
from gustlake.sources.scratch import new_scratch_path, get_scratch_root
from gustlake.sources.upload_files import land_uploads

log = logging.getLogger(__name__)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with all derived columns."""
    return enrich(read_table(spark, data_dir, "observations"))


def hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored observations with their dimension keys and names."""
    return star.hourly_facts(silver_rows(spark, data_dir))


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve daily measures per city and UTC date."""
    return star.daily_facts(hourly_rows(spark, data_dir))


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake.under(new_scratch_path(spark, "lake"))


def create_gold(spark: SparkSession) -> Gold:
    return Gold(spark, create_lake(spark).gold)


def create_seeded_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a lake seeded with the given input tables: feeds in bronze, observations in silver."""
    lake = create_lake(spark)
    seed_targets = {
        "api_readings": (land_api_readings, lake.bronze),
        "history_uploads": (land_uploads, lake.bronze),
        "observations": (adopt_silver, lake.silver),
    }

    def seed_table(name: str) -> None:
        write, path = seed_targets[name]
        write(read_table(spark, data_dir, name), path)

    run_concurrently(spark, *(partial(seed_table, name) for name in table_names))
    return lake


def round_trip_gold_table(table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to the named table in a new gold location and read it back."""
    table = create_gold(df.sparkSession).table(table_name)
    table.overwrite(df)
    return table.read()


def read_daily_facts(gold: Gold) -> DataFrame:
    """Read the daily fact table and add city names from the city dimension."""
    return star.with_city_names(gold.read("fact_weather_daily"), gold.read("dim_city"))


def report_metrics(spark: SparkSession, query_name: str, **metrics: object) -> None:
    """Log a query's metrics and append them to ``<scratch_root>/figures/<query_name>``."""
    MetadataLog(spark, f"{get_scratch_root(spark)}/figures/{query_name}").append(
        metrics
    )
    log.info("%s: %s", query_name, metrics)
