"""Reconcile silver against bronze to find missing or outdated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from gustlake.functions import clock
from gustlake.plans.silver import read_bronze_readings
from gustlake.plans.together import run_concurrently
from gustlake.schemas import MEASUREMENT_COLUMNS, SILVER_KEY
from gustlake.sources import files
from gustlake.sources.lake import silver_table
from gustlake.sources.scratch import ScratchSpace

OUTCOMES = ("equal", "different", "missing", "unsourced")


def reconcile(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a null-safe comparison ``outcome`` for each city and timestamp in either input."""
    measurements = struct(
        *(name for name in MEASUREMENT_COLUMNS if name != "src_system")
    )
    outcome = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "unsourced")
        .when(col("expected") == col("stored"), "equal")
        .otherwise("different")
    )
    joined_df = expected_df.select(*SILVER_KEY, measurements.alias("expected")).join(
        stored_df.select(*SILVER_KEY, measurements.alias("stored")),
        [*SILVER_KEY],
        "full",
    )
    return joined_df.select(*SILVER_KEY, outcome.alias("outcome"))


def audit_silver(
    spark: SparkSession, bronze: str, silver: str, cities: DataFrame, output: str
) -> DataFrame:
    """Compare silver with the rows a rebuild from bronze would produce, modifying neither.

    Writes the missing and mismatched readings to ``<output>/findings``. Outcome counts per city
    and day are written to ``<output>/days`` and returned.
    """
    stored_df = silver_table(spark, silver).read()
    with ScratchSpace(spark) as scratch:
        expected_df, _ = read_bronze_readings(bronze, cities, scratch)
        outcomes = scratch.store(reconcile(expected_df, stored_df))
        findings = outcomes.filter(col("outcome").isin("missing", "different"))
        daily_counts = outcomes.groupBy(
            "city", clock.utc_date(col("event_ts")).alias("event_date")
        ).agg(
            *(
                count_if(col("outcome") == name).alias(f"rows_{name}")
                for name in OUTCOMES
            )
        )
        run_concurrently(
            spark,
            lambda: findings.write.parquet(f"{output}/findings", "overwrite"),
            lambda: daily_counts.write.parquet(f"{output}/days", "overwrite"),
        )
    return spark.read.schema(daily_counts.schema).parquet(
        files.escape_glob(f"{output}/days")
    )
