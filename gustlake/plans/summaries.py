"""Monthly wind power sketches for querying percentiles without scanning the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustlake.operators import sketches
from gustlake.operators.selection import Selection
from gustlake.sources.lake import FACT_PARTITION_COLUMNS
from gustlake.sources.scratch import materialized
from gustlake.sources.table import Table


def _wind_summary_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        f"{location}/wind_power",
        sketches.WIND_SUMMARY_SCHEMA,
        FACT_PARTITION_COLUMNS,
        ("city",),
    )


def summarise_wind(
    silver: DataFrame, location: str, selection: Selection = Selection()
) -> None:
    """Write sketches for the selected city-months, leaving all others unchanged."""
    table = _wind_summary_table(silver.sparkSession, location)
    summary_df = sketches.monthly_wind_summaries(silver.filter(selection.condition()))
    if selection.is_everything:
        table.overwrite(summary_df)
        return
    with materialized(summary_df) as materialized_df:
        table.replace(
            materialized_df, materialized_df.select("city", *FACT_PARTITION_COLUMNS)
        )


def read_wind_percentiles(
    spark: SparkSession, location: str, selection: Selection = Selection()
) -> DataFrame:
    """Return each city's percentiles over the selected months, e.g. one season across all years."""
    summary_df = _wind_summary_table(spark, location).read()
    return sketches.wind_percentiles(summary_df.filter(selection.condition()))
