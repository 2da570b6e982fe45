"""Ranking within groups, including groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gustlake.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    if n < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, got {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def with_preceding_weight(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``ahead``, the cumulative weight of the preceding rows in each group.

    The ordering must have no ties. A plain window would sort an entire group in one task, so the
    rows are range-partitioned instead, then materialized so that task retries see the same
    boundaries. Each partition's running sum is offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    staged = materialize(
        partitioned.withColumns({"range": spark_partition_id(), "weight": weight})
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("weight").over(window) - col("weight")

    totals = staged.groupBy(*keys, "range").agg(F.sum("weight").alias("weight"))
    offset = sum_preceding(Window.partitionBy(*keys).orderBy("range"))
    offsets = totals.select(*keys, "range", offset.alias("offset"))
    local_sum = sum_preceding(Window.partitionBy(*keys, "range").orderBy(*order_by))
    return staged.join(offsets, [*keys, "range"]).select(
        *df.columns, (col("offset") + local_sum).alias("ahead")
    )
