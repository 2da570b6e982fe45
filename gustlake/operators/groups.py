"""Helpers for selecting a subset of groups from a large table, such as skewed or changed groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gustlake.operators.joins import join_lookup, find_skewed_groups, measure_size_bytes
from gustlake.session import get_max_group_rows
from gustlake.sources.scratch import materialize

LISTED_GROUPS = 10_000
LISTED_VALUES = 64


def collect_if_small(groups: DataFrame) -> pa.Table | None:
    """Collect the rows to the driver, or return None if there are more than ``LISTED_GROUPS``."""
    collected = groups.limit(LISTED_GROUPS + 1).toArrow()
    return collected if collected.num_rows <= LISTED_GROUPS else None


@dataclass(frozen=True)
class GroupSelection:
    """A set of group keys, their size in bytes, and a filter matching a superset of their rows.

    The filter uses literal values, so scans can prune partitions and skip row groups.
    """

    keys: DataFrame
    key_bytes: int
    scan_filter: Column

    @classmethod
    def of(cls, keys: DataFrame) -> GroupSelection | None:
        """Eagerly build a selection from distinct, non-null keys. Return None if it is empty."""
        collected_keys = collect_if_small(keys)
        if collected_keys is not None:
            return cls.listed(keys.sparkSession, collected_keys)
        materialized_keys = materialize(keys)
        return cls(materialized_keys, measure_size_bytes(materialized_keys), lit(True))

    @classmethod
    def listed(cls, spark: SparkSession, keys: pa.Table) -> GroupSelection | None:
        """Like :meth:`of`, for keys already collected to the driver."""
        if keys.num_rows == 0:
            return None
        scan_filter = lit(True)
        for name in keys.column_names:
            values = keys[name].unique().to_pylist()
            if len(values) <= LISTED_VALUES:
                scan_filter &= col(name).isin(values)
        return cls(spark.createDataFrame(keys), keys.nbytes, scan_filter)

    @classmethod
    def crowded(cls, df: DataFrame, keys: Sequence[str]) -> GroupSelection | None:
        """Select the skewed groups (too large for one task), or return None if there are none."""
        return cls.of(find_skewed_groups(df, keys).drop("count"))

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the selected groups."""
        candidates = df.filter(self.scan_filter)
        return join_lookup(
            candidates, self.keys, self.keys.columns, "left_semi", self.key_bytes
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to the selected groups."""
        return join_lookup(
            df, self.keys, self.keys.columns, "left_anti", self.key_bytes
        )


def apply_per_group(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that first reduces each group, then needs its remaining rows co-located.

    This takes two shuffles, but only for skewed groups. The rest are repartitioned by key once,
    with partitions sized by row count. Spark would size them by compressed bytes, but narrow rows
    take about 40 times that much space once grouped and sorted.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.count() / get_max_group_rows(spark)),
    )
    skewed = GroupSelection.crowded(df, keys)
    if skewed is None:
        return transform(df.repartition(num_partitions, *keys))
    non_skewed_df = skewed.outside(df).repartition(num_partitions, *keys)
    return transform(non_skewed_df).unionByName(transform(skewed.within(df)))
