"""Exact percentiles per group, for groups of any size.

Uses the nearest-rank method: given a measure's n values in ascending order, the percentile is the
value at rank ceil(n * percent / 100), or null if n is 0. Keys must be non-null, and values must be
finite or null.

Group sizes are counted first. A non-skewed group is sorted in a single task. A skewed group is
never shuffled to one task: a histogram locates the bucket containing the target rank, and only that
bucket's values are shuffled in the next pass. Two passes are enough for about ten million values
per group, and three for a trillion.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    sort_array,
    when,
)

from gustlake.operators.groups import GroupSelection, collect_if_small
from gustlake.operators.iteration import iterate_until_converged
from gustlake.operators.joins import (
    BYTES_PER_COLUMN,
    join_lookup,
    rebalance,
    estimate_row_bytes,
)
from gustlake.session import (
    SHUFFLE_PARTITIONS,
    get_broadcast_threshold,
    get_max_group_rows,
)

# Up to this multiple of the maximum group size, shuffling a table is faster than rescanning it.
SMALL_TABLE_GROUPS = 4
BUCKETS_PER_DOUBLING = 64
SLOTS_PER_RANGE = 100_000
# Keeps a product like 100 * 0.07, which is 7.000000000000001, from being rounded up to 8.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitioningHints:
    """Caller-supplied group sizes and output partitioning preferences.

    ``sizes`` holds the keys and a ``count`` that sums to each group's size, to avoid recounting.
    ``gather_by`` lists columns to repartition by, which must be functionally dependent on the keys,
    so that each task writes to few output partitions. ``tasks`` is the minimum number of tasks for
    that shuffle. ``is_filed`` means the input is already partitioned for writing, so it is shuffled
    only if ranking requires it.
    """

    sizes: DataFrame | None = None
    gather_by: Sequence[str] = ()
    tasks: int = 1
    is_filed: bool = False

    def gathered(self, df: DataFrame) -> DataFrame:
        if not self.gather_by:
            return df
        # Omitting the partition count lets adaptive query execution coalesce small partitions.
        if self.tasks <= int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
            return df.repartition(*self.gather_by)
        return df.repartition(self.tasks, *self.gather_by)


class GroupStats(NamedTuple):
    """The skewed groups, the total row count and the estimated size of the per-group results."""

    crowded: GroupSelection | None
    rows: float = math.inf
    result_bytes: float = math.inf


@dataclass(frozen=True)
class Percentiles:
    """Computes ``<name>_p<percent>`` columns per group. ``measures`` maps names to columns."""

    keys: Sequence[str]
    measures: Mapping[str, str]
    percents: Sequence[int]

    def per_group(self, df: DataFrame) -> DataFrame:
        """Return one row of percentiles per group."""
        return self._per_group(df, self._census(df.withColumn("count", lit(1))).crowded)

    def per_row(
        self, df: DataFrame, hints: PartitioningHints = PartitioningHints()
    ) -> DataFrame:
        """Add each group's percentiles to all of its rows.

        For large inputs with few groups, the percentiles are broadcast to avoid shuffling the rows.
        Otherwise non-skewed groups are shuffled once, and downstream steps that group by a superset
        of the keys can reuse that shuffle. Output partitioning never shuffles a row twice, and the
        rows of skewed groups always stay in their input partitions.
        """
        sizes = hints.sizes or df.withColumn("count", lit(1))
        skewed, row_count, result_bytes = self._census(sizes)
        is_small = row_count <= SMALL_TABLE_GROUPS * get_max_group_rows(df.sparkSession)
        if not is_small and result_bytes <= get_broadcast_threshold(df.sparkSession):
            partition_by = () if hints.is_filed else hints.gather_by
            return self._by_broadcast(df, skewed, partition_by)
        if skewed is None:
            return self._by_window(df, hints)
        skewed_df = skewed.within(df)
        skewed_result = join_lookup(skewed_df, self._by_narrowing(skewed_df), self.keys)
        return self._by_window(skewed.outside(df), hints).unionByName(skewed_result)

    @property
    def _columns(self) -> list[tuple[str, int]]:
        return list(product(self.measures, self.percents))

    def _census(self, sizes: DataFrame) -> GroupStats:
        """Collect group statistics: one row per skewed group and one null-keyed row for the rest."""
        groups = sizes.groupBy(*self.keys).agg(F.sum("count").alias("count"))
        is_skewed = col("count") > get_max_group_rows(sizes.sparkSession)
        size = estimate_row_bytes(groups) + BYTES_PER_COLUMN * len(self._columns)
        grouped = groups.groupBy(
            *(when(is_skewed, col(key)).alias(key) for key in self.keys)
        )
        stats = collect_if_small(
            grouped.agg(F.sum("count").alias("rows"), F.sum(size).alias("bytes"))
        )
        if stats is None:
            return GroupStats(GroupSelection.of(groups.filter(is_skewed).drop("count")))
        skewed = GroupSelection.listed(
            sizes.sparkSession, stats.select([*self.keys]).drop_null()
        )
        return GroupStats(
            skewed, sum(stats["rows"].to_pylist()), sum(stats["bytes"].to_pylist())
        )

    def _per_group(self, df: DataFrame, skewed: GroupSelection | None) -> DataFrame:
        if skewed is None:
            return self._by_sorting(df)
        skewed_result = skewed.keys.join(
            self._by_narrowing(skewed.within(df)), [*self.keys], "left"
        )
        return self._by_sorting(skewed.outside(df)).unionByName(skewed_result)

    def _by_sorting(self, non_skewed_df: DataFrame) -> DataFrame:
        def get_percentile(name: str, percent: int) -> Column:
            index = _percentile_rank(F.size(name), percent).cast("int") - 1
            return get(name, index).alias(f"{name}_p{percent}")

        arrays = (collect_list(column) for column in self.measures.values())
        sorted_df = non_skewed_df.groupBy(*self.keys).agg(*map(sort_array, arrays))
        renamed_df = sorted_df.toDF(*self.keys, *self.measures)
        return renamed_df.select(*self.keys, *starmap(get_percentile, self._columns))

    def _by_broadcast(
        self, df: DataFrame, skewed: GroupSelection | None, partition_by: Sequence[str]
    ) -> DataFrame:
        """Broadcast-join the percentiles. Call only if the group statistics show they are small."""
        if partition_by and skewed is not None:
            rebalanced = rebalance(skewed.outside(df), partition_by).unionByName(
                skewed.within(df)
            )
        else:
            rebalanced = rebalance(df, partition_by)
        return rebalanced.join(
            broadcast(self._per_group(df, skewed)), [*self.keys], "left"
        )

    def _by_window(
        self, non_skewed_df: DataFrame, hints: PartitioningHints
    ) -> DataFrame:
        window = Window.partitionBy(*dict.fromkeys([*self.keys, *hints.gather_by]))
        fractions = ", ".join(
            f"{percent / 100 - ROUNDING_TOLERANCE}D" for percent in self.percents
        )
        percentile_sql = f"percentile_disc(array({fractions})) WITHIN GROUP"
        arrays = {
            f"{name}_all": expr(f"{percentile_sql} (ORDER BY `{column}`)").over(window)
            for name, column in self.measures.items()
        }
        outputs = {
            f"{name}_p{percent}": get(f"{name}_all", self.percents.index(percent))
            for name, percent in self._columns
        }
        return (
            hints.gathered(non_skewed_df)
            .withColumns(arrays)
            .withColumns(outputs)
            .drop(*arrays)
        )

    def _by_narrowing(self, df: DataFrame) -> DataFrame:
        """Compute per-group percentiles by histogram refinement, omitting all-null groups."""
        value = col("value")
        low = col("low")
        high = col("high")
        series_keys = [*self.keys, "measure"]
        target_keys = [*series_keys, "percent"]
        measures = [col(column).alias(name) for name, column in self.measures.items()]
        values = df.unpivot([*self.keys], measures, "measure", "value").dropna(
            subset="value"
        )

        total = F.sum("weight").over(Window.partitionBy(*series_keys))
        buckets = (
            _histogram(values, series_keys, _log_bucket(value))
            .withColumn("total", total)
            .withColumn("percent", explode(lit([*self.percents])))
            .withColumn("position", _percentile_rank(col("total"), col("percent")))
        )

        def refine(bounded_df: DataFrame) -> DataFrame:
            linear_bucket = floor((value - low) / (high - low) * SLOTS_PER_RANGE)
            bucket = when(col("weight") <= SLOTS_PER_RANGE, value).otherwise(
                linear_bucket
            )
            in_range = bounded_df.filter(value.between(low, high))
            return _find_rank_bucket(
                _histogram(in_range, [*target_keys, "position"], bucket), target_keys
            )

        def pivot_percentile(name: str, percent: int) -> Column:
            is_target = (col("measure") == name) & (col("percent") == percent)
            return F.max(when(is_target, low)).alias(f"{name}_p{percent}")

        ranges = _find_rank_bucket(buckets, target_keys)
        converged = iterate_until_converged(
            values, ranges, series_keys, refine, is_open=low < high
        )
        return converged.groupBy(*self.keys).agg(
            *starmap(pivot_percentile, self._columns)
        )


def _percentile_rank(count: Column, percent: Column | int) -> Column:
    return call_function("div", count.cast("bigint") * percent + 99, lit(100))


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, which needs no prior knowledge of the value range.

    Negative values map to odd IDs, and zero maps to null.
    """
    return 2 * floor(log2(F.abs(value)) * BUCKETS_PER_DOUBLING) + (value < 0).cast(
        "int"
    )


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Return each bucket's count, min and max, and the cumulative count of the buckets below it."""
    buckets = values.groupBy(*keys, bucket.alias("slot")).agg(
        F.count("*").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_count = F.sum("weight").over(Window.partitionBy(*keys).orderBy("low"))
    return buckets.withColumn("below", cumulative_count - col("weight"))


def _find_rank_bucket(buckets: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, and the rank relative to that bucket."""
    local_rank = col("position") - col("below")
    matches = buckets.filter(local_rank.between(1, col("weight")))
    return matches.select(
        *target_keys, "low", "high", "weight", local_rank.alias("position")
    )
