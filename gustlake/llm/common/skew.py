"""Salted joins for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gustlake.llm.common.tasks import shuffle_partitions
from gustlake.operators.joins import JoinType

SALT_BUCKETS_PER_TASK = 4
MIN_ROWS_PER_SALT_BUCKET = 128
SALT, SALTS = "salt", "salts"


@dataclass(frozen=True)
class SkewedKeys:
    """Hot keys that exceed the salt bucket size, and the number of buckets each one needs.

    The target bucket size is a quarter of a task's rows, so there are at most four hot keys per
    shuffle partition regardless of the row count. Only their hashes are collected and broadcast.
    """

    keys: tuple[str, ...]
    table: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect hot keys by row count. ``df`` should be cheap to scan, e.g. a materialized table."""
        spark, total_rows = df.sparkSession, df.count()
        bucket_size = max(
            total_rows / (SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)),
            MIN_ROWS_PER_SALT_BUCKET,
        )
        hot_keys_df = (
            df.groupBy(xxhash64(*keys)).count().filter(col("count") > bucket_size)
        )
        hot_key_counts = dict(hot_keys_df.collect()) if total_rows > bucket_size else {}
        if not hot_key_counts:
            return cls(tuple(keys), None)
        salt_counts = [
            math.ceil(count / bucket_size) for count in hot_key_counts.values()
        ]
        return cls(
            tuple(keys),
            spark.createDataFrame(
                pa.table({"busy": [*hot_key_counts], SALTS: salt_counts})
            ),
        )

    def with_salts(self, df: DataFrame) -> DataFrame:
        """Add a ``salts`` column with the key's salt bucket count, which is 1 unless it is hot."""
        if self.table is None:
            return df.withColumn(SALTS, lit(1))
        joined_df = df.join(
            broadcast(self.table), xxhash64(*self.keys) == col("busy"), "left"
        )
        return joined_df.withColumn(SALTS, coalesce(SALTS, lit(1))).drop("busy")

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: str,
        how: JoinType = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join on ``self.keys`` plus any additional join keys in ``also``.

        Rows with a hot key are salted by a hash of ``salt_by``, and the matching lookup rows are
        replicated for every salt value.
        """
        join_keys = [*self.keys, *also]
        if self.table is None:
            return df.join(lookup_df, join_keys, how)
        salted_df = self.with_salts(df).withColumn(
            SALT, pmod(xxhash64(salt_by), col(SALTS))
        )
        salt_values = explode(sequence(lit(0), col(SALTS) - 1))
        replicated_df = self.with_salts(lookup_df).withColumn(SALT, salt_values)
        return (
            salted_df.drop(SALTS)
            .join(replicated_df.drop(SALTS), [*join_keys, SALT], how)
            .drop(SALT)
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join to a lookup table, salting hot keys to spread their rows across tasks.

    ``df`` should be materialized, and ``lookup_df`` should have few rows per key.
    """
    return SkewedKeys.of(df, keys).join(df, lookup_df, salt_by, how)
