"""Skew-aware repartitioning and joins against lookup tables that grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from gustlake.schemas import Schema
from gustlake.session import get_broadcast_threshold, get_max_group_rows
from gustlake.sources.scratch import Materializer, materialize

BUSY_KEYS = 10_000
BYTES_PER_COLUMN = 16
# With three bits set per key, this gives a Bloom filter false positive rate of about 1%.
KEYS_PER_WORD = 4

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in bytes, assuming a flat schema."""
    fixed_bytes = lit(BYTES_PER_COLUMN * len(df.columns))
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in string_columns), fixed_bytes
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame and return its estimated size in bytes, which is 0 only if it is empty."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``count`` of each group that exceeds the per-task row limit."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > get_max_group_rows(df.sparkSession))
    )


def rebalance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by the given columns, if any, splitting skewed partitions across tasks."""
    return df.hint("rebalance", *columns) if columns else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join to a lookup table that has at most a few rows per join key.

    The lookup is broadcast if it is small enough. Measuring it triggers a scan, so pass either a
    materialized table or ``lookup_bytes``. Larger lookups use a skew join. Streaming keys cannot
    be counted in advance, so streams rely on adaptive query execution to split hot keys.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_size_bytes(lookup)
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup), list(keys), how)
    if df.isStreaming:
        return df.join(lookup, list(keys), how)
    return _skew_join(df, lookup, list(keys), how)


def _skew_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: JoinType
) -> DataFrame:
    """Use a broadcast join for the hot keys and a shuffle join for the rest.

    No key outside the top ``BUSY_KEYS`` can account for more than ``1 / BUSY_KEYS`` of the rows.
    """
    skewed_groups = find_skewed_groups(df, keys).orderBy(desc("count"), *keys)
    hot_keys = materialize(skewed_groups.limit(BUSY_KEYS).select(*keys))
    if hot_keys.isEmpty():
        return df.join(lookup, keys, how)
    hot_df = df.join(broadcast(hot_keys.join(lookup, keys, how)), keys)
    remaining_df = df.join(broadcast(hot_keys), keys, "left_anti").join(
        lookup, keys, how
    )
    return hot_df.unionByName(remaining_df)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a broadcastable table, for key sets too large to broadcast.

    Only rows that pass the filter need to be shuffled for the join. Its size is capped at the
    broadcast threshold, beyond which more keys raise the false positive rate. There are no false
    negatives.
    """

    types: Schema
    word_count: int
    words: DataFrame

    @classmethod
    def of(
        cls, keys: DataFrame, schema: Schema, store: Materializer = materialize
    ) -> BloomFilter:
        """Build a filter with keys cast to ``schema``, since a number's hash varies by type."""
        types = {name: schema[name] for name in keys.columns}
        max_words = get_broadcast_threshold(keys.sparkSession) // (2 * BYTES_PER_COLUMN)
        word_count = max(1, min(keys.count() // KEYS_PER_WORD, max_words))
        word_index, mask = _bloom_word_and_mask(types, word_count)
        words = keys.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
        return cls(types, word_count, store(words))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sifted(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.types, self.word_count)
        joined_df = df.withColumn("sieve_word", word_index).join(
            broadcast(self.words), "sieve_word", "left"
        )
        might_contain = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == mask
        return joined_df.filter(might_contain == keep_matches).drop(*self.words.columns)


def _bloom_word_and_mask(types: Schema, word_count: int) -> tuple[Column, Column]:
    """Derive a key's word index and three-bit mask from different bits of a single hash."""
    hashed = xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in types.items())
    )
    positions = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return pmod(shiftright(hashed, 18), word_count), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
