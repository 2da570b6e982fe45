"""Helpers for running Arrow functions in Spark tasks on size-bounded batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gustlake.llm.common.arrays import lengths_to_offsets, run_offsets
from gustlake.llm.common.columns import columns_except, named
from gustlake.session import SHUFFLE_PARTITIONS
from gustlake.sources.package import ship_package

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2 * 2**20
# Fixed per-row overhead, which bounds a slice's row count even when all texts are empty.
ROW_BYTES = 128

Batches = Iterator[pa.RecordBatch]


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size, unless already configured.

    Spark's default 64 MiB batches waste off-heap memory in both the JVM and the Python worker.
    Plans are evaluated lazily, so the limit must remain set on the session.
    """
    ship_package(spark)
    spark.conf.set(
        ARROW_BATCH_BYTES_CONF, spark.conf.get(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_count(spark: SparkSession, total_size: float, size_per_task: float) -> int:
    """Return the task count for ``total_size``, at least the session's shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil(total_size / size_per_task))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Batches:
    """Split batches into even row slices of about ``target_size`` bytes or items of ``column``."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(values).fill_null(0).to_numpy() + ROW_BYTES
        )
        num_slices = max(round(offsets[-1] / target_size), 1)
        for start, end in pairwise(
            run_offsets(offsets[:-1] * num_slices // offsets[-1])
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must keep group sizes bounded."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(pa.concat_batches(group.to_batches()))])

    _configure_arrow_batch_size(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply_to_group, from_arrow_schema(schema))


def _replace_invalid_utf8(values: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark strings can contain arbitrary bytes."""
    try:
        values.validate(full=True)
    except pa.ArrowInvalid:
        texts = values.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], values.type)
    return values


def add_columns(
    df: DataFrame,
    source: str,
    func: Callable[[pa.Array], list[pa.Array | np.ndarray]],
    added_schema: pa.Schema,
    keep_source: bool = True,
) -> DataFrame:
    """Append columns computed from ``source``, replacing existing columns with the same names."""
    passthrough_cols = columns_except(
        df, added_schema.names if keep_source else [*added_schema.names, source]
    )
    aliases = [f"column_{position}" for position in range(len(passthrough_cols))]
    input_cols = [
        named(name).alias(alias)
        for name, alias in zip(passthrough_cols, aliases, strict=True)
    ]
    if source in passthrough_cols:
        source_alias = aliases[passthrough_cols.index(source)]
    else:
        source_alias = "argument"
        input_cols.append(named(source).alias(source_alias))
    input_df = df.select(input_cols)

    def append_computed_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, source_alias):
            results = pa.record_batch(
                func(_replace_invalid_utf8(batch[source_alias])), schema=added_schema
            )
            columns = [*(batch[name] for name in aliases), *results.columns]
            yield pa.record_batch(columns, names=[*aliases, *added_schema.names])

    output_schema = input_df.schema[: len(passthrough_cols)]
    for field in from_arrow_schema(added_schema):
        output_schema.add(field)
    _configure_arrow_batch_size(df.sparkSession)
    return input_df.mapInArrow(append_computed_columns, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )
