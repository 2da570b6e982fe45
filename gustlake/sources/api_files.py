"""I/O for API readings stored as nested Parquet files with day-to-day schema drift.

Spark cannot read files with conflicting types in one scan, so tasks read each row group with its
file's schema and conform it to a target schema. Batch and streaming loads share this reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from gustlake.functions import clock, paths
from gustlake.operators.joins import join_lookup
from gustlake.operators.records import flatten_api
from gustlake.schemas import API_READINGS, to_ddl
from gustlake.sources import files
from gustlake.sources.bronze import (
    API_FOLDER,
    SHARED_FOLDER,
    CityChoice,
    dealt_for_reading,
    list_feed,
)
from gustlake.sources.inputs import stream_files
from gustlake.sources.package import ship_package
from gustlake.sources.scratch import Materializer, materialize

REQUIRED_COLUMNS = ("dt", "timezone", "main", "wind", "clouds")
INGESTION_COLUMNS = ("record_id", "city", "sync_date", "extracted_at")
BATCH_ROWS = 8_192
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^-?\d{1,18}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$"

ROW_GROUP_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "api_stream": pa.string(),
        "sync_date": pa.date32(),
        "modified": pa.timestamp("us", "UTC"),
        "row_group": pa.int32(),
        "first_row": pa.int64(),
        "bytes": pa.int64(),
        "missing": pa.list_(pa.string()),
    }
)
# Source file metadata attached to each reading.
FILE_METADATA_SCHEMA = pa.schema(
    [*map(ROW_GROUP_SCHEMA.field, ("api_stream", "sync_date", "modified"))]
)


def land_api_readings(
    readings: DataFrame, bronze: str, stream: str = SHARED_FOLDER
) -> None:
    """Append nested readings to an API stream, using the connector's ``sync_date`` partitioning."""
    partition_cols = clock.date_partition_columns(col("sync_date"))
    output_df = (
        readings.withColumns(partition_cols)
        .drop("sync_date")
        .hint("rebalance", *partition_cols)
    )
    output_df.write.parquet(
        f"{bronze}/{API_FOLDER}/{stream}", "append", [*partition_cols], "snappy"
    )


def list_api_files(
    spark: SparkSession,
    bronze: str,
    cities: CityChoice,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """List API files for the given sync dates (default: all), skipping missing partitions."""
    root = files.to_qualified_uri(spark, f"{bronze}/{API_FOLDER}")
    partitions = (
        None
        if dates is None
        else [f"year={day.year:04}/{day:month=%m/day=%d}" for day in dates]
    )
    date_str = regexp_replace(
        "day_folder", r"^year=(\d+)/month=(\d+)/day=(\d+)$|.+", "$1-$2-$3"
    )
    files_df = list_feed(
        spark, root, cities.folders("api_stream"), partitions, ".parquet"
    ).select(
        "uri",
        col("folder").alias("api_stream"),
        date_str.try_cast("date").alias("sync_date"),
        "modified",
    )
    return files_df.dropna(subset="sync_date")


def watch_api_files(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files with the same columns as :func:`list_api_files` and a null ``sync_date``."""
    return stream_files(spark, pattern, files_per_batch).select(
        col("_metadata.file_path").alias("uri"),
        paths.folder(col("_metadata.file_path"), 4).alias("api_stream"),
        lit(None).cast("date").alias("sync_date"),
        col("modificationTime").alias("modified"),
    )


def read_listed_files(
    files_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Read and flatten the files, adding an ``owner`` join key for :func:`build_api_city_lookup`.

    ``record_id`` defaults to the row number and ``extracted_at`` to the file's modification time.
    All footers are validated first; raises ``ValueError`` if any file lacks a required column.
    """
    ship_package(files_df.sparkSession)
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    row_groups_df = materializer(
        repartitioned_df.mapInArrow(
            _list_row_groups, from_arrow_schema(ROW_GROUP_SCHEMA)
        )
    )
    invalid_file = row_groups_df.where(size("missing") > 0).first()
    if invalid_file is not None:
        raise ValueError(
            f"API files lack the columns {invalid_file.missing}, such as {invalid_file.uri}"
        )

    target_schema = to_arrow_schema(StructType.fromDDL(to_ddl(API_READINGS)))
    read_schema = pa.schema(
        [*target_schema, *FILE_METADATA_SCHEMA, ("row_number", pa.int64())]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_group in (
            row_group for batch in batches for row_group in batch.to_pylist()
        ):
            for columns in _read_row_group(row_group, target_schema):
                yield pa.record_batch(columns, schema=read_schema)

    ingestion_cols = {
        "record_id": coalesce("record_id", "row_number"),
        "extracted_at": coalesce("extracted_at", "modified"),
        "owner": coalesce(_city_owner_key(), "api_stream"),
    }
    nested_df = dealt_for_reading(row_groups_df).mapInArrow(
        read_partition, from_arrow_schema(read_schema)
    )
    return flatten_api(
        nested_df.withColumns(ingestion_cols), [*INGESTION_COLUMNS, "owner"]
    )


def read_api_files(
    spark: SparkSession,
    bronze: str,
    cities: CityChoice,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Read flattened readings by sync date (default: all), filling null cities from the stream."""
    readings_df = read_listed_files(list_api_files(spark, bronze, cities, dates))
    lookup_df = cities.configured.selectExpr(
        "api_stream AS owner", "city AS folder_city"
    )
    joined_df = join_lookup(readings_df, lookup_df, ["owner"]).withColumn(
        "city", coalesce("city", "folder_city")
    )
    return cities.narrow(joined_df.drop("owner", "folder_city"))


def build_api_city_lookup(cities_df: DataFrame) -> DataFrame:
    """Map each ``owner`` key (a slash-prefixed city name or a stream directory) to its ``city``."""
    owner_key = explode(array(_city_owner_key(), "api_stream"))
    return cities_df.select("city", owner_key.alias("owner"))


def _city_owner_key() -> Column:
    # Directory names cannot contain a slash, so the prefix prevents collisions with city names.
    return concat(lit("/"), "city")


def _open_parquet(uri: str) -> pq.ParquetFile:
    filesystem, path = files.resolve_arrow_path(uri)
    return pq.ParquetFile(path, filesystem=filesystem, coerce_int96_timestamp_unit="us")


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_groups = []
        for file_info in batch.to_pylist():
            with _open_parquet(file_info["uri"]) as parquet:
                footer, column_names, first_row = (
                    parquet.metadata,
                    parquet.schema_arrow.names,
                    0,
                )
            if missing_cols := [
                name for name in REQUIRED_COLUMNS if name not in column_names
            ]:
                row_groups.append(file_info | {"missing": missing_cols})
                continue
            for index in range(footer.num_row_groups):
                row_group = footer.row_group(index)
                position = {"row_group": index, "first_row": first_row}
                row_groups.append(
                    file_info | position | {"bytes": row_group.total_byte_size}
                )
                first_row += row_group.num_rows
        yield pa.RecordBatch.from_pylist(row_groups, ROW_GROUP_SCHEMA)


def _read_row_group(
    row_group: dict, target_schema: pa.Schema
) -> Iterator[list[pa.Array]]:
    file_metadata = [
        pa.scalar(row_group[field.name], field.type) for field in FILE_METADATA_SCHEMA
    ]
    offset = row_group["first_row"]
    with _open_parquet(row_group["uri"]) as parquet:
        columns = [
            name for name in target_schema.names if name in parquet.schema_arrow.names
        ]
        options = {
            "row_groups": [row_group["row_group"]],
            "columns": columns,
            "use_threads": False,
        }
        for batch in parquet.iter_batches(BATCH_ROWS, **options):
            data_cols = _conform_to_type(
                batch.to_struct_array(), pa.struct(target_schema)
            ).flatten()
            metadata_cols = [pa.repeat(value, len(batch)) for value in file_metadata]
            yield [
                *data_cols,
                *metadata_cols,
                pa.array(np.arange(offset, offset + len(batch))),
            ]
            offset += len(batch)


def _conform_to_type(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to the target type, matching fields by name. Missing or incompatible values are null."""
    types, source_type = pa.types, values.type
    if types.is_dictionary(source_type):
        return _conform_to_type(values.dictionary_decode(), target_type)
    if types.is_struct(target_type) and types.is_struct(source_type):
        source_arrays = dict(
            zip((field.name for field in source_type), values.flatten(), strict=True)
        )
        target_arrays = [
            _conform_to_type(
                source_arrays.get(field.name, pa.nulls(len(values))), field.type
            )
            for field in target_type
        ]
        return pa.StructArray.from_arrays(
            target_arrays, fields=[*target_type], mask=values.is_null()
        )
    if types.is_list(target_type) and (
        types.is_list(source_type) or types.is_large_list(source_type)
    ):
        elements = _conform_to_type(values.values, target_type.value_type)
        return pa.ListArray.from_arrays(
            values.offsets, elements, target_type, mask=values.is_null()
        )
    if types.is_nested(target_type) or types.is_nested(source_type):
        return pa.nulls(len(values), target_type)
    if types.is_floating(target_type) and not (
        types.is_floating(source_type) or types.is_integer(source_type)
    ):
        return _null_unless_matching(values, DECIMAL_PATTERN).cast(target_type)
    if types.is_integer(target_type) and not types.is_integer(source_type):
        return _null_unless_matching(values, INTEGER_PATTERN).cast(target_type)
    if types.is_timestamp(target_type) and not types.is_timestamp(source_type):
        return _null_unless_matching(values, TIMESTAMP_PATTERN).cast(target_type)
    return values.cast(target_type, safe=False)


def _null_unless_matching(values: pa.Array, pattern: str) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(values.cast(pa.string()))
    return pc.if_else(pc.match_substring_regex(trimmed, pattern), trimmed, None)
