"""Read and write uploaded hourly history files, each a single multi-line JSON document."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    regexp_extract,
    split,
    unix_micros,
    when,
)

from gustlake.functions.keys import city_key
from gustlake.session import ARROW_BATCH_BYTES, lowered
from gustlake.sources import files
from gustlake.sources.bronze import (
    SHARED_FOLDER,
    UPLOAD_FOLDER,
    CityChoice,
    dealt_for_reading,
    list_feed,
)
from gustlake.sources.package import ship_package
from gustlake.sources.scratch import Materializer, materialize

# Arrow batch size limit for documents sent to a Python task. Larger documents are not split.
LANDED_BYTES = 2 * 2**20


def land_uploads(uploads: DataFrame, bronze: str) -> int:
    """Write each ``body`` to its shared ``ingest_date`` partition and return the file count.

    Files are named ``<file_id>_<city key>.json``. Spark's writers don't support custom file names,
    so tasks write a hidden temporary file and rename it. A retried task writes the same files.
    """
    spark = uploads.sparkSession
    shared_uri = files.to_qualified_uri(
        spark, f"{bronze}/{UPLOAD_FOLDER}/{SHARED_FOLDER}"
    )
    files.make_directory(spark, f"{bronze}/{UPLOAD_FOLDER}")
    ship_package(spark)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_arrow_path(shared_uri)
        for batch in batches:
            for partition_dir in batch["folder"].unique().to_pylist():
                filesystem.create_dir(f"{root}/{partition_dir}")
            for upload in batch.to_pylist():
                partition_dir = f"{root}/{upload['folder']}"
                temp_path = f"{partition_dir}/.{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(upload["content"])
                filesystem.move(temp_path, f"{partition_dir}/{upload['name']}")
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = uploads.select(
        concat(lit("ingest_date="), col("ingest_date").cast("string")).alias("folder"),
        format_string("%d_%d.json", "file_id", city_key(col("city"))).alias("name"),
        col("body").cast("binary").alias("content"),
    )
    with lowered(spark, ARROW_BATCH_BYTES, LANDED_BYTES):
        return (
            files_df.mapInArrow(write_files, "files bigint")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )


def read_upload_files(
    spark: SparkSession,
    bronze: str,
    cities: CityChoice,
    dates: Sequence[dt.date] | None = None,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return one row per file with its ``owner``, ingest date, ``file_id``, name and body.

    Reads all dates unless ``dates`` is given. Each file is read whole, decoded with its detected
    JSON encoding and parsed separately later, so no schema is inferred across files and a malformed
    file cannot affect the others. Files in a per-city directory use their upload time as the file
    ID. Use :func:`build_upload_city_lookup` to map owners to cities.
    """
    root = files.to_qualified_uri(spark, f"{bronze}/{UPLOAD_FOLDER}")
    date_dirs = None if dates is None else [f"ingest_date={date}" for date in dates]
    is_shared = col("folder") == SHARED_FOLDER
    name_parts = split("name", "[_.]")
    # Prefix city keys with a slash so they cannot collide with directory names.
    owner = when(is_shared, concat(lit("/"), get(name_parts, 1))).otherwise(
        col("folder")
    )
    id_from_name = get(name_parts, 0).try_cast("bigint")
    date = regexp_extract("day_folder", "^ingest_date=([^/]+)$", 1).try_cast("date")
    listing_df = list_feed(
        spark, root, cities.folders("upload_prefix"), date_dirs, ".json"
    ).select(
        owner.alias("owner"),
        date.alias("ingest_date"),
        when(is_shared, id_from_name)
        .otherwise(unix_micros("modified"))
        .alias("file_id"),
        col("name").alias("file_name"),
        "uri",
        "bytes",
    )
    files_df = dealt_for_reading(
        materializer(listing_df.dropna(subset="ingest_date"))
    ).drop("bytes")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            filesystem, path = files.resolve_arrow_path(file["uri"][0].as_py())
            with filesystem.open_input_stream(path) as stream:
                content = stream.read()
            body = content.decode(json.detect_encoding(content), errors="replace")
            yield file.drop_columns("uri").append_column(
                "body", pa.array([body], pa.string())
            )

    return files_df.mapInArrow(
        read_files, files_df.withColumnRenamed("uri", "body").schema
    )


def build_upload_city_lookup(cities_df: DataFrame) -> DataFrame:
    """Map each ``owner`` (an upload directory or a file name's city key) to its ``city``."""
    key_owner = format_string("/%d", city_key(col("city")))
    return cities_df.select(
        "city", explode(array("upload_prefix", key_owner)).alias("owner")
    )
