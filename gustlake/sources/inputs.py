"""Helpers for reading and previewing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gustlake.schemas import CITIES, MESSAGE_LOG, OBSERVATIONS, UPLOADS, Schema, to_ddl
from gustlake.sources import files

# API readings are omitted because their schema depends on what the provider sends.
INPUT_SCHEMAS = {
    "cities": CITIES,
    "history_uploads": UPLOADS,
    "weather_messages": MESSAGE_LOG,
    "observations": OBSERVATIONS,
}
BINARY_FILE_SCHEMA: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    reader = (
        spark.read.schema(to_ddl(INPUT_SCHEMAS[name]))
        if name in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(files.escape_glob(table_path(data_dir, name)))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Useful before parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_parquet_recursive(
    spark: SparkSession, path: str, plain_folders: bool = False
) -> DataFrame:
    """Read all Parquet files under a path, merging their schemas.

    Directories named ``column=value`` become partition columns unless ``plain_folders`` is set.
    """
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=plain_folders)
    return reader.option("pathGlobFilter", "*.parquet").parquet(files.escape_glob(path))


def stream_files(
    spark: SparkSession,
    pattern: str,
    files_per_batch: int | None = None,
    parquet_schema: Schema | None = None,
) -> DataFrame:
    """Stream incoming files whose path or directory matches a glob pattern.

    Returns the files' rows if ``parquet_schema`` is given, otherwise one row per file.
    """
    reader = spark.readStream.format("parquet" if parquet_schema else "binaryFile")
    reader = reader.schema(to_ddl(parquet_schema or BINARY_FILE_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    # By default Spark skips files over a week older than the newest, such as restored files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark requires a non-glob path to be a directory, so add braces to make it a glob.
    parent, separator, name = pattern.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")


def preview(df: DataFrame, num_rows: int = 5, last_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``num_rows`` rows, after sorting descending by ``last_by`` if given."""
    return (df.orderBy(*map(desc, last_by)) if last_by else df).limit(num_rows)
