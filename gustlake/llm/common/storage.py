"""Manifest-based commit protocol for file formats that Spark has no writer for.

Tasks may fail or be retried, so each attempt writes to new random file names and returns them as
rows. Spark commits the rows of one attempt per task as the directory's manifest. Only files listed
in the manifest are part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustlake.sources import files

MANIFEST = "manifest"


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory and return its URI. Raise if it already has a manifest."""
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(
            f"{output_dir} has been written already; choose a new folder"
        )
    files.make_directory(spark, output_dir)
    return files.to_qualified_uri(spark, output_dir)


def publish_manifest(manifest_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the manifest atomically and read it back."""
    spark = manifest_df.sparkSession
    staging_dir = files.ManagedDirectory(spark, output_dir, "draft")
    manifest_df.write.parquet(staging_dir.path)
    files.rename(spark, staging_dir.path, f"{output_dir}/{MANIFEST}")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    if not files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileNotFoundError(
            f"{output_dir} has no manifest; its write did not finish"
        )
    return spark.read.parquet(files.escape_glob(f"{output_dir}/{MANIFEST}"))
