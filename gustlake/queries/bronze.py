"""Bronze layer queries: raw feed records and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gustlake.operators import quality
from gustlake.operators.discovery import discover_fields
from gustlake.operators.enrich import with_finite_measures
from gustlake.operators.records import UPLOAD_SOURCE, flatten_api, flatten_uploads
from gustlake.queries.stages import create_lake
from gustlake.sources.api_files import (
    INGESTION_COLUMNS,
    land_api_readings,
    read_api_files,
)
from gustlake.sources.bronze import CityChoice
from gustlake.sources.inputs import read_table, spread


def _api_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_api(read_table(spark, data_dir, "api_readings"), INGESTION_COLUMNS)


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each API response into a typed reading, keeping duplicates and invalid rows."""
    return flatten_api(
        read_table(spark, data_dir, "api_readings"), ["record_id", "city"]
    )


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record in the uploaded JSON documents into a typed reading."""
    uploads = spread(read_table(spark, data_dir, "history_uploads"))
    records = flatten_uploads(uploads, ["file_id", "city"])
    return records.select(*dict.fromkeys(["file_id", "position", *records.columns]))


def load_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, rejected, duplicate and retained rows per source, city and load date."""
    api_readings = _api_deliveries(spark, data_dir).withColumnRenamed(
        "sync_date", "load_date"
    )
    uploads = read_table(spark, data_dir, "history_uploads")
    uploads = uploads.withColumnRenamed("ingest_date", "load_date")
    upload_readings = flatten_uploads(
        spread(uploads), ["city", "load_date"], members=["dt"]
    )
    return quality.count_load_outcomes(
        api_readings.unionByName(upload_readings, allowMissingColumns=True),
        uploads.withColumn("src_system", lit(UPLOAD_SOURCE)),
        read_table(spark, data_dir, "cities"),
    )


def bronze_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write API readings partitioned by sync date, read them back and count date mismatches."""
    bronze = create_lake(spark).bronze
    cities = read_table(spark, data_dir, "cities")
    land_api_readings(read_table(spark, data_dir, "api_readings"), bronze)
    return quality.count_partition_mismatches(
        read_api_files(spark, bronze, CityChoice(cities)), cities
    )


def upload_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type in the uploads to detect schema drift before loading."""
    return discover_fields(read_table(spark, data_dir, "history_uploads"))


def api_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate API readings, reporting delivery counts and temperature revisions."""
    return quality.summarise_revisions(_api_deliveries(spark, data_dir))


def api_sync_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and missed daily syncs for each configured city."""
    cities = read_table(spark, data_dir, "cities")
    return quality.sync_coverage(_api_deliveries(spark, data_dir), cities)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare API temperatures with the nearest uploaded reading within 30 minutes, per city."""
    observations = with_finite_measures(read_table(spark, data_dir, "observations"))
    upload_readings = observations.filter(col("src_system") == UPLOAD_SOURCE)
    return quality.temperature_agreement(
        api_revisions(spark, data_dir), upload_readings
    )
