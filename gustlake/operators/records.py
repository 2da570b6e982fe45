"""Flatten nested API and uploaded records into typed readings.

Both feeds use the provider's record layout, one as Parquet structs and the other as JSON, so they
share one mapping. Missing or invalid fields become null without affecting the rest of the record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NullType, NumericType, StructType

from gustlake.functions import clock, documents
from gustlake.functions.numeric import finite_or_null, parse_number
from gustlake.schemas import SILVER, UPLOADED_RECORD

# src_system values for API readings and uploaded history.
API_SOURCE = "airbyte"
UPLOAD_SOURCE = "manual"

# Deduplication order within a feed: keep the version that sorts highest on these columns.
API_PRECEDENCE = ("extracted_at", "record_id")
UPLOAD_PRECEDENCE = ("ingest_date", "file_id", "file_name", "position")

# Nested field paths for the measures that need no fallback.
MEASURE_FIELD_PATHS = {
    "temp": ("main", "temp"),
    "feels_like": ("main", "feels_like"),
    "humidity": ("main", "humidity"),
    "pressure": ("main", "pressure"),
    "wind_speed": ("wind", "speed"),
    "wind_deg": ("wind", "deg"),
    "clouds_pct": ("clouds", "all"),
}

# Field names for the last hour's rain or snow: the provider's, and the connector's normalised form.
HOURLY_PRECIP_FIELDS = ("1h", "_1h")


@dataclass(frozen=True)
class StructFields:
    """Accessor for nested fields that resolves paths missing from the schema to null."""

    schema: StructType

    def _find(self, *path: str | int) -> tuple[Column, DataType]:
        value, data_type = None, self.schema
        for segment in path:
            if isinstance(data_type, ArrayType) and isinstance(segment, int):
                value = get(value, segment)
                data_type = data_type.elementType
            elif isinstance(data_type, StructType) and segment in data_type.names:
                value = col(segment) if value is None else value[segment]
                data_type = data_type[segment].dataType
            else:
                return lit(None), NullType()
        return value, data_type

    def text(self, *path: str | int) -> Column:
        return self._find(*path)[0].cast("string")

    def number(self, *path: str) -> Column:
        value, data_type = self._find(*path)
        if isinstance(data_type, NumericType):
            return value.cast("double")
        return parse_number(value.cast("string"))

    def has(self, name: str) -> Column:
        return self._find(name)[0].isNotNull()


def _flatten(
    records: DataFrame, passthrough_cols: Sequence[str], source: str
) -> DataFrame:
    fields = StructFields(records.schema)

    def get_measure(data_type: str, *path: str) -> Column:
        return fields.number(*path).try_cast(data_type)

    def get_coordinate(axis: str) -> Column:
        nested = fields.number("coord", axis)
        flat = fields.number(axis)
        return when(fields.has("coord"), nested).otherwise(flat)

    def get_hourly_precip(precip_type: str) -> Column:
        return coalesce(
            *(
                finite_or_null(fields.number(precip_type, name))
                for name in HOURLY_PRECIP_FIELDS
            ),
            lit(0.0),
        )

    columns = {
        "event_ts": get_measure("bigint", "dt"),
        "timezone_off": coalesce(get_measure("int", "timezone"), lit(0)),
        "lat": get_coordinate("lat"),
        "lon": get_coordinate("lon"),
        **{
            name: get_measure(SILVER[name], *path)
            for name, path in MEASURE_FIELD_PATHS.items()
        },
        "rain_1h": get_hourly_precip("rain"),
        "snow_1h": get_hourly_precip("snow"),
        "weather_main": fields.text("weather", 0, "main"),
        "weather_desc": fields.text("weather", 0, "description"),
        "uv_index": fields.number("uv_index"),
        "src_system": lit(source),
    }
    # Validate numbers in a separate projection so that each check does not re-parse the string.
    parsed = records.select(
        *passthrough_cols, *(column.alias(name) for name, column in columns.items())
    )
    cols_to_validate = ("lat", "lon", "temp", "feels_like", "wind_speed", "uv_index")
    validated_cols = {name: finite_or_null(col(name)) for name in cols_to_validate}
    return parsed.withColumns(
        validated_cols | {"event_ts": clock.from_epoch_seconds(col("event_ts"))}
    )


def flatten_api(readings: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Flatten each API row into a reading, with ``passthrough_cols`` first. Supports streaming."""
    return _flatten(readings, passthrough_cols, API_SOURCE)


def flatten_uploads(
    uploads: DataFrame,
    passthrough_cols: Sequence[str],
    members: Sequence[str] = tuple(UPLOADED_RECORD),
    with_unreadable: bool = False,
) -> DataFrame:
    """Flatten each ``body`` record into a reading, with ``passthrough_cols`` and position first.

    Spark cannot prune the JSON parsing, so pass ``members`` when only a few fields are needed; the
    rest are treated as missing. ``with_unreadable`` adds a row with a null position for each body
    that is not a JSON array or object.
    """
    schema = {name: UPLOADED_RECORD[name] for name in members}
    json_records = documents.split_records(col("body"))
    if with_unreadable:
        json_records = coalesce(json_records, array(lit(None).cast("string")))
    exploded = uploads.select(
        *passthrough_cols, posexplode(json_records).alias("index", "text")
    )
    position = when(col("text").isNotNull(), col("index") + 1).alias("position")
    # Parse inside a generator so it runs once per record, however many fields a filter references.
    record = inline_outer(array(documents.parse_record(col("text"), schema)))
    array_fields = {
        name: data_type
        for name, data_type in schema.items()
        if data_type.startswith("array")
    }
    first_objects = {
        name: documents.first_object(col(name), data_type)
        for name, data_type in array_fields.items()
    }
    records = exploded.select(*passthrough_cols, position, record).withColumns(
        first_objects
    )
    return _flatten(records, [*passthrough_cols, "position"], UPLOAD_SOURCE)
