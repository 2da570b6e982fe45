"""Parse, validate and serialize live messages. All functions support streaming and batch input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    to_json,
    unix_millis,
    when,
)

from gustlake.functions import clock, documents
from gustlake.functions.numeric import finite_or_null
from gustlake.schemas import MEASUREMENT_COLUMNS, PAYLOAD, SILVER, SILVER_KEY

# Default src_system for live messages that do not specify a source.
DEFAULT_SOURCE = "openweather"
PAYLOAD_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def parse_messages(log: DataFrame) -> DataFrame:
    """Add the ten payload fields, ``is_object`` and the event time. No messages are dropped."""
    # Wrap the parse in a generator so it runs once. With a plain projection, predicate pushdown
    # would re-parse the payload for every field that a filter references.
    content = explode_outer(array(documents.parse_object(col("payload"), PAYLOAD)))
    fields = {name: col(f"content.{name}") for name in PAYLOAD}
    numeric = {
        name: finite_or_null(fields[name])
        for name, dtype in PAYLOAD.items()
        if dtype == "double"
    }
    derived = {
        "is_object": col("content").isNotNull(),
        "event_ts": clock.parse_iso_timestamp(fields["datetime_utc"]),
    }
    return (
        log.withColumn("content", content)
        .withColumns(fields | numeric | derived)
        .drop("content")
    )


def rejection_reason() -> Column:
    """Return the reason a parsed message fails validation, or null if it is valid."""
    return (
        when(~col("is_object"), "not_an_object")
        .when(coalesce("city", lit("")) == "", "no_city")
        .when(col("event_ts").isNull(), "no_time")
    )


def usable_messages(log: DataFrame) -> DataFrame:
    """Parse messages and keep those that have a city and an event time."""
    return parse_messages(log).filter(rejection_reason().isNull())


def messages_to_readings(messages: DataFrame) -> DataFrame:
    """Map valid messages to silver measurements. Columns absent from the feed are null or 0."""
    mapping = {
        "timezone_off": lit(0),
        "temp": col("temp_c"),
        "rain_1h": lit(0.0),
        "snow_1h": lit(0.0),
        "src_system": coalesce("source", lit(DEFAULT_SOURCE)),
        **{
            name: col(name)
            for name in ("lat", "lon", "humidity", "pressure", "wind_speed")
        },
    }
    measures = {
        name: mapping.get(name, lit(None)).try_cast(SILVER[name])
        for name in MEASUREMENT_COLUMNS
    }
    return messages.withColumns(measures).select(*SILVER_KEY, *MEASUREMENT_COLUMNS)


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Convert flattened API readings to the pollers' message log format, skipping failed calls.

    Append the result to the live feed to backfill poller outages. Responses are deduplicated by
    ``record_id``. The message ID is the record ID with the sign bit set, so it cannot collide with
    a log offset.
    """
    fields = {name: col(name) for name in PAYLOAD} | {
        "source": lit(DEFAULT_SOURCE),
        "ts": unix_millis("extracted_at"),
        "datetime_utc": col("event_ts"),
        "temp_c": col("temp"),
    }
    content = struct(*(field.alias(name) for name, field in fields.items()))
    valid_df = readings.filter(col("event_ts").isNotNull()).dropDuplicates(
        ["record_id"]
    )
    return valid_df.select(
        col("record_id").bitwiseOR(lit(-(2**63))).alias("message_id"),
        col("extracted_at").alias("received_at"),
        to_json(content, PAYLOAD_FORMAT).alias("payload"),
    )
