"""UTC date and time functions. Epoch arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
YEAR_10000_EPOCH_SECONDS = 253_402_300_800
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1970 to 9999.

    The range check also catches millisecond values passed by mistake.
    """
    return timestamp_seconds(
        when(seconds.between(0, YEAR_10000_EPOCH_SECONDS - 1), seconds)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return timestamp_millis(
        when(millis.between(0, YEAR_10000_EPOCH_SECONDS * 1000 - 1), millis)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS followed by Z or a UTC offset. Return null for invalid input."""
    # Casting the full string would repeat the time zone lookup for every row.
    local_timestamp = substring(text, 1, 19).try_cast("timestamp_ntz")
    local_seconds = (local_timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "bigint"
    )
    offset_seconds = (
        substring(text, 20, 6).try_cast("interval hour to minute").cast("bigint") * 60
    )
    utc_seconds = local_seconds - when(text.endswith("Z"), 0).otherwise(offset_seconds)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), timestamp_seconds(utc_seconds))


def periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length since the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    return pmod(periods_since_epoch(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + seconds.cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def year_earlier(date: Column) -> Column:
    """Return the same date in the previous year. 29 February maps to 28 February."""
    return add_months(date, -12)


def year_month_label(year: Column, month: Column) -> Column:
    return format_string("%04d-%02d", year, month)


def date_partition_columns(date: Column) -> dict[str, Column]:
    """Return the zero-padded year, month and day partition columns used for raw data."""
    date_str = date.cast("string")
    return {
        "year": substring_index(date_str, "-", 1),
        "month": substring(date_str, -5, 2),
        "day": substring(date_str, -2, 2),
    }
