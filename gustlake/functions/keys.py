"""Surrogate keys derived from natural keys alone, so facts can be keyed without a dimension join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, day, lit, month, xxhash64, year

UNKNOWN = "Unknown"
SHORT_KEY_COUNT = 1_000_000


def coalesce_unknown(label: Column) -> Column:
    return coalesce(label, lit(UNKNOWN))


def date_key(date: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(date) * 10_000 + month(date) * 100 + day(date)


def city_key(name: Column) -> Column:
    """Return a 64-bit hash of the exact city name."""
    return xxhash64(name)


def weather_key(group: Column, description: Column) -> Column:
    """Hash both columns without concatenating them, so ('a_b', 'c') and ('a', 'b_c') differ."""
    return xxhash64(coalesce_unknown(group), coalesce_unknown(description))


def short_key(name: Column) -> Column:
    """Return the legacy six-digit gold key. Collisions become likely at about 1,200 names."""
    return (F.abs(F.hash(name).cast("bigint")) % SHORT_KEY_COUNT).cast("int")
