"""Spatial join that matches coordinates to the nearest configured city.

Coordinates are converted to points on the unit sphere, which avoids special cases at the date line
and the poles. Space is divided into a 3D grid, and each city is indexed in the cells (at most
eight) that its search radius overlaps. The search is then an equi-join on the grid cell, run once
per distinct position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    nvl2,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from gustlake.operators.joins import join_lookup
from gustlake.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
MATCH_RADIUS_KM = 25.0
KM_DECIMALS = 6
AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ["lat", "lon"]


def _has_valid_coordinates() -> Column:
    return coalesce(
        col("lat").between(-90, 90) & col("lon").between(-180, 180), lit(False)
    )


def _unit_vector() -> list[Column]:
    lat, lon = radians("lat"), radians("lon")
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in km. The formula is numerically stable at short distances."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    lon_scale = cos(radians(lat)) * cos(radians(other_lat))
    half_chord = sqrt(
        haversine(other_lat - lat) + lon_scale * haversine(other_lon - lon)
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def find_nearest_cities(
    positions: DataFrame, cities: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Return ``matched_city`` and ``distance_km`` for each distinct position with a city in range.

    Distances are rounded to the millimetre, and ties are broken by city name in code point order.
    """
    chord = 2 * math.sin(min((radius_km + 1e-3) / EARTH_RADIUS_KM, math.pi) / 2)

    def to_cell(coordinate: Column) -> Column:
        return floor(coordinate / (2 * chord))

    grid = cities.filter(_has_valid_coordinates())
    for axis, coord in zip(AXES, _unit_vector(), strict=True):
        grid = grid.withColumn(
            axis, explode(sequence(to_cell(coord - chord), to_cell(coord + chord)))
        )
    grid = grid.selectExpr(
        *AXES, "city AS matched_city", "lat AS city_lat", "lon AS city_lon"
    )
    points = (
        positions.filter(_has_valid_coordinates()).select(COORDINATE_COLUMNS).distinct()
    )
    indexed_points = points.withColumns(
        dict(zip(AXES, map(to_cell, _unit_vector()), strict=True))
    )

    distance = F.round(
        great_circle_km(*map(col, (*COORDINATE_COLUMNS, "city_lat", "city_lon"))),
        KM_DECIMALS,
    )
    candidates = (
        indexed_points.join(grid, [*AXES])
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
    )
    nearest = candidates.groupBy(COORDINATE_COLUMNS).agg(
        F.min(struct("distance_km", "matched_city")).alias("best")
    )
    return nearest.select(*COORDINATE_COLUMNS, "best.matched_city", "best.distance_km")


def match_unknown_cities(
    readings: DataFrame, cities: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Match distinct readings whose ``city`` is null or not configured to the nearest city.

    ``outcome`` is 'matched', 'too_far' or 'no_position'; only matched rows have a ``matched_city``.
    """
    unmatched_df = materialize(
        join_lookup(readings, cities.select("city"), ["city"], "left_anti").distinct()
    )
    matches = materialize(find_nearest_cities(unmatched_df, cities, radius_km))
    outcome = when(~_has_valid_coordinates(), "no_position").otherwise(
        nvl2("matched_city", lit("matched"), lit("too_far"))
    )
    return join_lookup(unmatched_df, matches, COORDINATE_COLUMNS).withColumn(
        "outcome", outcome
    )
