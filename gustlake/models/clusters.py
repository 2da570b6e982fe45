"""K-means clustering of the cities' daily score profiles.

Lloyd's algorithm is initialized with equal-sized groups of cities ordered by mean score, so the
result is deterministic and never worse than that grouping. MLlib's k-means does not accept a custom
initialization. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    element_at,
    floor,
    from_json,
    lit,
    map_entries,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_keys,
    zip_with,
)

from gustlake.operators.ranking import with_preceding_weight
from gustlake.sources.scratch import materialize

HOURS_PER_DAY = 24
# Maximum centroid shift at convergence. No city is then closer to another centroid than to its own
# by more than twice this value.
CONVERGENCE_TOLERANCE = 0.004

Centroids = dict[int, list[float]]


@dataclass(frozen=True)
class Clustering:
    """Each city's cluster and centroid distance, and each cluster's mean score by local hour."""

    cities: DataFrame
    centres: DataFrame


def cluster_profiles(hourly_profiles: DataFrame, num_clusters: int = 5) -> Clustering:
    """Cluster the cities that have an ``rps_mean`` for all 24 local hours."""
    hourly_scores = sort_array(collect_list(struct("local_hour", "rps_mean")))
    profiles = materialize(
        hourly_profiles.groupBy("city_name")
        .agg(
            hourly_scores["rps_mean"].alias("profile"),
            avg("rps_mean").alias("profile_mean"),
        )
        .filter(size("profile") == HOURS_PER_DAY)
    )
    ranked = with_preceding_weight(profiles, [], ["profile_mean", "city_name"], lit(1))
    initial_cluster = floor(
        col("ahead") * num_clusters / max(profiles.count(), 1)
    ).cast("int")
    assignments = ranked.withColumn("cluster", initial_cluster)

    centroids, max_shift = _compute_centroids(assignments), math.inf
    while centroids and max_shift > CONVERGENCE_TOLERANCE:
        assignments = profiles.withColumn("cluster", _nearest_centroid(centroids))
        previous, centroids = centroids, _compute_centroids(assignments)
        max_shift = max(
            math.dist(previous[label], centroid)
            for label, centroid in centroids.items()
        )

    assigned_centroid = element_at(_centroids_to_map(centroids), col("cluster"))
    cities = assignments.select(
        "city_name",
        "cluster",
        _distance(assigned_centroid).alias("distance"),
        "profile_mean",
    )
    centroids_df = hourly_profiles.sparkSession.tvf.explode(
        _centroids_to_map(centroids)
    ).toDF("cluster", "profile")
    hourly_means = centroids_df.select(
        "cluster", posexplode("profile").alias("local_hour", "rps_mean")
    )
    return Clustering(cities, hourly_means)


def _compute_centroids(assignments: DataFrame) -> Centroids:
    hourly_scores = assignments.select(
        "cluster", posexplode("profile").alias("hour", "score")
    )
    centroids: Centroids = {}
    for label, _, mean in sorted(
        hourly_scores.groupBy("cluster", "hour").avg("score").collect()
    ):
        centroids.setdefault(label, []).append(mean)
    return centroids


def _centroids_to_map(centroids: Centroids) -> Column:
    """Build a map column from one JSON literal, which is much faster than one literal per value."""
    by_label = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    return transform_keys(by_label, lambda label, _: label.cast("int"))


def _distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Centroids) -> Column:
    def to_distance_struct(entry: Column) -> Column:
        return struct(
            _distance(entry["value"]).alias("distance"), entry["key"].alias("label")
        )

    return array_min(
        transform(map_entries(_centroids_to_map(centroids)), to_distance_struct)
    )["label"]
