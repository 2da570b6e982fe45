"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from gustlake.llm.common.skew import SkewedKeys
from gustlake.sources.scratch import ScratchSpace


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``links`` is a two-column edge list. A node's parent is its smallest neighbour. Each iteration
    points a node at its grandparent and moves its other edges to the parents of their endpoints
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", SOSA 2019).
    Path lengths halve in every iteration, the edge count never grows, and each component converges
    to a star. Every iteration is checkpointed to ``scratch``.
    """
    src, dst = map(col, links.columns)
    edges = scratch.store(_build_edges(links, src, dst, lit(True)))
    while not edges.filter("moved").isEmpty():
        previous_edges = edges
        edges = scratch.store(_compress_paths(edges.drop("moved")))
        scratch.release(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _build_edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return (
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    skewed_keys = SkewedKeys.of(
        edges.select(explode(array("high", "low")).alias("high")), ["high"]
    )
    with_parents = skewed_keys.join(edges, parents, "low")
    with_parents = replace(skewed_keys, keys=("low",)).join(
        with_parents, parents.toDF("low", "beyond"), "high", "left"
    )
    is_parent_edge = col("low") == col("parent")
    return _build_edges(
        with_parents,
        when(is_parent_edge, col("high")).otherwise(col("parent")),
        coalesce("beyond", "low"),
        ~is_parent_edge | col("beyond").isNotNull(),
    )
