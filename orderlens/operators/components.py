"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs a logarithmic number of iterations even for long chains, and never increases the edge count.
Each node's minimum neighbour is aggregated and joined back, so no task holds a full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import lookup_join
from orderlens.session import drop_materialized, materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by its minimum node."""
    forest = star_forest(edges, src, dst)
    return forest.union(forest.select("component", "component").distinct())


def star_forest(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return materialized `connected_components` rows, excluding each component's minimum node."""
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.where(F.col("low") < F.col("high")))
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        drop_materialized(previous_edges, large_star_edges)
    return edges.select("high", "low").toDF("node", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _smallest_neighbours(edges), ["high"], "inner")
    return joined.select(node.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    has_extra_edges = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
