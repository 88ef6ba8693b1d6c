"""Connected components of a graph of any size and diameter.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges
are rewired towards smaller nodes until every component is a star around its minimum node. It
converges in a logarithmic number of iterations, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from votegaps.operators.joins import join_skewed
from votegaps.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``.

    ``edges`` has the columns ``high`` and ``low``, with ``high`` greater than ``low``.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous)
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_skewed(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
