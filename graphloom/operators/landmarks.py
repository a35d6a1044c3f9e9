"""Distances to and from landmarks, kept to bound the distance of any pair.

A way by a landmark is never shorter than the shortest one, and by the triangle
inequality two vertices are at least as far apart as their distances to a
landmark differ.  So a few stored rows for each end answer roughly, without a
search, how far one vertex is from another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph
from graphloom.operators.paths import hop_distances, reversed_edges


def most_linked(graph: Graph, count: int) -> DataFrame:
    """``id`` of the ``count`` vertices with the most incoming edge rows, ties to the lowest id."""
    incoming = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return (graph.vertex_ids().join(incoming, "id", "left").orderBy(F.coalesce("n", F.lit(0)).desc(), "id").limit(count).select("id"))


def landmark_index(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """``id, landmark, to_hops, from_hops``: hops from each vertex to a landmark and back, null where there is no way."""
    marks = landmarks.select(F.col("id").alias("key"), "id")
    there = hop_distances(reversed_edges(graph.edge_pairs()), marks).withColumnRenamed("hops", "to_hops")
    back = hop_distances(graph.edge_pairs(), marks).withColumnRenamed("hops", "from_hops")
    return there.join(back, ["key", "id"], "full").select("id", F.col("key").alias("landmark"), "to_hops", "from_hops")


def distance_bounds(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``origin, destination, lower, upper`` for the pairs that have a landmark in common.

    If there is a path, its least number of edges lies between the two; ``upper``
    is null if no landmark is on a way from origin to destination.
    """
    start = index.select(F.col("id").alias("origin"), "landmark", F.col("to_hops").alias("o_to"), F.col("from_hops").alias("o_from"))
    end = index.select(F.col("id").alias("destination"), "landmark", F.col("to_hops").alias("d_to"), F.col("from_hops").alias("d_from"))
    return (pairs.select("origin", "destination").distinct().join(start, "origin").join(end, ["destination", "landmark"])
            .groupBy("origin", "destination")
            .agg(F.greatest(F.lit(0), F.max(F.col("o_to") - F.col("d_to")), F.max(F.col("d_from") - F.col("o_from"))).alias("lower"),
                 F.min(F.col("o_to") + F.col("d_from")).alias("upper")))
