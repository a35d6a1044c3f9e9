"""Weakly connected components by alternating large-star and small-star rounds.

Each undirected edge is held once as ``(x, p)`` with ``x > p`` (child, parent).
A *large-star* round links every vertex's children to the smallest vertex in
its neighbourhood; a *small-star* round links a vertex and all its parents to
its smallest parent.  Alternating the two contracts every component into a
star around its lowest id in a logarithmic number of rounds (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), unlike label
propagation, whose round count grows with the diameter.

Every round is a few aggregations and equi-joins; hot parents (a hub that ends
up owning a third of the edges) are handled by partial aggregation and by
adaptive execution splitting skewed join partitions.  The edge set is
checkpointed each round, and the loop ends when a round leaves it unchanged
(compared by count and an order-independent hash sum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, keep, scratch


def _large_star(e: DataFrame) -> DataFrame:
    low = e.groupBy(F.col("x").alias("u")).agg(F.min("p").alias("m"))
    return (e.join(low, e["p"] == low["u"], "left")
            .select("x", F.coalesce(F.col("m"), F.col("p")).alias("p"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("x").agg(F.min("p").alias("m"))
    moved = (e.join(low, "x").where(F.col("p") != F.col("m"))
             .select(F.col("p").alias("x"), F.col("m").alias("p")))
    return moved.unionByName(low.select("x", F.col("m").alias("p"))).distinct()


def _signature(e: DataFrame) -> tuple[int, int]:
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("x", "p").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def star_forest(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Contract ``src, dst`` edges to ``x, p``: each non-root vertex and its root.

    The root of a component is its lowest id; roots and vertices without edges
    do not appear as ``x``.
    """
    e = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                    .select(F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("p"))
                    .distinct())
    sig = _signature(e)
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        e = cut_lineage(_small_star(_large_star(e)))
        rounds += 1
        new_sig = _signature(e)
        if new_sig == sig:
            return e
        sig = new_sig


def weak_components(vertex_ids: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, component``: the lowest vertex id of each vertex's weak component.

    Edge direction is ignored; loops and parallel edges change nothing; a
    vertex without edges is its own component.
    """
    with scratch(vertex_ids.sparkSession):
        forest = star_forest(edges, max_rounds)
        return keep(vertex_ids.join(forest, vertex_ids["id"] == forest["x"], "left")
                    .select("id", F.coalesce(F.col("p"), F.col("id")).alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    """``component, vertices`` from ``id, component`` labels."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
