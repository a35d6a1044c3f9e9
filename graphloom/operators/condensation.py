"""The graph of strong components: which lead to which, and where each lies.

With every strong component drawn together to one vertex, what is left of a
graph has no circles.  Its vertices can be put on levels that all edges ascend,
and around the largest component, the core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.adjacency import build_adjacency, expand, with_salts
from graphloom.operators.components import weak_components
from graphloom.operators.paths import hop_distances, reversed_edges
from graphloom.session import cut_lineage, keep, scratch


def condense(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst``: each ordered pair of components joined by an edge, once; ``labels`` has ``id, component``."""
    start = labels.select(F.col("id").alias("src"), F.col("component").alias("a"))
    end = labels.select(F.col("id").alias("dst"), F.col("component").alias("b"))
    return (edges.select("src", "dst").distinct().join(start, "src").join(end, "dst").where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())


def levels(ids: DataFrame, links: DataFrame, max_levels: int | None = None) -> DataFrame:
    """``id, level``: the most edges on any path of an acyclic graph that ends in each vertex.

    Layer by layer: a path of k edges ends where an edge leaves the end of one
    of k - 1.  More than ``max_levels`` layers raise.
    """
    adj = build_adjacency(links)
    try:
        with scratch(ids.sparkSession):
            layer = cut_lineage(with_salts(adj, ids.select("id")))
            reached, level = layer.select("id", F.lit(0).alias("level")), 0
            while True:
                layer = cut_lineage(expand(adj, layer, []).select(F.col("dst").alias("id"), F.col("dst_salts").alias("salts")).distinct())
                if layer.isEmpty():
                    return keep(reached.groupBy("id").agg(F.max("level").alias("level")))
                level += 1
                if max_levels is not None and level > max_levels:
                    raise RuntimeError(f"the graph has paths of more than {max_levels} edges")
                reached = reached.unionByName(layer.select("id", F.lit(level).alias("level")))
                if level % 16 == 0:
                    reached = cut_lineage(reached.groupBy("id").agg(F.max("level").alias("level")))
    finally:
        adj.release()


def regions(sizes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, region``: where each component lies from the core, the one with the most vertices (ties: the lowest id).

    ``sizes`` has ``id, vertices``.  Regions are ``core``; ``in``, from where the core
    can be reached; ``out``, what the core reaches; ``tendril``, joined to the core
    only when direction is ignored; ``apart``.
    """
    with scratch(sizes.sparkSession):
        core = cut_lineage(sizes.orderBy(F.desc("vertices"), "id").limit(1).select(F.lit(0).alias("key"), "id"))
        ahead = hop_distances(links, core).select("id", F.lit(True).alias("ahead"))
        behind = hop_distances(reversed_edges(links), core).select("id", F.lit(True).alias("behind"))
        weak = weak_components(sizes.select("id"), links)
        around = weak.join(weak.join(core, "id", "left_semi").select("component"), "component", "left_semi").select("id", F.lit(True).alias("near"))
        region = (F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("behind"), "in").when(F.col("ahead"), "out")
                  .when(F.col("near"), "tendril").otherwise("apart"))
        return keep(sizes.select("id").join(ahead, "id", "left").join(behind, "id", "left").join(around, "id", "left")
                    .select("id", region.alias("region")))
