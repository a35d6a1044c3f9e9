"""Strongly connected components by trimming and forward/backward colouring.

Loops and parallel edges are removed first; they never change which vertices
reach each other.  Then, repeatedly on what is left:

1. *Trim*: a vertex with no remaining in-edge or no remaining out-edge lies on
   no cycle, so it is its own component.
2. *Colour forward*: of the vertices that reach it, every vertex takes the one
   that comes first by ``(hash, id)`` as its colour (label propagation along the
   edges, frontier only).
3. *Close backward*: a vertex whose colour is its own id is the root of its
   component; walking the edges backward from it, inside its colour, collects
   exactly its component.
4. The found components leave the graph, as do edges between colours (no
   component spans two colours).

The hash order matters on long chains: by id alone, a chain of ascending ids has
one colour and loses only a few vertices a pass; by hash it falls into pieces,
and the number of passes grows with the logarithm of its length.

The label of a component is the lowest id in it, found once at the end.  Every step is joins and
aggregations on DataFrames, checkpointed per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.adjacency import build_adjacency, expand, with_salts
from graphloom.operators.paths import hop_distances, reversed_edges
from graphloom.session import cut_lineage, keep, scratch


def _forward_colours(vertices: DataFrame, edges: DataFrame, max_steps: int | None) -> DataFrame:
    """``id, colour``: the first by ``(hash, id)`` of the vertices that reach each vertex.

    Minimum-label propagation along the edges; only vertices whose colour
    changed in the last round send, through the co-partitioned adjacency.
    """
    adj = build_adjacency(edges)
    try:
        state = cut_lineage(with_salts(adj, vertices.select("id"))
                            .select("id", "salts", F.struct(F.xxhash64("id").alias("hash"), "id").alias("colour"), F.lit(True).alias("changed")))
        steps = 0
        while not state.where("changed").isEmpty():
            steps += 1
            if max_steps is not None and steps > max_steps:
                raise RuntimeError(f"strong components need more than {max_steps} steps in a round")
            offers = (expand(adj, state.where("changed").withColumnRenamed("colour", "offer"), ["offer"])
                      .groupBy(F.col("dst").alias("id")).agg(F.min("offer").alias("offer")))
            better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
            state = cut_lineage(state.drop("changed").join(offers, "id", "left")
                                .select("id", "salts", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("changed")))
        return state.select("id", F.col("colour.id").alias("colour"))
    finally:
        adj.release()


def _backward_close(colour: DataFrame, edges: DataFrame, max_steps: int | None) -> DataFrame:
    """``id, component`` for the vertices that reach the root of their colour.

    A colour's root is the vertex whose colour is its own id.  Walking the
    edges backward from every root at once (one keyed search), restricted to
    edges inside a colour, reaches exactly the root's strong component.
    """
    same = (edges.join(colour.select(F.col("id").alias("src"), F.col("colour").alias("cs")), "src")
            .join(colour.select(F.col("id").alias("dst"), F.col("colour").alias("cd")), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst"))
    roots = colour.where(F.col("id") == F.col("colour")).select(F.col("id").alias("key"), "id")
    found = hop_distances(reversed_edges(same), roots, max_hops=max_steps)
    return found.select("id", F.col("key").alias("component"))


def strong_components(vertex_ids: DataFrame, edges: DataFrame, max_rounds: int | None = None, max_steps: int | None = None) -> DataFrame:
    """``id, component``: the lowest id of each vertex's strong component.

    Needing more than ``max_rounds`` rounds, or ``max_steps`` steps to colour or
    to walk back within one, is an error.
    """
    with scratch(vertex_ids.sparkSession):
        e = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
        alive = cut_lineage(vertex_ids.select("id").distinct())
        done: list[DataFrame] = []
        rounds = 0
        while True:
            has_out = e.select(F.col("src").alias("id")).distinct()
            has_in = e.select(F.col("dst").alias("id")).distinct()
            cyclic = alive.join(has_out, "id", "left_semi").join(has_in, "id", "left_semi")
            cyclic = cut_lineage(cyclic)
            trimmed = alive.join(cyclic, "id", "left_anti").select("id", F.col("id").alias("component"))
            done.append(cut_lineage(trimmed))
            alive = cyclic
            e = cut_lineage(e.join(alive.withColumnRenamed("id", "src"), "src", "left_semi")
                            .join(alive.withColumnRenamed("id", "dst"), "dst", "left_semi"))
            if alive.isEmpty():
                break
            rounds += 1
            if max_rounds is not None and rounds > max_rounds:
                raise RuntimeError(f"strong components did not converge in {max_rounds} rounds")
            colour = _forward_colours(alive, e, max_steps)
            found = _backward_close(colour, e, max_steps)
            done.append(found)
            alive = cut_lineage(alive.join(found, "id", "left_anti"))
            kept = colour.join(found, "id", "left_anti")
            e = cut_lineage(e.join(kept.select(F.col("id").alias("src"), F.col("colour").alias("cs")), "src")
                            .join(kept.select(F.col("id").alias("dst"), F.col("colour").alias("cd")), "dst")
                            .where(F.col("cs") == F.col("cd")).select("src", "dst"))
        result = done[0]
        for part in done[1:]:
            result = result.unionByName(part)
        lowest = result.groupBy("component").agg(F.min("id").alias("lowest"))
        return keep(result.join(lowest, "component").select("id", F.col("lowest").alias("component")))
