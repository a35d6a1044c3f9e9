"""Communities of closely linked vertices by label propagation.

Every vertex starts with its own id as label, and in each round takes the label
that its neighbours have most often.  All vertices change at once, so a run
gives the same communities whatever the order of rows.

Edges are laid out once, in both directions.  A round sends labels along them
and sums votes by (vertex, label) before they are moved, so a hub that a third
of all edges lead to costs each task as many rows as its neighbours have labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.adjacency import build_adjacency, expand, with_salts
from graphloom.operators.paths import reversed_edges
from graphloom.session import cut_lineage, keep, scratch


def label_communities(vertex_ids: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``id, community`` after exactly ``rounds`` rounds.

    Each edge row is a vote in both directions, so parallel edges count each and
    a loop gives its vertex its own label twice.  Of labels with equally many
    votes the lowest wins; a vertex without edges keeps its own.
    """
    edges = edges.select("src", "dst")
    adj = build_adjacency(edges.unionByName(reversed_edges(edges)))
    try:
        with scratch(vertex_ids.sparkSession):
            labels = cut_lineage(with_salts(adj, vertex_ids.select("id")).select("id", "salts", F.col("id").alias("label")))
            alone = labels.where(F.col("salts") == 0)
            for _ in range(rounds):
                votes = (expand(adj, labels, ["label"]).groupBy(F.col("dst").alias("id"), F.col("dst_salts").alias("salts"), "label")
                         .agg(F.sum("n").alias("votes")))
                # Every vertex with an edge gets a vote, as each edge leads both ways.
                labels = cut_lineage(votes.groupBy("id", "salts").agg(F.max_by("label", F.struct("votes", -F.col("label"))).alias("label")))
            every = labels.unionByName(alone) if rounds else labels
            return keep(every.select("id", F.col("label").alias("community")))
    finally:
        adj.release()
