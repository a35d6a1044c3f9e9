"""The property graph as a pair of DataFrames, and the row-level graph operators.

A :class:`Graph` holds ``vertices`` (``id`` plus attributes, one row per id) and
``edges`` (``src``, ``dst`` plus attributes, a directed multigraph: parallel
edges and self-loops are kept).  Every operator here is a plain DataFrame
transformation that Spark plans, partitions and shuffles itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids named by an edge (either end).

    The aggregation is partial per partition first, so a hub that ends a third
    of all edges costs one row per map task, not one row per edge.
    """
    return edges.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("id")).distinct()


def complete_vertices(vertices: DataFrame, edges: DataFrame, default: dict | None = None) -> DataFrame:
    """Vertex rows plus one row for every edge endpoint without a vertex row.

    Added rows have null attributes, or the values of ``default`` (only on the
    added rows: real nulls of existing rows stay null).  Column ``added`` tells
    which rows were completed from the edges.
    """
    missing = endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")
    added = missing.withColumn("added", F.lit(True))
    for name, value in (default or {}).items():
        dtype = dict(vertices.dtypes)[name]
        added = added.withColumn(name, F.lit(value).cast(dtype))
    return (vertices.withColumn("added", F.lit(False))
            .unionByName(added, allowMissingColumns=True))


@dataclass(frozen=True)
class Graph:
    """A directed property multigraph held as two DataFrames."""

    vertices: DataFrame
    edges: DataFrame

    @staticmethod
    def from_tables(vertices: DataFrame, edges: DataFrame, default: dict | None = None) -> "Graph":
        """Build a graph whose vertex set is completed with the edges' endpoints."""
        return Graph(complete_vertices(vertices, edges, default).drop("added"), edges)

    @staticmethod
    def from_edges(edges: DataFrame) -> "Graph":
        """A graph whose vertices are exactly the endpoints of its edges."""
        return Graph(endpoint_ids(edges), edges)

    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id")

    def edge_pairs(self) -> DataFrame:
        return self.edges.select("src", "dst")


def add_vertices(graph: Graph, new_vertices: DataFrame) -> Graph:
    """The graph with ``new_vertices`` (``id`` plus attributes) added.

    A new row replaces the existing rows of its id as a whole, with nulls in the
    columns it lacks; ``new_vertices`` has one row an id.  Edges stay as they are.
    """
    old = graph.vertices.join(new_vertices.select("id"), "id", "left_anti")
    return Graph(old.unionByName(new_vertices, allowMissingColumns=True).select(graph.vertices.columns), graph.edges)


def degrees(graph: Graph) -> DataFrame:
    """``id, out_degree, in_degree`` for every vertex (0 where it has none).

    Each edge row counts, so parallel edges count once each and a self-loop
    adds one to both degrees.
    """
    out_deg = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (graph.vertex_ids()
            .join(out_deg, "id", "left").join(in_deg, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Every edge row with ``weight = 1 / out-degree(src)`` (PageRank's edge weights)."""
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return edges.join(out_deg, "src").withColumn("weight", F.lit(1.0) / F.col("_deg")).drop("_deg")


def orient_edges(edges: DataFrame) -> DataFrame:
    """Swap endpoints so that ``src <= dst``; nothing is removed or merged."""
    return (edges.withColumn("_lo", F.least("src", "dst")).withColumn("_hi", F.greatest("src", "dst"))
            .drop("src", "dst").withColumnRenamed("_lo", "src").withColumnRenamed("_hi", "dst"))


def simplify_edges(edges: DataFrame) -> DataFrame:
    """The simple undirected edge set: no loops, ``src < dst``, each pair once."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def sinks(graph: Graph) -> DataFrame:
    """Vertices without an outgoing edge row, with their number of incoming rows."""
    with_out = graph.edges.select(F.col("src").alias("id"))
    in_deg = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_edges"))
    return (graph.vertex_ids().join(with_out, "id", "left_anti")
            .join(in_deg, "id", "left")
            .select("id", F.coalesce("in_edges", F.lit(0)).cast("long").alias("in_edges")))


def triplets(graph: Graph, attrs: list[str]) -> DataFrame:
    """One row per edge with ``src_<attr>`` and ``dst_<attr>`` of both endpoints.

    Endpoints without a vertex row keep their id and get null attributes; the
    edge is never dropped (left joins).
    """
    src_side = graph.vertices.select(F.col("id").alias("src"),
                                     *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst_side = graph.vertices.select(F.col("id").alias("dst"),
                                     *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return graph.edges.join(src_side, "src", "left").join(dst_side, "dst", "left")


def sentence(src_name: Column, relationship: Column, dst_name: Column) -> Column:
    """``A is the R of B``; null when any part is null."""
    return F.concat(src_name, F.lit(" is the "), relationship, F.lit(" of "), dst_name)
