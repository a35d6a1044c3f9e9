"""Readers for the keyed tables of a graph store (one Parquet table per name).

A *graph store* is a folder holding one table per name, e.g. ``graph_vertices``
and ``graph_edges``.  Readers select only the columns a job needs so that
Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph


def table_path(store: str, name: str) -> str:
    """Location of table ``name`` inside the graph store folder ``store``."""
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str, columns: list[str] | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan one table; ``columns`` restricts the read schema (column pruning)."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    path = table_path(store, name) if fmt == "parquet" else f"{store.rstrip('/')}/{name}"
    df = reader.load(path)
    return df.select(*columns) if columns else df


def read_vertices(spark: SparkSession, store: str, table: str = "graph_vertices",
                  id_col: str = "vertex_id", attrs: list[str] | None = None) -> DataFrame:
    """Vertex rows as ``id`` plus the named attribute columns, bound by name."""
    attrs = list(attrs or [])
    df = read_table(spark, store, table, [id_col, *attrs])
    return df.select(F.col(id_col).cast("long").alias("id"), *attrs)


def read_edges(spark: SparkSession, store: str, table: str = "graph_edges",
               src_col: str = "fromv", dst_col: str = "tov",
               attrs: list[str] | None = None) -> DataFrame:
    """Edge rows as ``src``/``dst`` (64-bit) plus the named attribute columns.

    Parallel edges and self-loops are kept: they carry weight in PageRank and
    degrees.
    """
    attrs = list(attrs or [])
    df = read_table(spark, store, table, [src_col, dst_col, *attrs])
    return df.select(F.col(src_col).cast("long").alias("src"),
                     F.col(dst_col).cast("long").alias("dst"), *attrs)


def load_host_graph(spark: SparkSession, store: str, vertex_attrs: list[str] | None = None,
                    edge_attrs: list[str] | None = None, vertex_table: str = "graph_vertices",
                    edge_table: str = "graph_edges", id_col: str = "vertex_id",
                    src_col: str = "fromv", dst_col: str = "tov") -> Graph:
    """The keyed host graph: vertex rows plus every edge endpoint without a row."""
    vertices = read_vertices(spark, store, vertex_table, id_col, vertex_attrs)
    edges = read_edges(spark, store, edge_table, src_col, dst_col, edge_attrs)
    return Graph.from_tables(vertices, edges)
