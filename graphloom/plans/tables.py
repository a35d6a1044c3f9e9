"""Table jobs: writing the category hierarchy and upserting vertex changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.operators.upsert import latest_changes, merge_upserts, upsert_actions
from graphloom.session import fresh_table_path, same_location, write_table
from graphloom.sources.tables import read_table, table_path

VERTICES = "graph_vertices"
CHANGES = "vertex_upserts"
TREE = "vertex_tree"


def category_tree_write(spark: SparkSession, store: str, out_dir: str | None = None) -> DataFrame:
    """Write the hierarchy keyed by ``node_id`` and return it as read back.

    Names keep case, trailing blanks and Unicode; ancestor lists keep their
    order, an empty list stays empty and a null list stays null.
    """
    tree = read_table(spark, store, TREE, ["node_id", "node_name", "parents"])
    keyed = tree.repartition("node_id").sortWithinPartitions("node_id")
    return write_table(keyed, fresh_table_path(spark, "vertex_tree", out_dir))


def _changes(spark: SparkSession, store: str) -> DataFrame:
    cols = ["change_id", "vertex_id", "vertex_name", "vertex_kind", "changed_at"]
    return read_table(spark, store, CHANGES, cols).dropDuplicates(["change_id"])


def upsert_rows(spark: SparkSession, store: str) -> DataFrame:
    """Per changed vertex: the winning change and whether it inserts or updates."""
    winners = latest_changes(_changes(spark, store))
    table = read_table(spark, store, VERTICES, ["vertex_id"])
    return (upsert_actions(table, winners)
            .select("vertex_id", "vertex_name", "vertex_kind", "changed_at", "action"))


def vertex_upsert_merge(spark: SparkSession, store: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the vertex table (latest change wins) and write the new table."""
    table = read_table(spark, store, VERTICES)
    merged = merge_upserts(table, latest_changes(_changes(spark, store)))
    path = fresh_table_path(spark, "graph_vertices_upserted", out_dir)
    if same_location(path, table_path(store, VERTICES)):
        raise ValueError("refusing to write the vertex table over itself")
    return write_table(merged, path)
