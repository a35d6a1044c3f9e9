"""Upserts, write-back and the hierarchy write, on small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from graphloom.functions.results import COMP_TYPE
from graphloom.operators.upsert import latest_changes, merge_upserts, upsert_actions
from graphloom.session import fresh_table_path, write_table

T0 = dt.datetime(2026, 3, 1)
VERTEX_SCHEMA = f"vertex_id long, vertex_name string, vertex_kind string, category_id int, first_seen timestamp, comp {COMP_TYPE}"
CHANGE_SCHEMA = "change_id long, vertex_id long, vertex_name string, vertex_kind string, changed_at timestamp"


def _table(spark):
    return spark.createDataFrame([(1, "a", "site", 3, T0, None), (2, "b", "blog", None, None, {})], VERTEX_SCHEMA)


def _changes(spark):
    return spark.createDataFrame([
        (10, 1, "a1", "shop", T0 + dt.timedelta(days=1)),
        (11, 1, "a2", None, T0 + dt.timedelta(days=2)),
        (12, 1, "a0", "x", T0),
        (13, 3, "c", "news", T0),
        (14, 3, None, "wiki", T0),          # same time as 13: higher change id wins
        (11, 1, "a2", None, T0 + dt.timedelta(days=2)),
    ], CHANGE_SCHEMA)


def test_latest_change_wins_whatever_the_order(spark):
    ch = _changes(spark)
    a = sorted(tuple(r) for r in latest_changes(ch).collect())
    b = sorted(tuple(r) for r in latest_changes(ch.orderBy(F.rand(3))).collect())
    assert a == b
    got = {r["vertex_id"]: (r["vertex_name"], r["vertex_kind"]) for r in latest_changes(ch).collect()}
    assert got == {1: ("a2", None), 3: (None, "wiki")}


def test_actions_and_merge_are_idempotent(spark):
    table, winners = _table(spark), latest_changes(_changes(spark))
    actions = {r["vertex_id"]: r["action"] for r in upsert_actions(table, winners).collect()}
    assert actions == {1: "update", 3: "insert"}
    once = merge_upserts(table, winners)
    twice = merge_upserts(once, winners)
    rows = {r["vertex_id"]: r for r in once.collect()}
    assert rows[1]["vertex_name"] == "a2" and rows[1]["vertex_kind"] is None and rows[1]["category_id"] == 3
    assert rows[2]["vertex_name"] == "b"
    assert rows[3]["vertex_kind"] == "wiki" and rows[3]["first_seen"] is None
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_hierarchy_round_trip(spark, tmp_path):
    tree = spark.createDataFrame([(0, "All", []), (1, "Other ", [0]), (4, "ÜBER", [0, 1]), (5, "x", None)],
                                 "node_id int, node_name string, parents array<int>")
    back = write_table(tree, fresh_table_path(spark, "tree", str(tmp_path)))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tree.collect()))


def test_add_vertices_new_row_wins(spark):
    from graphloom.operators.graph import Graph, add_vertices

    g = Graph(spark.createDataFrame([(1, "a", 28), (2, "b", 27)], "id long, name string, age int"),
              spark.createDataFrame([(1, 2)], "src long, dst long"))
    added = add_vertices(g, spark.createDataFrame([(2, "B", 30), (7, "g", 50)], "id long, name string, age int"))
    assert sorted(map(tuple, added.vertices.collect())) == [(1, "a", 28), (2, "B", 30), (7, "g", 50)]
    assert added.edges.count() == 1
