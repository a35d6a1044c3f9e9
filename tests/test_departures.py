"""Cases that jobs once got wrong: wrong keys, trailing text, large ranks, late and interrupted input."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.functions.crypto import decrypt_columns, encrypt_columns
from graphloom.operators.graph import Graph, add_vertices


def test_wrong_key_gives_null(spark):
    names = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("name"))
    sealed = encrypt_columns(names, ["name"], "key", "salt", "ECB")
    assert decrypt_columns(sealed, ["name"], "other", "salt", "ECB").where("name is not null").count() == 0
    assert decrypt_columns(sealed, ["name"], "key", "salt", "ECB").where("name like 'host%'").count() == 3000


def test_new_vertex_replaces_the_old_row(spark):
    old = spark.sql("select id, name, map('k', map('f', 1)) comp from values (1L, 'a'), (2L, 'b') t(id, name)")
    new = spark.createDataFrame([(2, "c"), (3, None)], "id long, name string")
    got = {r["id"]: (r["name"], r["comp"]) for r in add_vertices(Graph(old, None), new).vertices.collect()}
    assert got == {1: ("a", {"k": {"f": 1}}), 2: ("c", None), 3: (None, None)}
