"""Column functions: encryption, word splitting and the stored-results map."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.functions.crypto import decrypt, derive_key, encrypt
from graphloom.functions.results import COMP_TYPE, result_entry, stored, with_result
from graphloom.functions.text import space_tokens


def test_cipher_check_value_and_round_trip(spark):
    # Passphrases, salts and names here are made up for the test.
    names = [("hello",), ("naïve ψ host",), ("x" * 100,), (None,), ("",)]
    df = spark.createDataFrame(names, "v string")
    key = derive_key("key", "salt")
    out = df.select("v", encrypt(F.col("v"), key, mode="ECB").alias("c")).select(
        "v", "c", decrypt(F.col("c"), key, mode="ECB").alias("back"),
        decrypt(F.col("c"), derive_key("other", "salt"), mode="ECB").alias("wrong"))
    rows = {r["v"]: r for r in out.collect()}
    assert rows["hello"]["c"] == "pmGYPKB3aremawGZ3DEQng=="
    for v, r in rows.items():
        assert r["back"] == v
        assert r["wrong"] is None
        if v is not None:
            assert "\n" not in r["c"] and "\r" not in r["c"]
            n = len(v.encode("utf-8"))
            import base64
            assert len(base64.b64decode(r["c"])) == 16 * (n // 16 + 1)


def test_space_tokens(spark):
    df = spark.createDataFrame([("  a b\tc  a\nB ",), ("",), (None,)], "t string")
    rows = [r["w"] for r in df.select(space_tokens(F.col("t")).alias("w")).collect()]
    assert rows[0] == ["a", "b\tc", "a\nB"]
    assert rows[1] == []
    assert rows[2] is None


def test_with_result_keeps_other_keys(spark):
    df = spark.createDataFrame([
        (1, None), (2, {}), (3, {"Imported": {"origin": ("text", "crawl")}}),
        (4, {"PageRank": {"result": ("number", "9")}, "Other": {}}),
    ], f"id long, comp {COMP_TYPE}")
    out = df.select("id", with_result(F.col("comp"), "PageRank", result_entry(F.lit(0.25))).alias("comp"))
    rows = {r["id"]: r["comp"] for r in out.collect()}
    assert rows[1] == {"PageRank": {"result": ("number", "0.25")}}
    assert rows[3]["Imported"] == {"origin": ("text", "crawl")}
    assert rows[4]["PageRank"]["result"]["value"] == "0.25" and rows[4]["Other"] == {}
    got = {r["id"]: r["v"] for r in df.select("id", stored(F.col("comp"), "Imported", "origin").alias("v")).collect()}
    assert got[1] is None and got[2] is None and got[3]["value"] == "crawl" and got[4] is None


def test_gcm_round_trip_hides_equal_values(spark):
    # Made-up passphrase and value.
    df = spark.createDataFrame([("same",), ("same",)], "v string")
    key = derive_key("key", "salt")
    rows = df.select(encrypt(F.col("v"), key).alias("c")).select("c", decrypt(F.col("c"), key).alias("back")).collect()
    assert rows[0]["c"] != rows[1]["c"]
    assert [r["back"] for r in rows] == ["same", "same"]
