"""Jobs on tables with other names, limits that raise, and searches that agree at every size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom.jobs import JOBS
from graphloom.operators.adjacency import build_adjacency, expand
from graphloom.operators.graph import Graph
from graphloom.operators.ranking import pagerank_runs
from graphloom.operators.strong import strong_components
from graphloom.plans.host_graph import keyed_pagerank, landmark_distances

NAMES = {"vertex_table": "pages_seen", "edge_table": "links", "id_col": "page", "src_col": "fromvertex", "dst_col": "tovertex"}


@pytest.fixture()
def store(spark, tmp_path):
    spark.createDataFrame([(1,), (2,), (3,)], "page long").write.parquet(f"{tmp_path}/pages_seen.parquet")
    (spark.createDataFrame([(1, 2), (2, 3)], "fromvertex long, tovertex long")
     .write.parquet(f"{tmp_path}/links.parquet"))
    return str(tmp_path)


def test_own_names_and_reset(spark, store):
    got = {r["id"]: r["rank"] for r in keyed_pagerank(spark, store, tol="0.0001", reset_prob="0.5", **NAMES).collect()}
    assert got == pytest.approx({1: 0.5, 2: 0.75, 3: 0.875})
    hops = landmark_distances(spark, store, landmarks="3,1", **NAMES).collect()
    assert {tuple(r) for r in hops} == {(3, 3, 0), (2, 3, 1), (1, 3, 2), (1, 1, 0)}


def test_ascending_chain_needs_few_passes(spark):
    """No vertex of an open chain is on a cycle; by lowest id a chain of 24 takes 8 passes."""
    edges = spark.range(1, 24).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = strong_components(spark.range(1, 25), edges, max_rounds=5)
    assert got.where("id = component").count() == got.count() == 24


def test_rounds_neither_shuffle_nor_sort_the_edges(spark):
    adj = build_adjacency(spark.range(100).select(F.col("id").alias("src"), (F.col("id") % 7).alias("dst")))
    frontier = spark.range(5).withColumns({"salts": F.lit(1), "key": F.lit(1)})
    plan = expand(adj, frontier, ["key"])._jdf.queryExecution().executedPlan().toString()
    adj.release()
    above_the_cache = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in above_the_cache
    assert above_the_cache.count("Sort [") == above_the_cache.count("Exchange") == 1  # the frontier's


@pytest.mark.parametrize("job, settings", [
    ("keyed_components", {"max_rounds": 0}),
    
    ("keyed_strong_components", {"max_steps": 1})])
def test_every_iterative_job_has_a_limit(spark, data_dir, job, settings):
    with pytest.raises(RuntimeError, match="converge|more than|did not end"):
        JOBS[job](spark, f"{data_dir}/sf0.001", **settings)


def test_runs_without_and_with_repeated_tolerances(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    assert pagerank_runs(spark.range(1, 4), edges, []).count() == 0
    runs = pagerank_runs(spark.range(1, 4), edges, spark.createDataFrame([(0.2,), (1e-4,), (0.2,)], "tol double"))
    assert sorted(tuple(r) for r in runs.collect()) == [(1e-4, 1, 0.15), (1e-4, 2, pytest.approx(0.2775)), (1e-4, 3, pytest.approx(0.385875)),
                                                        (0.2, 1, 0.15), (0.2, 2, 0.15), (0.2, 3, 0.15)]
