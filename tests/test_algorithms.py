"""Graph algorithms against hand-checked small graphs and plain-Python models."""

from __future__ import annotations

import pytest

from graphloom.operators.components import weak_components
from graphloom.operators import ranking
from graphloom.operators.adjacency import expand
from graphloom.operators.ranking import (fixed_point_pagerank, legacy_personalized_pagerank,
                                         normalize_to_count, pagerank, pagerank_runs,
                                         personalized_pagerank)
from graphloom.operators.strong import strong_components
from tests import graphs as T


def _frames(spark, edges, extra=()):
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in T.vertices_of(edges, extra)], "id long")
    return v, e


def _as_dict(df, value):
    return {r["id"]: r[value] for r in df.collect()}


def test_circles_pagerank(spark):
    v, e = _frames(spark, T.CIRCLES)
    got = _as_dict(pagerank(v, e, tol=1e-4), "rank")
    for vid, exp in T.CIRCLES_EXPECTED.items():
        assert got[vid] == pytest.approx(exp[0], abs=1e-6)


def test_circles_fixed_point(spark):
    v, e = _frames(spark, T.CIRCLES)
    got = _as_dict(fixed_point_pagerank(v, e, rel_error=1e-6), "rank")
    for vid, exp in T.CIRCLES_EXPECTED.items():
        assert got[vid] == pytest.approx(exp[1], abs=1e-6)


def test_circles_personalized_from_22(spark):
    v, e = _frames(spark, T.CIRCLES)
    got = _as_dict(personalized_pagerank(v, e, seed=22, tol=1e-10), "rank")
    for vid, exp in T.CIRCLES_EXPECTED.items():
        assert got[vid] == pytest.approx(exp[2], abs=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def test_road_ranks_are_not_normalized(spark):
    edges = T.ROADS
    v, e = _frames(spark, edges)
    got = _as_dict(pagerank(v, e, tol=1e-4), "rank")
    assert got == pytest.approx(T.ROAD_RANKS, abs=1e-12)


def test_isolated_vertices_keep_reset(spark):
    v, e = _frames(spark, T.CIRCLES, extra=(5, 8))
    got = _as_dict(pagerank(v, e), "rank")
    assert got[5] == 0.15 and got[8] == 0.15


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pagerank_matches_model_on_random_graphs(spark, seed):
    edges = T.random_graph(seed, 60, 200, hub=3)
    v, e = _frames(spark, edges)
    expected = T.model_pagerank(T.vertices_of(edges), edges, tol=1e-4)
    got = _as_dict(pagerank(v, e, tol=1e-4), "rank")
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)


def test_several_tolerances_in_one_pass(spark):
    edges = T.random_graph(7, 40, 120)
    v, e = _frames(spark, edges)
    rows = pagerank_runs(v, e, [1e-3, 1e-4]).collect()
    for tol in (1e-3, 1e-4):
        expected = T.model_pagerank(T.vertices_of(edges), edges, tol=tol)
        got = {r["id"]: r["rank"] for r in rows if r["tol"] == tol}
        assert got == pytest.approx(expected, rel=1e-9)


def test_personalized_matches_model(spark):
    edges = T.random_graph(11, 50, 150)
    v, e = _frames(spark, edges)
    seed = edges[0][0]
    expected = T.model_pagerank(T.vertices_of(edges), edges, tol=1e-3, seed=seed)
    got = _as_dict(personalized_pagerank(v, e, seed=seed, tol=1e-3), "rank")
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-15)


def test_normalized_ranks_sum_to_vertex_count(spark):
    v, e = _frames(spark, T.CIRCLES)
    got = _as_dict(normalize_to_count(pagerank(v, e)), "rank")
    assert sum(got.values()) == pytest.approx(len(got))


def test_legacy_personalized_matches_model(spark):
    edges = T.random_graph(13, 40, 160) + [(1, 2), (2, 3), (3, 1)]
    v, e = _frames(spark, edges)
    seed = edges[0][0]
    expected = T.model_legacy_personalized(T.vertices_of(edges), edges, seed)
    got = _as_dict(legacy_personalized_pagerank(v, e, seed=seed, tol=1e-3), "rank")
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-15)
    assert got[seed] >= 0.15


def test_circles_components(spark):
    v, e = _frames(spark, T.CIRCLES)
    weak = _as_dict(weak_components(v, e), "component")
    strong = _as_dict(strong_components(v, e), "component")
    for vid, exp in T.CIRCLES_EXPECTED.items():
        assert weak[vid] == exp[3]
        assert strong[vid] == exp[4]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_components_match_models(spark, seed):
    edges = T.random_graph(seed, 80, 90)
    v, e = _frames(spark, edges, extra=(5, 2 ** 35))
    vs = T.vertices_of(edges, (5, 2 ** 35))
    assert _as_dict(weak_components(v, e), "component") == T.model_weak(vs, edges)
    assert _as_dict(strong_components(v, e), "component") == T.model_strong(vs, edges)


def test_long_chain_and_cycle_of_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    cycles = [(100 + i, 100 + (i + 1) % 5) for i in range(5)] + [(104, 200), (200, 201), (201, 200)]
    edges = chain + cycles + [(60, 1)]
    v, e = _frames(spark, edges)
    vs = T.vertices_of(edges)
    assert _as_dict(weak_components(v, e), "component") == T.model_weak(vs, edges)
    assert _as_dict(strong_components(v, e), "component") == T.model_strong(vs, edges)


def test_fixed_point_passes_on_few_deltas(spark, monkeypatch):
    edges = T.random_graph(1, 40, 90, hub=0)
    v, e = _frames(spark, edges)
    moved = []

    def counted(adj, front, carry):
        moved.append(front.where("salts > 0").count())
        return expand(adj, front, carry)

    monkeypatch.setattr(ranking, "expand", counted)
    got = _as_dict(fixed_point_pagerank(v, e, rel_error=0.2), "rank")
    assert got == pytest.approx(T.model_pagerank(T.vertices_of(edges), edges, tol=1e-9), rel=0.2)
    assert 2 * sum(moved) < len(moved) * len({a for a, _ in edges})
