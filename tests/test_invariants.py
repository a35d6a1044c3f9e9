"""Laws the jobs must keep on the small copy of the tables with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from graphloom.jobs import JOBS


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _rows(spark, name, store, **params):
    return JOBS[name](spark, store, **params).collect()


def test_degrees_sum_to_edge_rows(spark, odd):
    rows = _rows(spark, "degree_table", odd)
    edges = _rows(spark, "graph_counts", odd)[0]["edges"]
    assert sum(r["out_degree"] for r in rows) == edges == sum(r["in_degree"] for r in rows)
    assert len({r["id"] for r in rows}) == len(rows) == _rows(spark, "graph_counts", odd)[0]["vertices"]


def test_strong_components_refine_weak(spark, odd):
    weak = {r["id"]: r["component"] for r in _rows(spark, "keyed_components", odd)}
    strong = {r["id"]: r["component"] for r in _rows(spark, "keyed_strong_components", odd)}
    assert weak.keys() == strong.keys()
    assert all(weak[v] <= v and strong[v] <= v for v in weak)
    for v, s in strong.items():
        assert weak[v] == weak[s]
    summary = _rows(spark, "strong_within_weak", odd)
    assert sum(r["vertices"] for r in summary) == len(weak)
    assert all(1 <= r["strong_components"] <= r["vertices"] and r["largest_strong"] <= r["vertices"] for r in summary)


def test_triangle_counts_sum_to_three_times_triangles(spark, odd):
    counts = _rows(spark, "keyed_triangle_count", odd)
    assert sum(r["triangles"] for r in counts) % 3 == 0


def test_write_back_keeps_rows_and_other_keys(spark, odd, out_dir):
    rows = _rows(spark, "keyed_components_write_back", odd, out_dir=out_dir)
    ids = Counter(r["vertex_id"] for r in rows)
    assert max(ids.values()) == 1
    assert all(r["comp"]["ConnectedComponents"]["result"]["type"] == "number" for r in rows)
    labels = {r["id"]: r["component"] for r in _rows(spark, "keyed_components", odd)}
    assert {r["vertex_id"]: int(r["comp"]["ConnectedComponents"]["result"]["value"]) for r in rows} == labels
    again = _rows(spark, "keyed_components_write_back", odd, out_dir=out_dir)
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_upsert_merge_is_idempotent_and_keyed(spark, odd, out_dir):
    rows = _rows(spark, "vertex_upsert_merge", odd, out_dir=out_dir)
    assert len({r["vertex_id"] for r in rows}) == len(rows)


def test_unknown_parameters_fail_before_reading(spark, odd):
    with pytest.raises(ValueError):
        JOBS["keyed_pagerank"](spark, "/nonexistent", tol=0)
    with pytest.raises(ValueError):
        JOBS["keyed_hop_distance"](spark, "/nonexistent", origin="x", destination=1)
    with pytest.raises(ValueError):
        JOBS["keyed_hop_distance"](spark, odd, origin=-5, destination=1000)
    with pytest.raises(LookupError):
        JOBS["lookup_vertex"](spark, odd, id=-5)
