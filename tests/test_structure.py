"""Routes, communities, trusses, levels and bounds against plain versions on generated graphs with a hub, loops and parallel edges."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graphloom.jobs import JOBS
from graphloom.operators.adjacency import expand, open_adjacency, store_adjacency
from graphloom.operators.communities import label_communities
from graphloom.operators.condensation import condense, levels, regions
from graphloom.operators.graph import Graph
from graphloom.operators.landmarks import distance_bounds, landmark_index, most_linked
from graphloom.operators.ranking import pagerank, personalized_pagerank
from tests import graphs as T
from tests.conftest import rows_close

ALONE = -7


@pytest.fixture(scope="module", params=[(1, 40, 90), (2, 60, 75), (3, 25, 160)])
def edges(request):
    seed, n, m = request.param
    return T.random_graph(seed, n, m, hub=0)


def _graph(spark, edges):
    vertices = spark.createDataFrame([(v,) for v in T.vertices_of(edges, (ALONE,))], "id long")
    return Graph(vertices, spark.createDataFrame(edges, "src long, dst long"))


def _route(edges, origin, destination):
    left = T.model_hops([(b, a) for a, b in edges], destination)
    if origin not in left:
        return None
    route = [origin]
    while route[-1] != destination:
        route.append(min(b for a, b in edges if a == route[-1] and left.get(b, -1) == left[a] - 1))
    return route


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_communities(spark, edges, rounds):
    labels = {v: v for v in T.vertices_of(edges, (ALONE,))}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for a, b in edges:
            votes[a][labels[b]] += 1
            votes[b][labels[a]] += 1
        labels = {v: min(votes[v].items(), key=lambda x: (-x[1], x[0]))[0] if votes[v] else own for v, own in labels.items()}
    g = _graph(spark, edges)
    assert dict(label_communities(g.vertices, g.edges, rounds).collect()) == labels


def test_levels_and_regions(spark, edges):
    vertices = T.vertices_of(edges, (ALONE,))
    labels = T.model_strong(vertices, edges)
    links = {(labels[a], labels[b]) for a, b in edges if labels[a] != labels[b]}
    rows = spark.createDataFrame(list(labels.items()), "id long, component long")
    joined = condense(rows, spark.createDataFrame(edges, "src long, dst long")).persist()
    assert sorted(tuple(r) for r in joined.collect()) == sorted(links)
    ids = rows.select(F.col("component").alias("id")).distinct()
    level = dict(levels(ids, joined).collect())
    before = defaultdict(set)
    for a, b in links:
        before[b].add(a)
    assert level == {c: max((level[a] + 1 for a in before[c]), default=0) for c in set(labels.values())}

    sizes = Counter(labels.values())
    core = min(sizes, key=lambda c: (-sizes[c], c))
    out, back = T.model_hops(links, core), T.model_hops([(b, a) for a, b in links], core)
    weak = T.model_weak(sorted(sizes), links)
    expected = {c: "core" if c == core else "in" if c in back else "out" if c in out else "tendril" if weak[c] == weak[core] else "apart" for c in sizes}
    assert dict(regions(spark.createDataFrame(list(sizes.items()), "id long, vertices long"), joined).collect()) == expected


def test_levels_of_a_chain_and_its_limit(spark):
    chain = spark.range(20).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert dict(levels(spark.range(21), chain).collect()) == {i: i for i in range(21)}
    with pytest.raises(RuntimeError, match="more than 5"):
        levels(spark.range(21), chain, max_levels=5)


def test_bounds_hold(spark, edges):
    g = _graph(spark, edges)
    ids = T.vertices_of(edges, (ALONE,))
    incoming = Counter(b for _, b in edges)
    marks = sorted(ids, key=lambda v: (-incoming[v], v))[:3]
    assert [r["id"] for r in most_linked(g, 3).collect()] == marks
    pairs = [(a, b) for a in ids[::4] for b in ids[::3]]
    got = {(r["origin"], r["destination"]): (r["lower"], r["upper"]) for r in distance_bounds(
        landmark_index(g, most_linked(g, 3)), spark.createDataFrame(pairs, "origin long, destination long")).collect()}
    hops = {v: T.model_hops(edges, v) for v in ids}
    for a, b in pairs:
        upper = min((hops[a][m] + hops[m][b] for m in marks if m in hops[a] and b in hops[m]), default=None)
        lower = max([0] + [hops[a][m] - hops[b][m] for m in marks if m in hops[a] and m in hops[b]]
                    + [hops[m][b] - hops[m][a] for m in marks if a in hops[m] and b in hops[m]])
        assert got.get((a, b), (0, None)) == (lower, upper)
        assert b not in hops[a] or lower <= hops[a][b] <= (upper or 10 ** 9)


def test_pagerank_of_named_tables(spark, tmp_path):
    spark.createDataFrame([("1",), ("1",), ("4",), (None,)], "page string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, 2), (2, 3), (2, None)], "a int, b int").write.parquet(f"{tmp_path}/links.parquet")
    names = {"vertices": "pages", "vertex_id": "page", "edges": "links", "source": "a", "target": "b"}
    run = lambda **more: JOBS["named_tables_pagerank"](spark, str(tmp_path), **names | more)
    assert {r["id"]: r["rank"] for r in run().collect()} == pytest.approx({1: 0.15, 2: 0.2775, 3: 0.385875, 4: 0.15})
    with pytest.raises(ValueError, match="no column 'c'"):
        run(target="c")
    with pytest.raises(ValueError, match="reset_prob"):
        run(reset_prob=2)
    with pytest.raises(RuntimeError, match="converge"):
        run(max_rounds=1)


def test_rankings_share_a_stored_layout(spark, out_dir):
    g = _graph(spark, T.CIRCLES)
    store_adjacency(g.edge_pairs(), "circles", out_dir)
    links = open_adjacency(spark, "circles")
    assert not rows_close(pagerank(g.vertex_ids(), links).collect(), pagerank(g.vertex_ids(), g.edge_pairs()).collect())
    assert not rows_close(personalized_pagerank(g.vertex_ids(), links, 22).collect(),
                          personalized_pagerank(g.vertex_ids(), g.edge_pairs(), 22).collect())
    frontier = links.salts.select("id", "salts", F.lit(1.0).alias("delta"))
    plan = expand(links, frontier, ["delta"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Bucketed: true" in plan, "only the frontier moves"
