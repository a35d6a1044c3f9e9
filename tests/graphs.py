"""Small graphs with known answers and plain-Python models of the algorithms."""

from __future__ import annotations

import random
from collections import defaultdict, deque

# A circle of three (21, 22, 23) with a way in from 24, and a circle of two.
CIRCLES = [(21, 22), (22, 23), (23, 21), (24, 21), (31, 32), (32, 31)]
# Expected values per id: PageRank at tol 1e-4, its fixed point, personalized rank from 22
# at its fixed point, weak and strong component, triangles and hops to vertex 22.
# The fixed point solves a = 0.2775 + 0.85 c, b = 0.15 + 0.85 a, c = 0.15 + 0.85 b.
CIRCLES_EXPECTED = {
    21: (1.329905, 1.330418, 0.280855, 21, 21, 1, 1),
    22: (1.280335, 1.280855, 0.388727, 21, 21, 1, 0),
    23: (1.238124, 1.238727, 0.330418, 21, 21, 1, 2),
    24: (0.150000, 0.150000, 0.000000, 21, 24, 0, 2),
    31: (0.999433, 1.000000, 0.000000, 31, 31, 0, None),
    32: (0.999433, 1.000000, 0.000000, 31, 31, 0, None),
}
# One-way roads; 18 is a sink, and ranks follow by hand from 12 on.
ROADS = [(12, 14), (12, 15), (14, 15), (15, 18)]
ROAD_RANKS = {12: 0.15, 14: 0.21375, 15: 0.3954375, 18: 0.486121875}


def random_graph(seed: int, n: int, m: int, hub: int | None = None) -> list[tuple[int, int]]:
    """A random multigraph with loops and parallel edges; ids are sparse and may exceed 2^32."""
    rng = random.Random(seed)
    ids = [rng.randrange(1, 2 ** 40) for _ in range(n)]
    edges = []
    for _ in range(m):
        a = rng.choice(ids)
        b = ids[hub] if hub is not None and rng.random() < 0.3 else rng.choice(ids)
        edges.append((a, b))
    edges += edges[: m // 10]
    return edges


def vertices_of(edges, extra=()):
    return sorted({v for e in edges for v in e} | set(extra))


def model_pagerank(vertices, edges, tol=1e-4, reset=0.15, seed=None):
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    if seed is None:
        delta = {v: reset for v in vertices}
    else:
        delta = {seed: 1.0}
    rank = {v: 0.0 for v in vertices}
    for v, d in delta.items():
        rank[v] += d
    while True:
        msg = defaultdict(float)
        for v, d in delta.items():
            if d > tol and out[v]:
                for w in out[v]:
                    msg[w] += d / len(out[v])
        if not msg:
            break
        delta = {w: (1 - reset) * x for w, x in msg.items()}
        for w, d in delta.items():
            rank[w] += d
    if seed is not None:
        total = sum(rank.values())
        rank = {v: r / total for v, r in rank.items()}
    return rank


def model_weak(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def model_strong(vertices, edges):
    fwd, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
        back[b].add(a)

    def reach(start, adj):
        seen, todo = {start}, [start]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    label = {}
    for v in sorted(vertices):
        if v in label:
            continue
        comp = reach(v, fwd) & reach(v, back)
        for x in comp:
            label[x] = v
    return label


def model_triangles(vertices, edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = {v: 0 for v in vertices}
    for a in adj:
        for b in adj[a]:
            if b > a:
                for c in adj[a] & adj[b]:
                    if c > b:
                        for x in (a, b, c):
                            count[x] += 1
    return count


def model_hops(edges, source):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, todo = {source: 0}, deque([source])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


def model_legacy_personalized(vertices, edges, seed, tol=1e-3, reset=0.15):
    """The early engine's personalized rank: the seed accumulates, others keep their last message."""
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 0.0 for v in vertices}
    rank[seed] = reset
    delta = {seed: reset}
    while True:
        msg = defaultdict(float)
        for v, d in delta.items():
            if d > tol and out[v]:
                for w in out[v]:
                    msg[w] += d / len(out[v])
        if not msg:
            break
        delta = {}
        for w, m in msg.items():
            old = rank[w]
            new = (old if w == seed else 0.0) + (1 - reset) * m
            rank[w] = new
            delta[w] = new - old
    return rank
