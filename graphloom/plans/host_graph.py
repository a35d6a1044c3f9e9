"""Jobs over the keyed host graph (``graph_vertices`` and ``graph_edges``).

The host graph's vertex set is every vertex row plus every edge endpoint
without a row; each edge row is one directed edge ``fromv -> tov`` (parallel
edges and self-loops stay).  Every job takes the folder of the graph store and
its own parameters, validates the parameters first, and returns a DataFrame;
write-back jobs write a new table and return it as read back.

Jobs with a ``names`` parameter also run on tables with other names:
``vertex_table``, ``edge_table``, ``id_col``, ``src_col`` and ``dst_col`` name the
tables and their columns.  ``max_rounds`` ends an algorithm that takes longer with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.crypto import decrypt, derive_key, encrypt
from graphloom.functions.results import (COMPONENTS_KEY, PAGERANK_KEY, TRIANGLES_KEY, result_entry,
                                         stored, with_result)
from graphloom.operators import graph as G
from graphloom.operators.components import component_sizes as sizes_of
from graphloom.operators.components import weak_components
from graphloom.operators.paths import hop_distances, reversed_edges, shortest_hops
from graphloom.operators.ranking import (RESET_PROB, fixed_point_pagerank, normalize_to_count, pagerank,
                                         personalized_pagerank)
from graphloom.operators.strong import strong_components
from graphloom.operators.triangles import triangle_counts
from graphloom.operators.upsert import write_back
from graphloom.plans import params
from graphloom.session import fresh_table_path, same_location, write_table
from graphloom.sources.tables import load_host_graph, read_edges, read_table, read_vertices, table_path

VERTICES = "graph_vertices"
EDGES = "graph_edges"

# Defaults of the single-vertex jobs: a linked portal host and the main hub.
DEFAULT_ORIGIN = 1097
DEFAULT_DESTINATION = 1000
DEFAULT_SEED = 1097
DEFAULT_LANDMARKS = (1000, 1097, 1194)


def _graph(spark: SparkSession, store: str, vertex_attrs=None, edge_attrs=None, **names: str) -> G.Graph:
    return load_host_graph(spark, store, vertex_attrs=vertex_attrs, edge_attrs=edge_attrs, **names)


# ---------------------------------------------------------------- algorithms

def keyed_pagerank(spark: SparkSession, store: str, tol: float = 1e-4, reset_prob: float = RESET_PROB,
                   max_rounds: int | None = None, **names: str) -> DataFrame:
    """PageRank of every host (not normalized) until no delta exceeds ``tol``."""
    settings = params.ranking(tol, reset_prob, max_rounds)
    g = _graph(spark, store, **names)
    return pagerank(g.vertex_ids(), g.edge_pairs(), **settings)


def keyed_pagerank_normalized(spark: SparkSession, store: str, tol: float = 1e-4, **settings) -> DataFrame:
    """PageRank scaled so that the ranks sum to the number of hosts."""
    return normalize_to_count(keyed_pagerank(spark, store, tol, **settings))


def named_tables_pagerank(spark: SparkSession, store: str, vertices: str = VERTICES, vertex_id: str = "vertex_id",
                          edges: str = EDGES, source: str = "tov", target: str = "fromv", tol: float = 1e-4,
                          reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """PageRank of any stored graph: the caller names its tables and columns.

    As it stands, links count for the host they come from: edges run from ``tov`` to
    ``fromv``.  Repeated and null vertex ids, and edges with a null end, change nothing.
    """
    settings = params.ranking(tol, reset_prob, max_rounds)
    for table, columns in ((vertices, {"vertex_id": vertex_id}), (edges, {"source": source, "target": target})):
        found = read_table(spark, store, params.text("table name", table)).columns
        for name, column in columns.items():
            if column not in found:
                raise ValueError(f"{name}: table {table} has no column {column!r}")
    ids = read_vertices(spark, store, vertices, vertex_id).where(F.col("id").isNotNull()).distinct()
    g = G.Graph.from_tables(ids, read_edges(spark, store, edges, source, target).where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    return pagerank(g.vertex_ids(), g.edge_pairs(), **settings)


def pagerank_limit(spark: SparkSession, store: str, rel_error: float = 1e-4, reset_prob: float = RESET_PROB,
                   max_rounds: int | None = None, **names: str) -> DataFrame:
    """PageRank at its fixed point, each rank within ``rel_error`` relative error."""
    rel_error = params.positive_number("rel_error", rel_error)
    reset_prob = params.fraction("reset_prob", reset_prob)
    max_rounds = params.optional_count("max_rounds", max_rounds)
    g = _graph(spark, store, **names)
    return fixed_point_pagerank(g.vertex_ids(), g.edge_pairs(), rel_error, reset_prob, max_rounds)


def top_ranked_hosts(spark: SparkSession, store: str, n: int = 20, tol: float = 1e-4) -> DataFrame:
    """The ``n`` highest-ranked hosts with names, ties to the lowest id."""
    n = params.count("n", n)
    tol = params.positive_number("tol", tol)
    g = _graph(spark, store, vertex_attrs=["vertex_name"])
    ranks = pagerank(g.vertex_ids(), g.edge_pairs(), tol=tol)
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(n)
    names = g.vertices.select("id", "vertex_name")
    ordered = Window.orderBy(F.desc("rank"), F.asc("id"))
    return (top.join(names, "id", "left")
            .select(F.row_number().over(ordered).cast("int").alias("position"), "id", "vertex_name", "rank"))


def personalized_pagerank_job(spark: SparkSession, store: str, seed: int = DEFAULT_SEED,
                              tol: float = 1e-3, reset_prob: float = RESET_PROB,
                              max_rounds: int | None = None, **names: str) -> DataFrame:
    """PageRank restarted at ``seed``, normalized to sum 1; fails on an unknown seed."""
    seed = params.int64("seed", seed)
    settings = params.ranking(tol, reset_prob, max_rounds)
    g = _graph(spark, store, **names)
    ids = g.vertex_ids()
    if ids.where(F.col("id") == seed).isEmpty():
        raise ValueError(f"seed {seed} is not a vertex of the graph")
    return personalized_pagerank(ids, g.edge_pairs(), seed, **settings)


def keyed_components(spark: SparkSession, store: str, max_rounds: int | None = None, **names: str) -> DataFrame:
    """Lowest vertex id of each host's weakly connected component."""
    max_rounds = params.optional_count("max_rounds", max_rounds)
    g = _graph(spark, store, **names)
    return weak_components(g.vertex_ids(), g.edge_pairs(), max_rounds)


def component_sizes(spark: SparkSession, store: str) -> DataFrame:
    """Number of hosts in every weakly connected component."""
    return sizes_of(keyed_components(spark, store))


def keyed_strong_components(spark: SparkSession, store: str, max_rounds: int | None = None, max_steps: int | None = None,
                            **names: str) -> DataFrame:
    """Lowest vertex id of each host's strongly connected component; ``max_steps`` limits the steps within a round."""
    max_rounds, max_steps = params.optional_count("max_rounds", max_rounds), params.optional_count("max_steps", max_steps)
    g = _graph(spark, store, **names)
    return strong_components(g.vertex_ids(), g.edge_pairs(), max_rounds, max_steps)


def strong_within_weak(spark: SparkSession, store: str) -> DataFrame:
    """Per weak component: its size, its number of strong components and the largest one."""
    g = _graph(spark, store)
    weak = weak_components(g.vertex_ids(), g.edge_pairs())
    strong = strong_components(g.vertex_ids(), g.edge_pairs()).withColumnRenamed("component", "strong")
    per_strong = (weak.join(strong, "id").groupBy("component", "strong")
                  .agg(F.count(F.lit(1)).alias("size")))
    return per_strong.groupBy("component").agg(
        F.sum("size").cast("long").alias("vertices"),
        F.count(F.lit(1)).alias("strong_components"),
        F.max("size").alias("largest_strong"))


def keyed_triangle_count(spark: SparkSession, store: str, **names: str) -> DataFrame:
    """Triangles through every host on the simple undirected graph."""
    g = _graph(spark, store, **names)
    return triangle_counts(g.vertex_ids(), g.edge_pairs())


def keyed_hop_distance(spark: SparkSession, store: str, origin: int = DEFAULT_ORIGIN,
                       destination: int = DEFAULT_DESTINATION, **names: str) -> DataFrame:
    """Least number of hops from ``origin`` to ``destination``; fails on an unknown origin."""
    origin = params.int64("origin", origin)
    destination = params.int64("destination", destination)
    g = _graph(spark, store, **names)
    ids = g.vertex_ids()
    if ids.where(F.col("id") == origin).isEmpty():
        raise ValueError(f"origin {origin} is not a vertex of the graph")
    query = spark.createDataFrame([(origin, destination)], "origin long, destination long")
    found = shortest_hops(g, query)
    return query.join(found, ["origin", "destination"], "left").select("origin", "destination", "hops")


def landmark_distances(spark: SparkSession, store: str, landmarks=DEFAULT_LANDMARKS, **names: str) -> DataFrame:
    """Hops from every host to each landmark along edge direction (reachable pairs only).

    ``landmarks`` is a list of ids, or text with commas between them.
    """
    marks = [params.int64("landmark", m) for m in (landmarks.split(",") if isinstance(landmarks, str) else landmarks)]
    g = _graph(spark, store, **names)
    wanted = spark.createDataFrame([(m,) for m in sorted(set(marks))], "id long")
    present = wanted.join(g.vertex_ids(), "id", "left_semi").select(F.col("id").alias("key"), "id")
    return _to_landmarks(g, present)


def _to_landmarks(g: G.Graph, landmarks: DataFrame) -> DataFrame:
    found = hop_distances(reversed_edges(g.edge_pairs()), landmarks)
    return found.select("id", F.col("key").alias("landmark"), "hops")


def hub_landmark_distances(spark: SparkSession, store: str, hubs: int = 10) -> DataFrame:
    """Hops from every host to each of the ``hubs`` most linked-to hosts."""
    hubs = params.count("hubs", hubs)
    g = _graph(spark, store)
    in_deg = g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    linked = g.vertex_ids().join(in_deg, "id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    top = linked.orderBy(F.desc("n"), F.asc("id")).limit(hubs).select(F.col("id").alias("key"), "id")
    return _to_landmarks(g, top)


# ------------------------------------------------------------ row operators

def build_graph(spark: SparkSession, store: str) -> DataFrame:
    """Vertex rows plus a row for every endpoint without one (``added`` = true)."""
    vertices = read_table(spark, store, VERTICES, ["vertex_id", "vertex_name"]).withColumnRenamed("vertex_id", "id")
    edges = read_table(spark, store, EDGES, ["fromv", "tov"]).select(F.col("fromv").alias("src"),
                                                                      F.col("tov").alias("dst"))
    return G.complete_vertices(vertices, edges).select("id", "vertex_name", "added")


def add_vertices(spark: SparkSession, store: str) -> DataFrame:
    """Vertex rows of the graph rebuilt with the latest row of each id in the change feed.

    A new vertex replaces an old row as a whole; endpoints without a row are added with nulls.
    """
    old = read_table(spark, store, VERTICES).withColumnRenamed("vertex_id", "id")
    edges = read_table(spark, store, EDGES, ["fromv", "tov"]).select(F.col("fromv").alias("src"), F.col("tov").alias("dst"))
    new = (read_table(spark, store, "vertex_upserts").groupBy(F.col("vertex_id").alias("id"))
           .agg(F.max_by(F.struct("vertex_name", "vertex_kind"), F.struct("changed_at", "change_id")).alias("row"))
           .select("id", "row.*"))
    grown = G.add_vertices(G.Graph(old, edges), new)
    return (G.complete_vertices(grown.vertices, edges).withColumnRenamed("id", "vertex_id")
            .select("vertex_id", "vertex_name", "vertex_kind", "category_id", "first_seen", "comp"))


def degree_table(spark: SparkSession, store: str) -> DataFrame:
    """Out- and in-degree of every host (each edge row counts)."""
    return G.degrees(_graph(spark, store))


def sink_vertices(spark: SparkSession, store: str) -> DataFrame:
    """Hosts without an outgoing edge row, with their number of incoming rows."""
    return G.sinks(_graph(spark, store))


def edge_weights(spark: SparkSession, store: str) -> DataFrame:
    """Every edge with its PageRank transition weight ``1 / out-degree(fromv)``."""
    edges = read_edges(spark, store, EDGES, attrs=["edge_id"])
    return G.transition_weights(edges).select("edge_id", F.col("src").alias("fromv"),
                                              F.col("dst").alias("tov"), "weight")


def filter_vertices(spark: SparkSession, store: str, kind: str = "portal") -> DataFrame:
    """Vertex rows whose kind equals ``kind`` exactly (the filter reaches the scan)."""
    kind = params.text("kind", kind)
    return (read_table(spark, store, VERTICES, ["vertex_id", "vertex_name", "vertex_kind"])
            .where(F.col("vertex_kind") == F.lit(kind)))


def filter_edges(spark: SparkSession, store: str) -> DataFrame:
    """Edge rows whose source id is greater than their target id."""
    return (read_table(spark, store, EDGES, ["edge_id", "fromv", "tov", "relationship"])
            .where(F.col("fromv") > F.col("tov")))


def orient_edges(spark: SparkSession, store: str) -> DataFrame:
    """Every edge with its smaller endpoint first; nothing removed."""
    edges = read_table(spark, store, EDGES, ["edge_id", "fromv", "tov"])
    return edges.select("edge_id", F.least("fromv", "tov").alias("src"), F.greatest("fromv", "tov").alias("dst"))


def simplify_edges(spark: SparkSession, store: str) -> DataFrame:
    """The simple undirected edge set: no loops, ``src < dst``, each pair once."""
    edges = read_table(spark, store, EDGES, ["fromv", "tov"]).select(F.col("fromv").alias("src"),
                                                                      F.col("tov").alias("dst"))
    return G.simplify_edges(edges)


def graph_counts(spark: SparkSession, store: str) -> DataFrame:
    """Vertex and edge counts of the host graph, all and filtered, in one row.

    Vertex rows and edge rows are tagged and unioned so that every count,
    including the two distinct counts, comes out of a single aggregation.
    """
    vertices = read_table(spark, store, VERTICES, ["vertex_id"])
    edges = read_table(spark, store, EDGES, ["fromv", "tov"])
    rows = (vertices.select(F.lit(True).alias("is_vertex"), F.col("vertex_id").alias("a"),
                            F.lit(None).cast("long").alias("b"))
            .unionByName(edges.select(F.lit(False).alias("is_vertex"), F.col("fromv").alias("a"),
                                      F.col("tov").alias("b"))))
    is_edge = ~F.col("is_vertex")
    ends = F.when(is_edge, F.array("a", "b")).otherwise(F.array("a"))
    per_id = rows.select("is_vertex", "a", "b", F.posexplode(ends).alias("pos", "id"))
    first = F.col("pos") == 0
    return per_id.agg(
        F.count_if(F.col("is_vertex") & first).alias("vertex_rows"),
        F.count_distinct("id").alias("vertices"),
        F.count_if(is_edge & first).alias("edges"),
        F.count_if(is_edge & first & (F.col("a") == F.col("b"))).alias("loops"),
        F.count_if(is_edge & first & (F.col("a") > F.col("b"))).alias("descending"),
        F.count_distinct(F.when(is_edge & first, F.struct("a", "b"))).alias("distinct_pairs"))


def triplets(spark: SparkSession, store: str) -> DataFrame:
    """Every edge with the name and kind of both endpoints (null where a row is missing)."""
    g = G.Graph(read_table(spark, store, VERTICES, ["vertex_id", "vertex_name", "vertex_kind"])
                .withColumnRenamed("vertex_id", "id")
                .withColumnRenamed("vertex_name", "name").withColumnRenamed("vertex_kind", "kind"),
                read_table(spark, store, EDGES, ["edge_id", "fromv", "tov", "relationship"])
                .withColumnRenamed("fromv", "src").withColumnRenamed("tov", "dst"))
    t = G.triplets(g, ["name", "kind"])
    return t.select("edge_id", "relationship", F.col("src").alias("src_id"), "src_name", "src_kind",
                    F.col("dst").alias("dst_id"), "dst_name", "dst_kind")


def property_graph_sentences(spark: SparkSession, store: str, default_name: str = "unknown host") -> DataFrame:
    """``A is the R of B`` for every edge; ids without a vertex row are ``default_name``."""
    default_name = params.text("default_name", default_name)
    vertices = (read_table(spark, store, VERTICES, ["vertex_id", "vertex_name"])
                .select(F.col("vertex_id").alias("id"), F.col("vertex_name").alias("name"),
                        F.lit(True).alias("known")))
    edges = read_table(spark, store, EDGES, ["edge_id", "fromv", "tov", "relationship"])
    src = vertices.select(F.col("id").alias("fromv"), F.col("name").alias("src_name"), F.col("known").alias("sk"))
    dst = vertices.select(F.col("id").alias("tov"), F.col("name").alias("dst_name"), F.col("known").alias("dk"))
    joined = edges.join(src, "fromv", "left").join(dst, "tov", "left")
    name_of = lambda name, known: F.when(F.col(known).isNull(), F.lit(default_name)).otherwise(F.col(name))
    return joined.select("edge_id", G.sentence(name_of("src_name", "sk"), F.col("relationship"),
                                               name_of("dst_name", "dk")).alias("sentence"))


def preview_vertices(spark: SparkSession, store: str, n: int = 100) -> DataFrame:
    """The ``n`` vertex rows with the lowest ids, numbered from 1 (a top-n, not a scan cap)."""
    n = params.count("n", n)
    top = (read_table(spark, store, VERTICES, ["vertex_id", "vertex_name", "vertex_kind"])
           .orderBy("vertex_id").limit(n))
    return top.select(F.row_number().over(Window.orderBy("vertex_id")).cast("int").alias("position"),
                      "vertex_id", "vertex_name", "vertex_kind")


def lookup_vertex(spark: SparkSession, store: str, id: int = DEFAULT_DESTINATION) -> DataFrame:
    """The one vertex row of ``id``; fails when there is none."""
    vertex_id = params.int64("id", id)
    row = read_table(spark, store, VERTICES).where(F.col("vertex_id") == F.lit(vertex_id))
    if row.isEmpty():
        raise LookupError(f"vertex {vertex_id} has no row")
    return row


def read_stored_result(spark: SparkSession, store: str, algorithm: str = "Imported",
                       field: str = "origin") -> DataFrame:
    """``comp[algorithm][field]`` of every vertex row as ``value_type, value``."""
    algorithm = params.text("algorithm", algorithm)
    field = params.text("field", field)
    v = read_table(spark, store, VERTICES, ["vertex_id", "comp"])
    entry = stored(F.col("comp"), algorithm, field)
    return v.select("vertex_id", entry["type"].alias("value_type"), entry["value"].alias("value"))


def encrypt_columns(spark: SparkSession, store: str, key: str = "key", salt: str = "salt") -> DataFrame:
    """``vertex_id, name_cipher``: host names enciphered with AES-128/ECB under a derived key."""
    key = params.text("key", key)
    salt = params.text("salt", salt)
    v = read_table(spark, store, VERTICES, ["vertex_id", "vertex_name"])
    return v.select("vertex_id", encrypt(F.col("vertex_name"), derive_key(key, salt), mode="ECB").alias("name_cipher"))


def decrypt_columns(spark: SparkSession, store: str, key: str = "key", salt: str = "salt") -> DataFrame:
    """Encrypt the host names, then decrypt them back: ``vertex_id, vertex_name``."""
    cipher = encrypt_columns(spark, store, key, salt)
    return cipher.select("vertex_id", decrypt(F.col("name_cipher"), derive_key(key, salt), mode="ECB").alias("vertex_name"))


# --------------------------------------------------------------- write-back

def _write_vertices(spark: SparkSession, store: str, results: DataFrame, name: str,
                    update, out_dir: str | None) -> DataFrame:
    table = read_table(spark, store, VERTICES)
    merged = write_back(table, results, "vertex_id", "comp", update)
    path = fresh_table_path(spark, name, out_dir)
    if same_location(path, table_path(store, VERTICES)):
        raise ValueError("refusing to write the vertex table over itself")
    return write_table(merged, path)


def keyed_pagerank_write_back(spark: SparkSession, store: str, tol: float = 1e-4,
                              out_dir: str | None = None) -> DataFrame:
    """Store each host's PageRank under ``PageRank`` in a new copy of the vertex table."""
    tol = params.positive_number("tol", tol)
    g = _graph(spark, store)
    ranks = pagerank(g.vertex_ids(), g.edge_pairs(), tol=tol).withColumnRenamed("id", "vertex_id")
    return _write_vertices(spark, store, ranks, "graph_vertices_pagerank",
                           lambda comp: with_result(comp, PAGERANK_KEY, result_entry(F.col("rank").cast("decimal(38,12)"))), out_dir)


def keyed_components_write_back(spark: SparkSession, store: str, out_dir: str | None = None) -> DataFrame:
    """Store each host's weak component under ``ConnectedComponents``."""
    g = _graph(spark, store)
    labels = weak_components(g.vertex_ids(), g.edge_pairs()).withColumnRenamed("id", "vertex_id")
    return _write_vertices(spark, store, labels, "graph_vertices_components",
                           lambda comp: with_result(comp, COMPONENTS_KEY, result_entry(F.col("component"))),
                           out_dir)


def keyed_triangles_write_back(spark: SparkSession, store: str, out_dir: str | None = None) -> DataFrame:
    """Store each host's triangle count under ``TriangleCount``."""
    g = _graph(spark, store)
    counts = triangle_counts(g.vertex_ids(), g.edge_pairs()).withColumnRenamed("id", "vertex_id")
    return _write_vertices(spark, store, counts, "graph_vertices_triangles",
                           lambda comp: with_result(comp, TRIANGLES_KEY, result_entry(F.col("triangles"))),
                           out_dir)


def all_results_write_back(spark: SparkSession, store: str, tol: float = 1e-4,
                           out_dir: str | None = None) -> DataFrame:
    """Store PageRank, weak component and triangle count side by side in ``comp``."""
    tol = params.positive_number("tol", tol)
    g = _graph(spark, store)
    ids, pairs = g.vertex_ids(), g.edge_pairs()
    results = (pagerank(ids, pairs, tol=tol)
               .join(weak_components(ids, pairs), "id")
               .join(triangle_counts(ids, pairs), "id")
               .withColumnRenamed("id", "vertex_id"))

    def update(comp):
        comp = with_result(comp, PAGERANK_KEY, result_entry(F.col("rank").cast("decimal(38,12)")))
        comp = with_result(comp, COMPONENTS_KEY, result_entry(F.col("component")))
        return with_result(comp, TRIANGLES_KEY, result_entry(F.col("triangles")))

    return _write_vertices(spark, store, results, "graph_vertices_results", update, out_dir)
