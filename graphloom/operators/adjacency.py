"""A co-partitioned, salted adjacency table shared by the iterative algorithms.

The edge rows are grouped once into ``(src, dst, multiplicity)``, weighted by
``multiplicity / out-degree(src)``, hash-partitioned and sorted on
``(src, salt)`` and persisted.  Iterations then move only their frontier: a frontier row is
shuffled to the partitioning of the table (see :func:`expand`) and joined
there, so the edges are never shuffled or sorted again.

A vertex with very many distinct out-neighbours is split over several salts;
its frontier row is replicated once per salt and each salt holds a share of
its edges, so no task receives a hot vertex's whole edge list.  Each edge also
carries the salt count of its target, so the rows a round produces are ready
to be the next frontier without another join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Distinct edges per partition of the persisted table: enough work per task
# that a round is not all scheduling.  Up to the session's shuffle partitions
# the lower number counts; a graph too large for that many gets more of them.
EDGES_PER_PARTITION = 50_000
MOST_EDGES_PER_PARTITION = 2_000_000
# Salts are sized so that one salt holds at most a quarter of an average
# partition's edges, and never fewer than this many.
MIN_SALT_CHUNK = 1024


@dataclass
class Adjacency:
    """``edges``: ``src, salt, dst, n, w, dst_salts, dst_deg``; ``salts``: ``id, salts, deg``, read from the persisted ``degrees``."""

    edges: DataFrame
    salts: DataFrame
    partitions: int
    degrees: DataFrame

    def release(self) -> None:
        self.edges.unpersist()
        self.degrees.unpersist()


def build_adjacency(edges: DataFrame | Adjacency, salt_chunk: int | None = None) -> Adjacency:
    """Group, weight, salt, partition and persist ``src, dst`` edge rows; a layout made earlier is taken as it is."""
    if isinstance(edges, Adjacency):
        return edges
    spark = edges.sparkSession
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
    out_deg = (pairs.groupBy("src").agg(F.sum("mult").alias("deg"), F.count(F.lit(1)).alias("fanout"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    total = out_deg.agg(F.sum("fanout")).first()[0] or 0
    n_parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / EDGES_PER_PARTITION)),
                  math.ceil(total / MOST_EDGES_PER_PARTITION))
    if salt_chunk is None:
        salt_chunk = max(MIN_SALT_CHUNK, math.ceil(total / (4 * n_parts)))
    salts = out_deg.select(F.col("src").alias("id"), "deg",
                           F.ceil(F.col("fanout") / F.lit(salt_chunk)).cast("int").alias("salts"))
    dst_salts = salts.select(F.col("id").alias("dst"), F.col("salts").alias("dst_salts"),
                             F.col("deg").alias("dst_deg"))
    table = (pairs.join(salts.withColumnRenamed("id", "src"), "src")
             .join(dst_salts, "dst", "left")
             .select("src",
                     F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt"),
                     "dst", F.col("mult").alias("n"),
                     (F.col("mult") / F.col("deg")).alias("w"),
                     F.coalesce("dst_salts", F.lit(0)).alias("dst_salts"),
                     F.coalesce("dst_deg", F.lit(0)).cast("long").alias("dst_deg"))
             .repartition(n_parts, "src", "salt")
             .sortWithinPartitions("src", "salt")
             .persist(StorageLevel.MEMORY_AND_DISK))
    table.count()
    pairs.unpersist()
    return Adjacency(table, salts.select("id", "salts", F.col("deg").cast("long").alias("deg")), n_parts, out_deg)


def store_adjacency(edges: DataFrame, name: str, folder: str) -> None:
    """Lay ``src, dst`` edge rows out once and for all, as tables ``<name>_links`` and ``<name>_degrees`` in ``folder``.

    The links are bucketed and sorted by ``(src, salt)``, with one bucket for
    each partition.  Jobs that get the tables from :func:`open_adjacency`
    neither group, weight nor shuffle them again, but for rankings from every
    vertex, which pack the links into blocks once.
    """
    adj = build_adjacency(edges)
    try:
        (adj.edges.write.bucketBy(adj.partitions, "src", "salt").sortBy("src", "salt")
         .option("path", f"{folder}/links").saveAsTable(f"{name}_links"))
        adj.salts.write.option("path", f"{folder}/degrees").saveAsTable(f"{name}_degrees")
    finally:
        adj.release()


def open_adjacency(spark: SparkSession, name: str) -> Adjacency:
    """A layout written by :func:`store_adjacency`; it can stand in for the edges of any ranking.

    Its links stay on disk: a cached copy would lose the buckets, and with them
    the merge without a shuffle.
    """
    about = spark.sql(f"DESCRIBE FORMATTED {name}_links").where(F.col("col_name") == "Num Buckets").first()
    degrees = spark.table(f"{name}_degrees")
    return Adjacency(spark.table(f"{name}_links"), degrees, int(about["data_type"]), degrees)


def with_salts(adj: Adjacency, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``id``) plus the vertex's salt count and out-degree (0 without out-edges)."""
    return (rows.join(adj.salts, "id", "left")
            .withColumn("salts", F.coalesce(F.col("salts"), F.lit(0)))
            .withColumn("deg", F.coalesce(F.col("deg"), F.lit(0).cast("long"))))


def expand(adj: Adjacency, frontier: DataFrame, carry: list[str]) -> DataFrame:
    """Join frontier rows (``id``, ``salts`` and ``carry`` columns) to their out-edges.

    Returns ``carry`` columns plus ``dst``, ``n`` (parallel edge rows), ``w``, ``dst_salts`` and ``dst_deg`` per edge.
    The frontier is shuffled and sorted to the table's layout and merged with
    it.  Both sides of a merge join can spill, so a frontier of every vertex
    needs no more memory than a small one.
    """
    exploded = (frontier.where(F.col("salts") > 0)
                .select(*carry, "id", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
                .repartition(adj.partitions, "id", "salt"))
    edges = adj.edges
    joined = exploded.hint("merge").join(
        edges, (exploded["id"] == edges["src"]) & (exploded["salt"] == edges["salt"]))
    return joined.select(*[exploded[c] for c in carry], edges["dst"], edges["n"], edges["w"],
                         edges["dst_salts"], edges["dst_deg"])
