"""PageRank family as delta propagation over DataFrames.

All variants share one loop.  Every vertex of every *run* holds a delta; a
delta strictly above the run's tolerance is sent along the out-edges, split by
out-degree, and each receiver's next delta is ``(1 - reset_prob)`` times what
it got.  A rank is the sum of all deltas a vertex ever held, and the loop ends
when nothing is sent.  Only the frontier (the deltas of the last round) moves,
so late rounds touching few vertices are cheap.

Several runs (different seeds or tolerances) share one pass over the edges:
rows carry a ``run`` key.

Rankings that start at every vertex keep their deltas in blocks of vertices
(:mod:`graphloom.operators.rank_blocks`), with the same rule for what is sent;
those at the fixed point do so on large graphs.
The others, whose deltas touch few vertices, have a row for each.

Scale notes:

* The edge table is grouped once into ``(src, dst, multiplicity)``, weighted,
  hash-partitioned on ``(src, salt)`` and persisted, so the rounds never
  shuffle it again; only the frontier is shuffled to meet it.
* Where a function takes ``edges``, it also takes a layout that an earlier job
  stored (:func:`graphloom.operators.adjacency.open_adjacency`).
* A vertex with a huge out-degree is split over several salts: its frontier row
  is replicated per salt and each salt holds a share of its edges, so no task
  receives a hot vertex's whole edge list.
* Messages are summed per receiver with a partial (map-side) aggregation, so a
  hub receiving a third of all edges gets one row per map task.
* Each round is checkpointed to the session's checkpoint folder, which cuts the
  lineage and survives executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.adjacency import Adjacency, build_adjacency, expand, with_salts
from graphloom.operators.rank_blocks import build_blocks, rank_all, settle_all
from graphloom.session import cut_lineage, keep, scratch

RESET_PROB = 0.15
#: With more vertices, fixed points are settled in blocks of vertices; with fewer, a row for each delta costs less than packing the links.
ROW_VERTICES = 1_000_000


def _step(front: DataFrame, adj: Adjacency, damping: float) -> DataFrame:
    """One round: frontier deltas along weighted edges, summed per receiver.

    The frontier is merged with the co-partitioned, sorted edges, so the
    (larger) edge table is neither shuffled nor sorted again.
    """
    sent = expand(adj, front, ["run", "tol", "delta"])
    return (sent.groupBy("run", "tol", F.col("dst").alias("id"), F.col("dst_salts").alias("salts"))
            .agg((F.sum(F.col("delta") * F.col("w")) * F.lit(damping)).alias("delta")))


def propagate_deltas(adj: Adjacency, start: DataFrame, reset_prob: float = RESET_PROB,
                     max_rounds: int | None = None, check_every: int = 3,
                     fold_every: int = 16) -> DataFrame:
    """Run the delta loop and return ``run, id, rank`` (sum of all deltas held).

    ``start`` has ``run, tol, id, salts, delta``: the initial deltas of each run
    and the sending vertex's salt count (0 for a vertex without out-edges).
    Vertices that never hold a delta are absent from the result.

    Every round is written to the checkpoint folder (one job), which keeps the
    plan one round deep and survives executor loss.  Whether anything is still
    sent is asked only every ``check_every`` rounds: once nothing is sent, every
    later round is empty, so the few extra rounds change no rank.
    """
    damping = 1.0 - reset_prob
    sending = (F.col("delta") > F.col("tol")) & (F.col("salts") > 0)
    state = cut_lineage(start)
    parts = [state.select("run", "id", "delta")]
    acc = None
    rounds = 0
    while True:
        if rounds % check_every == 0 and state.where(sending).isEmpty():
            break
        if max_rounds is not None and rounds >= max_rounds:
            if state.where(sending).isEmpty():
                break
            raise RuntimeError(f"delta propagation did not converge in {max_rounds} rounds")
        state = cut_lineage(_step(state.where(sending), adj, damping))
        rounds += 1
        parts.append(state.select("run", "id", "delta"))
        if len(parts) >= fold_every:
            acc = cut_lineage(_sum_parts(parts if acc is None else [acc, *parts]))
            parts = []
    pieces = parts if acc is None else [acc, *parts]
    return _sum_parts(pieces).withColumnRenamed("delta", "rank")


def _sum_parts(parts: list[DataFrame]) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("run", "id").agg(F.sum("delta").alias("delta"))


def pagerank_runs(vertex_ids: DataFrame, edges: DataFrame, tolerances: DataFrame | list[float],
                  reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Unnormalized PageRank for several tolerances in one pass: ``tol, id, rank``.

    Every vertex of every run starts with ``rank = delta = reset_prob``; the
    runs share the packed links and each round's shuffles.  ``tolerances`` is
    a list, or a table with a column ``tol`` that may have any number of rows.
    """
    spark = vertex_ids.sparkSession
    if not isinstance(tolerances, DataFrame):
        tolerances = spark.createDataFrame([(float(t),) for t in tolerances], "tol double")
    with scratch(spark):
        layout = build_blocks(vertex_ids, edges)
        try:
            runs = cut_lineage(tolerances.select(F.col("tol").alias("run")).distinct())
            return keep(rank_all(layout, runs, reset_prob, max_rounds).select(F.col("run").alias("tol"), "id", "rank"))
        finally:
            layout.release()


def pagerank(vertex_ids: DataFrame, edges: DataFrame, tol: float = 1e-4,
             reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Unnormalized PageRank until no delta exceeds ``tol``: ``id, rank``.

    A vertex without in-edges keeps exactly ``reset_prob``; sinks pass nothing
    on, so ranks do not sum to a fixed total.
    """
    return pagerank_runs(vertex_ids, edges, [tol], reset_prob, max_rounds).select("id", "rank")


def normalize_to_count(ranks: DataFrame) -> DataFrame:
    """Scale ranks so that they sum to the number of vertices.

    The count and the sum are one aggregation; only those two numbers reach
    the driver, and the scale is applied as a literal.
    """
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    if not n:
        return ranks.select("id", "rank")
    return ranks.select("id", (F.col("rank") * F.lit(float(n) / total)).alias("rank"))


def personalized_runs(vertex_ids: DataFrame, edges: DataFrame, seeds: DataFrame,
                      reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Personalized PageRank for many seeds at once, each normalized to sum 1.

    ``seeds`` has ``run, seed, tol``; each seed must be a vertex.  Returns
    ``run, id, rank`` only for vertices reached from the run's seed (others
    have rank 0).
    """
    adj = build_adjacency(edges)
    try:
        with scratch(vertex_ids.sparkSession):
            start = (seeds.join(adj.salts, seeds["seed"] == adj.salts["id"], "left")
                     .select("run", F.col("tol").cast("double").alias("tol"), F.col("seed").alias("id"),
                             F.coalesce("salts", F.lit(0)).alias("salts"), F.lit(1.0).alias("delta")))
            raw = propagate_deltas(adj, start, reset_prob, max_rounds)
            totals = raw.groupBy("run").agg(F.sum("rank").alias("_total"))
            return keep(raw.join(totals, "run")
                        .select("run", "id", (F.col("rank") / F.col("_total")).alias("rank")))
    finally:
        adj.release()


def personalized_pagerank(vertex_ids: DataFrame, edges: DataFrame, seed: int, tol: float = 1e-3,
                          reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Personalized PageRank from one seed: ``id, rank`` for every vertex, summing to 1."""
    spark = vertex_ids.sparkSession
    seeds = spark.range(1).select(F.lit(0).alias("run"), F.lit(int(seed)).cast("long").alias("seed"),
                                  F.lit(float(tol)).alias("tol"))
    ranks = personalized_runs(vertex_ids, edges, seeds, reset_prob, max_rounds)
    return (vertex_ids.join(ranks.select("id", "rank"), "id", "left")
            .select("id", F.coalesce("rank", F.lit(0.0)).alias("rank")))


def most_related(ranks: DataFrame, seed_col: str = "seed", key: str | None = None) -> DataFrame:
    """The highest-ranked vertex other than the seed, ties to the lowest id.

    With ``key`` (a run column) the choice is made per run by one ``max_by``
    aggregation (partial per map task); without it, as a top-1 over the frame.
    """
    candidates = ranks.where(F.col("id") != F.col(seed_col))
    if key is None:
        return candidates.orderBy(F.desc("rank"), F.asc("id")).limit(1)
    best = candidates.groupBy(key).agg(
        F.max_by(F.struct("id", "rank"), F.struct(F.col("rank"), -F.col("id"))).alias("best"))
    return best.select(key, F.col("best.id").alias("id"), F.col("best.rank").alias("rank"))


def legacy_personalized_pagerank(vertex_ids: DataFrame, edges: DataFrame, seed: int, tol: float = 1e-3,
                                 reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Personalized PageRank with the numbers of the early delta engine (Spark 1.x GraphX).

    That engine started the seed at ``reset_prob`` and kept accumulating only
    at the seed: every other vertex's rank was *replaced* by ``(1 - reset_prob)``
    times the messages of the round in which it last received any, and its
    delta was the change of that value (negative changes are not sent).  Ranks
    are not normalized.  Returns ``id, rank`` for every vertex (0 if never
    reached).
    """
    seed = int(seed)
    adj = build_adjacency(edges)
    spark = vertex_ids.sparkSession
    damping = 1.0 - reset_prob
    try:
        with scratch(spark):
            seed_row = (spark.range(1).select(F.lit(seed).cast("long").alias("id"))
                        .join(adj.salts, "id", "left")
                        .select("id", F.coalesce("salts", F.lit(0)).alias("salts")))
            ranks = cut_lineage(seed_row.select("id", F.lit(reset_prob).alias("pr")))
            front = cut_lineage(seed_row.select(F.lit(0).alias("run"), F.lit(float(tol)).alias("tol"), "id",
                                                "salts", F.lit(reset_prob).alias("delta")))
            rounds = 0
            while True:
                sending = front.where((F.col("delta") > F.col("tol")) & (F.col("salts") > 0))
                if sending.isEmpty():
                    break
                rounds += 1
                if max_rounds is not None and rounds > max_rounds:
                    raise RuntimeError(f"personalized rank did not converge in {max_rounds} rounds")
                got = _step(sending, adj, damping)
                old = ranks.withColumnRenamed("pr", "old")
                new_pr = (F.when(F.col("id") == F.lit(seed), F.coalesce("old", F.lit(0.0))).otherwise(F.lit(0.0))
                          + F.col("delta"))
                updated = cut_lineage(got.join(old, "id", "left")
                                      .select("run", "tol", "id", "salts", new_pr.alias("pr"),
                                              (new_pr - F.coalesce("old", F.lit(0.0))).alias("delta")))
                ranks = cut_lineage(ranks.join(updated.select("id", F.col("pr").alias("_pr")), "id", "full")
                                    .select("id", F.coalesce("_pr", "pr").alias("pr")))
                front = updated.select("run", "tol", "id", "salts", "delta")
            return keep(vertex_ids.join(ranks, "id", "left")
                        .select("id", F.coalesce("pr", F.lit(0.0)).alias("rank")))
    finally:
        adj.release()


def settle(adj: Adjacency, waiting: DataFrame, least: float, damping: float, max_rounds: int | None = None) -> DataFrame:
    """``id, delta``: what deltas ``waiting`` at their vertices (``id, salts, delta``) come to once they have been passed on.

    A vertex adds up what it gets and passes it on once that is over half the
    mean of all that wait, so a round moves few, large deltas, and many small
    ones travel as one.  It ends when no delta left is over ``least``; those
    count where they are.  Deltas may be negative.
    """
    size, parts, total, rounds = F.abs("delta"), [], None, 0
    waiting = cut_lineage(waiting)
    while True:
        mean, largest = waiting.where(F.col("salts") > 0).agg(F.avg(size), F.max(size)).first()
        if largest is None or largest <= least:
            return _total([waiting.select("id", "delta"), *parts, *([] if total is None else [total])])
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"the ranks did not settle in {max_rounds} rounds")
        goes = (size > max(least, mean / 2)) | (F.col("salts") == 0)  # what ends at a vertex without out-edges needs no more rounds
        front = waiting.where(goes)
        parts.append(front.select("id", "delta"))
        passed = expand(adj, front, ["delta"]).select(F.col("dst").alias("id"), F.col("dst_salts").alias("salts"),
                                                      (F.col("delta") * F.col("w") * damping).alias("delta"))
        waiting = cut_lineage(passed.unionByName(waiting.where(~goes)).groupBy("id", "salts").agg(F.sum("delta").alias("delta")))
        if len(parts) == 16:
            parts, total = [], cut_lineage(_total([*parts, *([] if total is None else [total])]))


def _total(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.sum("delta").alias("delta"))


def fixed_point_pagerank(vertex_ids: DataFrame, edges: DataFrame, rel_error: float = 1e-4,
                         reset_prob: float = RESET_PROB, max_rounds: int | None = None) -> DataFrame:
    """Unnormalized PageRank at its fixed point, each rank within ``rel_error`` relative.

    The exact ranks solve ``r = reset_prob + (1 - reset_prob) * P^T r``.  Deltas
    are passed on until none that is left exceeds ``rel_error * reset_prob``.  A
    rank is what becomes of a delta of ``reset_prob`` at every vertex, so deltas
    of at most ``rel_error`` times that add at most ``rel_error`` times the exact
    rank to any vertex.  The bound doesn't depend on the number of vertices.
    """
    least, damping = rel_error * reset_prob, 1.0 - reset_prob
    with scratch(vertex_ids.sparkSession):
        vertex_ids = cut_lineage(vertex_ids)
        large = vertex_ids.count() > ROW_VERTICES
        layout = build_blocks(vertex_ids, edges) if large else build_adjacency(edges)
        try:
            if large:
                start = layout.vertices.select("block", "place", (F.col("rows") * reset_prob).alias("delta"))
                ranks = settle_all(layout, start, least, damping, max_rounds)
            else:
                start = with_salts(layout, vertex_ids).select("id", "salts", F.lit(reset_prob).alias("delta"))
                ranks = settle(layout, start, least, damping, max_rounds)
            return keep(ranks.select("id", F.col("delta").alias("rank")))
        finally:
            layout.release()
