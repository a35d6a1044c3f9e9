"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but never more
than ``max_epochs`` times its own size: sources above that are clamped there,
and what they can't take is dealt again to the others by weight, until none is
above.  A source's rate (target over size) then says how often its documents
are repeated: every one its whole number of times, and a seeded part of them
once more, so that the words taken come to the target.

That part is the documents of lowest hash, up to the place where their sizes
sum to what is missing.  The place is found from sums over hash ranges and then
inside the one range that holds it, so no source is ever sorted in one task.
What the next document's size leaves open goes to a few unused documents whose
sizes come nearest to it.

The plan is a table with a row for each source, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.hot_keys import join_counted
from graphloom.llm.words import word_count
from graphloom.session import cut_lineage, keep, scratch

#: A source's hashes are first summed in 2 ** RANGE_BITS ranges.
RANGE_BITS = 14
#: Documents of fitting size that may be added to a source to close what is left open.
FILLERS = 3


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` with a ``weight``, repeating over them in code point order, null last."""
    # Sources are put in order in parts; each part is numbered on from the sizes of those before it.
    order = F.col("source").asc_nulls_last()
    parts = cut_lineage(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before, offsets = 0, {}
    for part, n in sorted(parts.groupBy("part").agg(F.count(F.lit(1))).collect()):
        offsets[part], before = before, before + n
    first = F.create_map(*[F.lit(x) for item in offsets.items() for x in item])[F.col("part")] if offsets else F.lit(0)
    place = first + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return parts.withColumn("weight", F.array(*[F.lit(float(w)) for w in cycle])[place % len(cycle)]).drop("part")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size, weight``) with the ``target`` of each; targets sum to ``budget`` where the caps leave room for it.

    All sources fill up to one level, their weight times which they take; those
    that are full before stay at their cap.  Each round raises the level by what
    full sources leave over.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    full_at = F.when((weight > 0) & (cap > 0), cap / weight)
    level = -1.0
    while True:
        full = full_at <= level
        taken, open_ = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(full_at > level, weight)), F.lit(0.0))).first()
        higher = max(0.0, budget - taken) / open_ if open_ else level
        if higher <= level:
            return sources.withColumn("target", F.when(full_at.isNull(), 0.0).when(full, cap).otherwise(weight * level))
        level = higher


def plan_mix(sized: DataFrame, weights: Callable[[DataFrame], DataFrame] = cyclic_weights, budget: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """What to take of each source of ``source, size, place`` rows; see :func:`mix_counts`.

    Columns: source, n (documents), source_size, target, rounds, last, added.
    """
    sources = cut_lineage(weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Rounded before it is split, so that a target just below a whole round counts as one.
    words = F.rint("target").cast("long")
    plan = cut_lineage(water_fill(sources, budget * total, max_epochs).select(
        "source", "n", "source_size", "target", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("int").alias("rounds"),
        F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("missing")))
    found = _last_places(join_counted(sized, plan.select("source", "n", "missing"), ["source"], "n")).withColumnRenamed("source", "_source")
    plan = cut_lineage(plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                       .withColumn("gap", F.col("missing") - F.coalesce("taken", F.lit(0))).withColumn("added", F.array().cast("array<long>")).drop("taken"))
    for _ in range(FILLERS):
        best = _nearest(join_counted(sized, plan.select("source", "n", "last", "gap", "added"), ["source"], "n")).withColumnRenamed("source", "_source")
        plan = cut_lineage(plan.join(best, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "n", "source_size", "target", "rounds", "missing", "last", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.when(F.col("best").isNull(), F.col("added")).otherwise(F.array_append("added", F.col("best.place"))).alias("added")))
    return plan.select("source", "n", "source_size", "target", "rounds", "last", "added")


def _sized(docs: DataFrame, seed: int, *others) -> DataFrame:
    return (docs.select(*others, "doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"))
            .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Sized rows with source_size, target and copies."""
    rows = join_counted(rows, plan, ["source"], "n")
    again = F.coalesce(F.col("place") <= F.col("last"), F.lit(False)) | F.array_contains("added", F.col("place"))
    return rows.withColumn("copies", F.col("rounds") + again.cast("int"))


def mix_counts(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words (0 for null), and ``copies`` how often the
    mix takes the document.  Options: ``weights`` adds a ``weight`` to a table of
    the sources and their ``source_size``, ``budget`` is the mix's size as a share
    of all words, ``max_epochs`` the most that is taken of a source, in times its size.

    The same rows, seed and weights give the same copies.  Documents without
    words are taken as often as their source's whole rounds.  Rows of equal id
    and size are taken or left together.
    """
    with scratch(docs.sparkSession):
        sized = cut_lineage(_sized(docs, seed))
        return keep(_planned(sized, plan_mix(sized, **options)).select("doc_id", "source", "size", "source_size", "target", "copies"))


def _nearest(rows: DataFrame) -> DataFrame:
    """``source, best``: the unused document whose size comes nearest to the source's gap, if taking it narrows the gap."""
    off = F.abs(F.col("gap") - F.col("size"))
    unused = (F.col("last").isNull() | (F.col("place") > F.col("last"))) & ~F.array_contains("added", F.col("place"))
    return (rows.where(unused & (F.col("size") > 0))
            .groupBy("source", "gap", "place").agg(F.sum("size").alias("size")).where(off < F.abs("gap"))
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "place", "size")).alias("best")))


def _last_places(rows: DataFrame) -> DataFrame:
    """``source, last, taken``: the highest hash still taken once more, and the words taken up to it.

    The running sum never passes ``missing``; a source with nothing missing has no row.
    """
    rows = rows.where((F.col("missing") > 0) & (F.col("size") > 0)).withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("source", "missing", "range").agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("size") > F.col("missing")))
              .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "before"))
    inside = rows.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    so_far = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("taken") <= F.col("missing")
    return inside.withColumn("taken", F.col("before") + F.sum("size").over(so_far)).groupBy("source").agg(
        # Where even the first document of the range is too long, all of the earlier ranges are taken.
        F.coalesce(F.max(F.when(fits, F.col("place"))), F.min("place") - 1).alias("last"),
        F.coalesce(F.max(F.when(fits, F.col("taken"))), F.min("before")).alias("taken"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words that the default mix takes of every document."""
    return mix_counts(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the same columns.

    Options as in :func:`mix_counts`.  Texts stay where they are unless there are
    very many sources: only the short plan of the sources is sent to them.
    """
    with scratch(docs.sparkSession):
        plan = keep(plan_mix(cut_lineage(_sized(docs, seed)), **options))
    rows = _planned(_sized(docs, seed, F.struct(*docs.columns).alias("row")), plan).where(F.col("copies") > 0)
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
