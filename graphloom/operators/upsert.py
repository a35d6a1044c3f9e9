"""Upserts by key: resolve a change feed and merge it into a keyed table.

A change feed may repeat rows and may hold several changes per key.  The
winning change of a key is the one with the latest change time, ties to the
highest change id, whatever order the rows arrive in.  Picking it is a ``max``
over a struct ordered by ``(changed_at, change_id)``, a partial aggregation,
so a key holding a third of all changes still costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame, key: str = "vertex_id", values: list[str] | None = None,
                   time_col: str = "changed_at", order_col: str = "change_id") -> DataFrame:
    """One row per ``key``: the winning change's ``values`` and ``time_col``."""
    values = list(values or ["vertex_name", "vertex_kind"])
    best = changes.groupBy(key).agg(
        F.max(F.struct(time_col, order_col, *values)).alias("_win"))
    return best.select(key, *[F.col(f"_win.{v}").alias(v) for v in values],
                       F.col(f"_win.{time_col}").alias(time_col),
                       F.col(f"_win.{order_col}").alias(order_col))


def upsert_actions(table: DataFrame, winners: DataFrame, key: str = "vertex_id") -> DataFrame:
    """The winners marked ``insert`` (key absent from ``table``) or ``update``."""
    present = table.select(key).withColumn("_present", F.lit(True))
    return (winners.join(present, key, "left")
            .withColumn("action", F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert")))
            .drop("_present"))


def merge_upserts(table: DataFrame, winners: DataFrame, key: str = "vertex_id",
                  values: list[str] | None = None) -> DataFrame:
    """``table`` with the winners applied: their ``values`` replace the old ones.

    A null in a winning change replaces the old value; other columns keep their
    values, and keys new to the table are inserted with nulls elsewhere.  The
    result has the columns of ``table`` in its order.
    """
    values = list(values or ["vertex_name", "vertex_kind"])
    new = winners.select(key, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_hit", F.lit(True))
    merged = table.join(new, key, "full")
    cols = []
    for name in table.columns:
        if name in values:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return merged.select(*cols)


def write_back(table: DataFrame, results: DataFrame, key: str = "vertex_id",
               column: str = "comp", update=None) -> DataFrame:
    """Merge per-vertex results into ``table``'s ``column``, inserting new keys.

    ``results`` has ``key`` and result columns; ``update(old_column)`` builds
    the new column value from the joined row.  Keys only in ``results`` are
    inserted with nulls elsewhere; rows only in ``table`` keep their value.
    """
    merged = table.join(results.withColumn("_hit", F.lit(True)), key, "full")
    cols = []
    for name in table.columns:
        if name == column:
            cols.append(F.when(F.col("_hit"), update(F.col(name))).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return merged.select(*cols)
