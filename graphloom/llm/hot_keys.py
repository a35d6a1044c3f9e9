"""Joins on keys of which one may hold a third of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds at least this share of the rows; there are at most as many hot keys as shares in a whole.
SHARES = 1000
#: A table of at most so many short rows goes to every task whole.
FEW_ROWS = 100_000


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], n: str, few_rows: int = FEW_ROWS) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``table`` has for each key; null keys equal each other.

    ``table`` is a written table whose column ``n`` counts the rows of each key;
    its keys have the types that they have in ``rows``.  If it has at most
    ``few_rows``, it goes to every task.  Otherwise only hot keys do, at most
    ``SHARES`` of them, so their rows stay where they are; only rows of other
    keys are moved to meet their key.  A filter by hash parts the two on both
    sides, so every row passes one join, and keys of equal hash stay together.
    """
    total, size = table.agg(F.coalesce(F.sum(n), F.lit(0)), F.count(F.lit(1))).first()

    def match(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed({k: f"_{k}_of_table" for k in keys})
        same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}_of_table"]) for k in keys])
        return left.join(right, same).drop(*[f"_{k}_of_table" for k in keys])

    if size <= few_rows:
        return match(rows, F.broadcast(table))
    key_hash = F.xxhash64(*keys)
    hot = key_hash.isin([r[0] for r in table.where(F.col(n) * SHARES >= F.lit(total)).select(key_hash).collect()])
    return match(rows.where(hot), F.broadcast(table.where(hot))).unionByName(match(rows.where(~hot), table.where(~hot)))
