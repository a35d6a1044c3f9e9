"""Joins on keys of which one holds most rows."""

from __future__ import annotations

from collections import Counter

import pytest

from graphloom.llm.hot_keys import join_counted


@pytest.mark.parametrize("few_rows", [0, 100_000])
def test_join_passes_each_row_once(spark, few_rows):
    # One key in a third of the rows, null in another third, 3,000 keys with one row each and 500 without a match.
    names = ["hot"] * 3000 + [None] * 3000 + [f"key {i}" for i in range(3500)]
    rows = spark.createDataFrame([*enumerate(names)], "place long, name string").repartition(4)
    table = spark.createDataFrame([("hot", 3000), (None, 3000), *((f"key {i}", 1) for i in range(3000))], "name string, n long")
    joined = join_counted(rows, table, ["name"], "n", few_rows).select("place", "name", "n")
    counts = Counter(names)
    assert sorted(map(tuple, joined.collect())) == [(i, k, counts[k]) for i, k in enumerate(names[:9000])]
    # No join hands on rows that another one takes up again.
    assert "LeftAnti" not in joined._jdf.queryExecution().optimizedPlan().toString()
