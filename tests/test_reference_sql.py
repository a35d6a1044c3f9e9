"""Every job that ships reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from graphloom.jobs import JOBS
from graphloom.plans.reference_sql import reference_queries
from tests.conftest import rows_close

TABLES = ["graph_vertices", "graph_edges", "vertex_tree", "arc_lines", "label_lines",
          "interaction_docs", "job_requests", "vertex_upserts"]
SQL = reference_queries()


# The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.01", "odd"]


def _duck(store: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{store}/{t}.parquet'")
    return con


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, dataset, spark, data_dir):
    store = f"{data_dir}/{dataset}"
    duck = _duck(store)
    df = JOBS[name](spark, store)
    got = [tuple(r) for r in df.collect()]
    expected = duck.execute(SQL[name]).fetchall()
    if got and any(getattr(v, "tzinfo", None) for v in got[0]):
        got = [tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in r) for r in got]
    expected = [tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in r) for r in expected]
    problems = rows_close(got, expected, rel=1e-9)
    assert not problems, problems
