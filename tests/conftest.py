"""Shared fixtures: one local Spark session with a scratch checkpoint folder.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="graphloom-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "tables")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_close(left, right, rel=1e-9) -> list[str]:
    """Differences between two row lists compared as multisets (floats to ``rel``)."""
    def key(row):
        # Floats take part rounded, so that float key columns (a tolerance) order rows too.
        return tuple((0, "") if v is None else (1, repr(_norm(v)) if not isinstance(v, float) else f"{v:.6e}")
                     for v in row)
    a = sorted((tuple(r) for r in left), key=key)
    b = sorted((tuple(r) for r in right), key=key)
    problems = []
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    problems.append(f"{x} != {y}")
                    break
            elif _norm(u) != _norm(v):
                problems.append(f"{x} != {y}")
                break
        if len(problems) > 5:
            break
    return problems
