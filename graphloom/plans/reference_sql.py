"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules selects, from the input tables
registered under their own names, exactly what the job returns.  The test
suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every reference query shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
