"""Run one job from the command line and write its result as Parquet.

    python -m graphloom keyed_pagerank /data/webgraph --param tol=1e-4 --out /data/ranks
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from graphloom.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("store", help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="folder to write the result to (shown if absent)")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = value  # jobs read numbers from text themselves
    spark = (SparkSession.builder.appName(f"graphloom {args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = JOBS[args.job](spark, args.store, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
