"""Run one job from the command line and write its result as Parquet.

    python -m estatelens list
    python -m estatelens run agent_revenue /data/estate /out/agent_revenue

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and checkpoint settings are taken from spark-submit or the defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from estatelens import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet for the five tables")
    run.add_argument("output", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m estatelens list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"estatelens {args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
