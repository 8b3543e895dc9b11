"""Run a named query or job from the command line.

    python -m lakeshore list
    python -m lakeshore run dim_customers /lake/tables --out /lake/curated/dim_customers
    python -m lakeshore run validate_suite /lake/tables --show 20

Queries are the public functions of ``lakeshore.plans`` modules taking ``(spark, root)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

PLAN_MODULES = ("marts", "quality", "monitoring", "lake", "streams", "jobs")


def named_queries() -> dict:
    import importlib

    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"lakeshore.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshore", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries and jobs")
    run = sub.add_parser("run", help="run a named query or job")
    run.add_argument("query")
    run.add_argument("root", help="folder holding the lake tables as {name}.parquet")
    run.add_argument("--out", help="write the result here as Parquet (overwriting)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--ui", action="store_true", help="serve the Spark web UI while running")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m lakeshore list'")
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"lakeshore-{args.query}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = queries[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
