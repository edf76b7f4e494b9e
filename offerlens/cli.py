"""Command line: run a named query over a data folder.

    python -m offerlens list
    python -m offerlens run <query> <data_dir> [--param NAME=VALUE] [--out <new folder>] [--show N] [--master local[8]]
    python -m offerlens compact <live table> <changes_dir> [--master local[8]]

``run`` writes the result as parquet to ``--out`` (a folder that must not
exist yet) or prints its first rows.  Jobs that store intermediate tables
write them under the session's ``spark.checkpoint.dir``.  ``compact`` stores a
snapshot of a live table's change log, so later reads skip the batches before
it; run it between streaming runs.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from offerlens.plans import (
    attribution_queries,
    customer_queries,
    model_queries,
    report_queries,
    segment_queries,
    split_queries,
    stream_queries,
)

MODULES = [split_queries, attribution_queries, customer_queries, segment_queries, report_queries, model_queries,
           stream_queries]


def available_queries() -> dict:
    """Query name -> function of (spark, data_dir) across the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.endswith("_frame"):
                continue
            if name == "attribution_tables":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="offerlens", description="Run promotion attribution queries on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the query, e.g. --param metric=bogo_offer_ratio; numbers and lists as in Python")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    compact = sub.add_parser("compact", help="snapshot a live table's change log")
    compact.add_argument("table")
    compact.add_argument("changes_dir")
    compact.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    if args.command == "compact":
        return _compact(args)

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").split("\n")[0]
            print(f"{name:42s} {doc}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'offerlens list'", file=sys.stderr)
        return 2
    params = dict(map(_parameter, args.param))
    unknown = set(params) - set(list(inspect.signature(queries[args.query]).parameters)[2:])
    if unknown:
        print(f"{args.query} has no parameter {', '.join(sorted(unknown))}", file=sys.stderr)
        return 2
    from offerlens.session import build_session

    spark = build_session(args.master, shuffle_partitions=None)
    result = queries[args.query](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _parameter(text: str) -> tuple[str, object]:
    """``name=value`` as a pair; values that are no Python literals stay text."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _compact(args) -> int:
    from offerlens.streaming import live

    if args.table not in live.LIVE_TABLES:
        print(f"unknown live table {args.table!r}; one of {', '.join(sorted(live.LIVE_TABLES))}", file=sys.stderr)
        return 2
    from offerlens.session import build_session

    spark = build_session(args.master, shuffle_partitions=None)
    upto = live.compact_live(spark, args.changes_dir, args.table)
    print("nothing committed yet" if upto is None else f"snapshot covers batches up to {upto}")
    return 0
