"""Command line: run one query over a data folder and show or store its result.

    python -m dialtone --list
    python -m dialtone churn_rate_by_plan /data/telecom
    python -m dialtone customer_360 /data/telecom --out /warehouse/reports/customer_360
    python -m dialtone network_quality_by_state /data/telecom --explain
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from dialtone.plans import churn, endpoints, modeling, transcripts
from dialtone.streaming import queries as streams


def available_queries() -> dict[str, Callable]:
    """Every public ``(spark, data_dir)`` query of the plan and streaming modules."""
    found = {}
    for module in (churn, transcripts, endpoints, modeling, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dialtone", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--checkpoint-dir", help="shared folder for lineage cuts and written tables")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.list or not args.query:
        for name, fn in queries.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data folder; see --list")

    from dialtone.session import build_session

    spark = build_session(f"dialtone-{args.query}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = queries[args.query](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
