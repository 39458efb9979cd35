"""Run one query from the command line.

    python -m wearlytics QUERY EXPORTS_FOLDER [--show N] [--output PATH] [--master URL]

QUERY is any function name in ``wearlytics.plans.queries`` (``--list`` prints
them). The result is shown, or written as Parquet to a new folder ``PATH``.
"""

from __future__ import annotations

import argparse
import inspect

from wearlytics.plans import queries
from wearlytics.session import build_session


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wearlytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("exports", nargs="?", help="folder holding the raw exports")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; use --list")
    if not args.exports:
        parser.error("the exports folder is required")
    spark = build_session(master=args.master)
    result = getattr(queries, args.query)(spark, args.exports)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
