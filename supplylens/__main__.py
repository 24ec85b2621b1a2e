"""Command line: run one catalog query over a folder of Parquet tables.

    python -m supplylens --list
    python -m supplylens planned_vs_procured /data/supply --show 20
    python -m supplylens site_match_rate /data/supply --out /reports/site_match --format csv
    python -m supplylens stock_status /data/supply --shuffle-partitions 4000 --out /reports/status
"""

from __future__ import annotations

import argparse
import inspect

from . import catalog
from .session import build_session, input_bytes, size_shuffle


def _queries() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="supplylens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    parser.add_argument(
        "--shuffle-partitions", type=int,
        help="shuffle partition count (default: sized from the bytes stored under the folder)",
    )
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return
    if not args.query or not args.folder:
        parser.error("give a query and a folder, or --list")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}")
    spark = build_session(master=args.master)
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    else:
        size_shuffle(spark, input_bytes(spark, args.folder))
    result = queries[args.query](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
