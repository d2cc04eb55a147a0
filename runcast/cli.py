"""Command-line interface for listing and running queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from runcast.plans import catalog
from runcast.reporting import LOGGER
from runcast.session import build_session
from runcast.settings import Settings
from runcast.sources.schemas import SCHEMAS
from runcast.sources.scratch import scratch_scope
from runcast.sources.tables import Tables

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in catalog.QUERIES:
            print(f"{name:<30}{catalog.summary(name)}")
        return
    for option in ("settings", "store"):
        if getattr(args, option) and not catalog.accepts_argument(args.query, option):
            parser.error(f"{args.query} takes no --{option}")
    if not (args.data or args.table):
        parser.error("name the inputs with --data or --table")
    if unknown_tables := dict(args.table or []).keys() - SCHEMAS.keys():
        parser.error(f"there is no input table {min(unknown_tables)}")
    _run_query(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runcast", description="Runtime forecasting for compute-cluster jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the queries")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument(
        "query",
        choices=catalog.QUERIES,
        metavar="QUERY",
        help="a name that 'list' shows",
    )
    run_parser.add_argument("--data", help="the folder of the input tables")
    run_parser.add_argument(
        "--table",
        action="append",
        nargs=2,
        metavar=("NAME", "LOCATION"),
        help="a catalog name or path",
    )
    run_parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--store",
        help="the folder in which a load, stream or saved model keeps its files",
    )
    run_parser.add_argument(
        "--settings", help="a TOML file that overrides default settings"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _run_query(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    options = {}
    if args.settings:
        options["settings"] = Settings.from_toml(args.settings)
    if args.store:
        options["store"] = args.store

    spark = build_session(args.master)
    data = args.data
    if args.table:
        data = {
            name: Tables(spark, data).location(name) for name in SCHEMAS if data
        } | dict(args.table)
    with scratch_scope(spark):
        result = catalog.QUERIES[args.query](spark, data, **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=40)
