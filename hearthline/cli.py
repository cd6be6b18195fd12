"""Command-line interface: run the full pipeline on delivered files, or load them into tables and query them."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from hearthline.catalog import discover_queries
from hearthline.dashboards.areas import AREA_LEVELS
from hearthline.operators.filters import FILTER_COLUMNS
from hearthline.plans import area_report
from hearthline.plans.exports import export_views
from hearthline.plans.full_run import run_from_files
from hearthline.plans.loading import load_tables
from hearthline.plans.workspace import Workspace
from hearthline.session import session_builder
from hearthline.sources.csv_tables import write_csv
from hearthline.sources.delivery import LEGACY_FEED, MONTHLY_FEED, FeedConfig
from hearthline.sources.tables import MarketTables

FEEDS = {"monthly": MONTHLY_FEED, "legacy": LEGACY_FEED}


def _build_feed(options: argparse.Namespace) -> FeedConfig:
    return replace(FEEDS[options.feed], name_prefix=options.name_prefix)


def _run_pipeline(options: argparse.Namespace) -> None:
    paths = (options.extracts, options.rates, options.boundaries, options.output)
    run_from_files(
        session_builder().getOrCreate(), *paths, _build_feed(options), options.resume
    )


def _load(options: argparse.Namespace) -> None:
    paths = (options.extracts, options.rates, options.boundaries, options.tables)
    load_tables(session_builder().getOrCreate(), *paths, _build_feed(options))


def _run_query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](
        session_builder().getOrCreate(), options.tables
    )
    if options.output is None:
        result.show(options.rows, truncate=False)
    elif options.format == "csv":
        write_csv(result, options.output, mode="errorifexists")
    else:
        result.write.parquet(options.output)


def _export_views(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    filters = {name: getattr(options, name) for name in FILTER_COLUMNS}
    export_views(
        Workspace(spark, options.output), MarketTables(spark, options.tables), **filters
    )


def _write_report(options: argparse.Namespace) -> None:
    tables = MarketTables(session_builder().getOrCreate(), options.tables)
    workspace = Workspace(tables.spark, options.output)
    sales = tables.stored_trimmed_sales(*area_report.SALE_COLUMNS)
    area_report.write_area_report(
        workspace, sales, tables.listings, options.level, options.area
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--extracts", required=True, help="folder of Listing*.csv and Sold*.csv files"
    )
    feed_args.add_argument(
        "--feed",
        choices=FEEDS,
        default="monthly",
        help="monthly is UTF-8, legacy is ISO-8859-1",
    )
    feed_args.add_argument(
        "--name-prefix",
        default="",
        help="what the provider puts before Listing and Sold",
    )

    run = commands.add_parser(
        "run",
        parents=[feed_args],
        help="turn delivered files into all stages and tables",
    )
    run.add_argument("--output", required=True, help="folder for the results")
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the steps that a stopped run finished",
    )
    run.set_defaults(command=_run_pipeline)

    load = commands.add_parser(
        "load", parents=[feed_args], help="load delivered files into Parquet tables"
    )
    load.add_argument(
        "--tables", required=True, help="new folder for the Parquet tables"
    )
    load.set_defaults(command=_load)

    for command, required in ((run, True), (load, False)):
        command.add_argument(
            "--rates",
            required=required,
            help="CSV file of weekly mortgage rates: date, percent",
        )
        command.add_argument(
            "--boundaries",
            required=required,
            help="GeoJSON of school districts: file or folder",
        )

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--tables",
        required=True,
        help="folder with sold.parquet, listings.parquet and so on",
    )

    views = commands.add_parser(
        "views",
        parents=[table_args],
        help="export the dashboard views under one filter",
    )
    for name, column in FILTER_COLUMNS.items():
        views.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="+",
            metavar=column.upper(),
            help="values to keep",
        )
    views.add_argument("--output", required=True, help="folder for the six CSV tables")
    views.set_defaults(command=_export_views)

    report = commands.add_parser(
        "report",
        parents=[table_args],
        help="write the one-page market report of an area",
    )
    report.add_argument("--level", choices=AREA_LEVELS, default=AREA_LEVELS[0])
    report.add_argument(
        "--area",
        required=True,
        help="the county, city or postal code, spelled as in the records",
    )
    report.add_argument(
        "--output", required=True, help="folder for the report and its figures"
    )
    report.set_defaults(command=_write_report)

    query = commands.add_parser(
        "query",
        parents=[table_args],
        help="run one query on a folder of loaded Parquet tables",
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are printed",
    )
    query.add_argument("--format", choices=("csv", "parquet"), default="csv")
    query.add_argument("--rows", type=int, default=40, help="how many rows to print")
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="describe every query").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    options.command(options)
