"""Command-line entry point. Run ``python -m ledgerlake``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerlake.analytics import queries as analytics
from ledgerlake.audits import queries as audits
from ledgerlake.audits.files import landing_file_audit
from ledgerlake.gold import queries as gold
from ledgerlake.plans.gold import publish_reports, publish_warehouse
from ledgerlake.plans.ingest import get_quarantined_files
from ledgerlake.plans.refresh import (
    rebuild,
    refresh,
    refresh_incrementally,
    reload_files,
)
from ledgerlake.plans.silver import read_active_bronze
from ledgerlake.plans.summary import warehouse_summary
from ledgerlake.reports import queries as reports
from ledgerlake.reports.catalog import REPORT_NAMES
from ledgerlake.session import get_session
from ledgerlake.silver import queries as silver
from ledgerlake.sources.landing import Delivery
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming.continuous import continuous_refresh

QUERIES = {
    name: query
    for module in (silver, gold, reports, audits, analytics)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="ledgerlake", description="Load a bank's ledger and report on it."
    )
    parser.add_argument("warehouse", help="the folder that holds all tables")
    commands = parser.add_subparsers(dest="command", required=True)

    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument(
        "landing", help="the folder that CSV files are delivered to"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to print (default: 50)"
    )
    output_opts.add_argument(
        "--output",
        help="a new folder to write the whole result to as Parquet, instead of printing",
    )

    refresh_cmd = commands.add_parser(
        "refresh",
        parents=[input_opts],
        help="run the daily load; exits with 1 if a check fails",
    )
    refresh_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's stamp in UTC (default: now)",
    )
    mode = refresh_cmd.add_mutually_exclusive_group()
    mode.add_argument(
        "--dedupe",
        action="store_true",
        help="let a resent transaction replace its earlier version",
    )
    mode.add_argument(
        "--incremental",
        action="store_true",
        help="reach the same tables from the new rows alone",
    )
    refresh_cmd.add_argument(
        "--fold-status-case",
        action="store_true",
        help="count 'Resolved' as RESOLVED, and so on",
    )

    watch_cmd = commands.add_parser(
        "watch",
        parents=[input_opts],
        help="load files as they arrive, setting bad rows aside",
    )
    watch_cmd.add_argument(
        "--every",
        help="how often to look, such as '1 minute' (default: load what is there and stop)",
    )
    watch_cmd.add_argument(
        "--max-files", type=int, help="work off a backlog in batches of this many files"
    )

    reload_cmd = commands.add_parser(
        "reload",
        parents=[input_opts],
        help="load known files again, withdrawing their old rows",
    )
    reload_cmd.add_argument(
        "names", nargs="+", help="the files' names within the landing folder"
    )
    reload_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's stamp in UTC (default: now)",
    )

    commands.add_parser(
        "held", parents=[output_opts], help="list the files that are held back, and why"
    )
    commands.add_parser(
        "compact",
        help="fold each table's corrections into it, so that reading it needs no join",
    )
    commands.add_parser(
        "inspect",
        parents=[input_opts, output_opts],
        help="check each delivered file's header and widths",
    )
    commands.add_parser(
        "unused",
        help="list the folders of superseded writes, for a retention job to remove",
    )
    commands.add_parser(
        "rebuild", help="rebuild silver and gold from bronze's usable rows"
    )
    commands.add_parser(
        "summary",
        parents=[output_opts],
        help="each object's row count and control total",
    )

    report_cmd = commands.add_parser(
        "report", parents=[output_opts], help="a published report, from the gold tables"
    )
    report_cmd.add_argument("name", choices=REPORT_NAMES)

    query_cmd = commands.add_parser(
        "query",
        parents=[output_opts],
        help="any report, audit or model, straight from bronze or silver",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )

    sql_cmd = commands.add_parser(
        "sql",
        parents=[output_opts],
        help="run SQL over the tables and published reports",
    )
    sql_cmd.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    spark = get_session()
    warehouse = Warehouse(spark, args.warehouse)

    def write_or_show(result: DataFrame) -> None:
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)

    match args.command:
        case "refresh" if args.incremental:
            validation = refresh_incrementally(
                spark, args.landing, warehouse, args.as_of, args.fold_status_case
            )
            return 0 if validation.passed else 1
        case "refresh":
            validation = refresh(
                spark,
                args.landing,
                warehouse,
                args.as_of,
                args.dedupe,
                args.fold_status_case,
            )
            return 0 if validation.passed else 1
        case "reload":
            return (
                0
                if reload_files(
                    spark, args.landing, warehouse, args.names, args.as_of
                ).passed
                else 1
            )
        case "rebuild":
            return (
                0
                if rebuild(
                    read_active_bronze(warehouse), warehouse, warehouse.bronze.stamp
                ).passed
                else 1
            )
        case "watch":
            continuous_refresh(
                args.landing, warehouse, args.every, args.max_files
            ).awaitTermination()
        case "inspect":
            with Delivery(spark, args.landing) as delivery:
                write_or_show(landing_file_audit(delivery))
        case "held":
            write_or_show(get_quarantined_files(warehouse.bronze))
        case "compact":
            for table in warehouse.tables():
                table.compact()
        case "unused":
            for table in warehouse.tables():
                for folder in table.unused_folders():
                    print(folder)
        case "summary":
            write_or_show(warehouse_summary(warehouse))
        case "report":
            publish_reports(warehouse)
            write_or_show(spark.table(args.name))
        case "query":
            write_or_show(QUERIES[args.name](spark, warehouse.root))
        case "sql":
            publish_warehouse(warehouse)
            write_or_show(spark.sql(args.statement))
    return 0


if __name__ == "__main__":
    sys.exit(main())
