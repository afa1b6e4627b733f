"""Command-line interface: ``audit``, ``run``, ``list``, ``follow`` and ``show``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.audit import (
    CHECKS,
    Audit,
    register_report_tables,
    read_report,
    summarise_reports,
)
from shelflife.functions.costs import parse_discount
from shelflife.functions.dates import utc_today
from shelflife.functions.names import DATASET_KEY
from shelflife.operators.unused_columns import MATCH_KEYS
from shelflife.plans.common import save_and_reload
from shelflife.plans.registry import PLANS
from shelflife.session import build_session
from shelflife.sources.warehouse import Warehouse
from shelflife.streaming import alerts, ingest, reports

STREAMS = {
    "total_logs": reports.TotalLogsStream,
    "unused_tables": reports.UnusedTablesStream,
    "used_columns": reports.UsedColumnsStream,
    "daily_access": reports.DailyAccessStream,
    "export_ingest": ingest.ExportIngestStream,
    "idle_alerts": alerts.IdleAlertStream,
    "flagged_table_alerts": alerts.FlaggedTableAlertStream,
    "unread_writes": alerts.UnreadWriteStream,
}


def _call_with_supported_kwargs(target: Callable, *args, **kwargs):
    """Call ``target``, dropping any keyword arguments that are not in its signature."""
    supported = inspect.signature(target).parameters
    return target(
        *args, **{name: value for name, value in kwargs.items() if name in supported}
    )


def _audit_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.metadata, listed=args.listed)
    datasets_df = args.datasets and spark.createDataFrame(args.datasets, DATASET_KEY)
    options = {"discount": args.discount, "as_of": args.as_of, "match": args.match}
    saved_reports = Audit(
        warehouse, args.output, args.checks, datasets=datasets_df, **options
    ).run()
    if args.database:
        register_report_tables(spark, args.output, args.database)
    return summarise_reports(saved_reports)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = _call_with_supported_kwargs(
        PLANS[args.plan], spark, args.metadata, as_of=args.as_of, output=args.output
    )
    return (
        save_and_reload(result_df, args.output, args.plan) if args.output else result_df
    )


def _follow_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"as_of": args.as_of, "audited_on": args.as_of, "discount": args.discount}
    if args.metadata:
        options["tables"] = Warehouse(spark, args.metadata).tables()
    if args.audit:
        options["report"] = read_report(spark, args.audit, "unused_tables")
    job = _call_with_supported_kwargs(
        STREAMS[args.stream], spark, args.output, **options
    )
    if args.interval:
        job.start(args.source, args.interval, args.files_per_batch).awaitTermination()
    return job.catch_up(args.source, args.files_per_batch)


def _show_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_report(spark, args.output, args.name)


def _parse_dataset(text: str) -> tuple[str, str]:
    project, _, dataset = text.rpartition(".")
    if not project or not dataset:
        raise argparse.ArgumentTypeError(f"expected project.dataset, not {text!r}")
    return project, dataset


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelflife", description="Audit the use of a data warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the analyses that 'run' offers")

    def add_command(name: str, handler: Callable, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--output", required=name != "run", help="folder of the saved tables"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        if name != "show":
            subparser.add_argument(
                "--metadata", required=name != "follow", help="folder of the inputs"
            )
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=utc_today(),
                help="audit date",
            )
        return subparser.add_argument

    add_argument = add_command(
        "audit", _audit_command, "run the audit and replace its reports"
    )
    add_argument("--checks", nargs="+", choices=CHECKS, required=True)
    add_argument(
        "--discount", type=parse_discount, default=0.0, help="fraction off annual costs"
    )
    add_argument(
        "--datasets",
        nargs="+",
        type=_parse_dataset,
        help="check only these, as project.dataset",
    )
    add_argument(
        "--match",
        choices=MATCH_KEYS,
        default="name",
        help="how columns find their uses",
    )
    add_argument("--database", help="also offer the reports as tables in this database")
    add_argument(
        "--listed",
        action="store_true",
        help="read only the listed projects and datasets",
    )

    add_argument = add_command(
        "run",
        _run_command,
        "run one analysis, and save its result if there is an output",
    )
    add_argument("plan", choices=PLANS, metavar="ANALYSIS")

    add_argument = add_command(
        "follow", _follow_command, "keep a result current as files arrive"
    )
    add_argument("stream", choices=STREAMS)
    add_argument("--source", required=True, help="folder in which Parquet files arrive")
    add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )
    add_argument("--files-per-batch", type=int)
    add_argument(
        "--discount", type=parse_discount, default=0.0, help="fraction off annual costs"
    )
    add_argument(
        "--audit", help="output folder of the audit whose flagged tables are watched"
    )

    add_argument = add_command("show", _show_command, "print a saved report or result")
    add_argument("name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    if args.command == "follow":
        required_option = {
            "unused_tables": "metadata",
            "flagged_table_alerts": "audit",
        }.get(args.stream)
        if required_option and not getattr(args, required_option):
            parser.error(f"following {args.stream} needs --{required_option}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelflife").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.action(spark, args).show(args.rows, truncate=60)
    return 0
