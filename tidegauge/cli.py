"""The command line: recurring-revenue reports and signal boards on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidegauge import catalog
from tidegauge.errors import InputError
from tidegauge.jobs import csv_reports, upload_run
from tidegauge.operators.views import check_views
from tidegauge.plans import get_all_queries
from tidegauge.session import build_session
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.csv_folder import read_known_events
from tidegauge.sources.roles import normalize_header
from tidegauge.sources.tables import Tables
from tidegauge.sources.uploads import read_upload_tree


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or _create_spark_session(args.master), args
        )
    except InputError as error:
        print(f"tidegauge: {error}", file=sys.stderr)
        return 2
    print(f"Wrote {args.output_dir}")
    return 0


def _create_spark_session(master: str | None) -> SparkSession:
    spark = build_session(master)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = csv_reports.run_metric_report(
        spark,
        args.input_dir,
        args.output_dir,
        args.metric,
        args.window,
        args.multiplier,
        args.gross_margin,
    )
    for signal, month_count in report.signal_counts.items():
        print(f"{args.metric} {signal}: {month_count}")


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    scenarios = args.scenario or catalog.STANDARD_SCENARIOS
    check_views(scenarios, 1 if args.periods is None else args.periods)
    events_df = read_known_events(spark, args.input_dir, work_dir=args.output_dir)
    dashboard = csv_reports.run_dashboard(
        spark,
        args.input_dir,
        args.output_dir,
        args.window,
        args.gross_margin,
        scenarios,
    )
    board_df = csv_reports.publish_board(
        dashboard.metrics,
        events_df,
        args.output_dir,
        args.window,
        scenarios,
        args.k,
        args.periods,
    )
    for row in board_df.orderBy("metric").take(len(catalog.MAIN_METRICS)):
        print(row.range_text)


def _run_views(spark: SparkSession, args: argparse.Namespace) -> None:
    scenarios = args.scenario or catalog.STANDARD_SCENARIOS
    csv_reports.run_board_views(
        spark,
        args.input_dir,
        args.output_dir,
        scenarios,
        args.periods,
        args.gross_margin,
    )


def _run_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.input_dir:
        uploads_df = read_upload_tree(spark, args.input_dir)
    else:
        uploads_df = Tables(spark, args.data_dir)["export_files"]
    output = OutputDirectory(spark, args.output_dir)
    upload_run.publish_folder_boards(
        uploads_df, output, args.window, args.k, args.gross_margin
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    dir_params = {"output_dir", "state_dir"} & set(inspect.signature(query).parameters)
    result_df = query(
        spark, args.data_dir, **dict.fromkeys(dir_params, args.output_dir)
    )
    if "output_dir" not in dir_params:
        OutputDirectory(spark, args.output_dir).publish(args.name, result_df)


def _parse_scenario(text: str) -> catalog.Scenario:
    label, _, k = text.rpartition("=")
    if not normalize_header(label):
        raise argparse.ArgumentTypeError("expected LABEL=K, such as Tight=0.9")
    return catalog.Scenario(normalize_header(label), label, _parse_positive_float(k))


def _parse_positive_float(text: str) -> float:
    if not 0 < float(text) < float("inf"):
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--output-dir", required=True, help="folder for the job's tables"
    )
    common_options.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    metric_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    metric_options.add_argument(
        "--gross-margin",
        type=float,
        default=catalog.GROSS_MARGIN,
        help="for lifetime value",
    )
    band_options = argparse.ArgumentParser(add_help=False, parents=[metric_options])
    band_options.add_argument(
        "--window",
        type=int,
        default=catalog.DEFAULT_WINDOW,
        help="months in the rolling window",
    )
    board_options = argparse.ArgumentParser(add_help=False, parents=[band_options])
    board_options.add_argument(
        "--k",
        type=_parse_positive_float,
        default=catalog.BOARD_K,
        help="board multiplier",
    )
    exports_help = "folder with a *subscription*.csv and a *churn*.csv"

    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    report_parser = subparsers.add_parser(
        "report", parents=[band_options], help="band one metric of a company"
    )
    report_parser.add_argument("--input-dir", required=True, help=exports_help)
    report_parser.add_argument(
        "--metric", default="mrr", help="any column of the metric table"
    )
    report_parser.add_argument(
        "--multiplier", type=_parse_positive_float, default=catalog.SINGLE_METRIC_K
    )
    report_parser.set_defaults(run=_run_report)

    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=[board_options], help="build a company's board"
    )
    dashboard_parser.add_argument("--input-dir", required=True, help=exports_help)
    dashboard_parser.add_argument(
        "--periods", type=int, help="latest months to show; default all"
    )
    dashboard_parser.add_argument(
        "--scenario", type=_parse_scenario, action="append", metavar="LABEL=K"
    )
    dashboard_parser.set_defaults(run=_run_dashboard)

    views_parser = subparsers.add_parser(
        "views", parents=[metric_options], help="summarise every board view"
    )
    views_parser.add_argument("--input-dir", required=True, help=exports_help)
    views_parser.add_argument(
        "--periods",
        type=int,
        default=catalog.DEFAULT_CUSTOM_PERIODS,
        help="months in custom view",
    )
    views_parser.add_argument(
        "--scenario", type=_parse_scenario, action="append", metavar="LABEL=K"
    )
    views_parser.set_defaults(run=_run_views)

    uploads_parser = subparsers.add_parser(
        "uploads", parents=[board_options], help="build many companies' boards"
    )
    source_group = uploads_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input-dir", help="folder with one folder of CSV files per company"
    )
    source_group.add_argument(
        "--data-dir", help="folder with the table export_files.parquet"
    )
    uploads_parser.set_defaults(run=_run_uploads)

    query_parser = subparsers.add_parser(
        "query", parents=[common_options], help="run a query on Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with the <table>.parquet inputs"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser
