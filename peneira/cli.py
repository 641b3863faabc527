"""Command-line interface. Run ``python -m peneira --help`` for usage."""

import argparse
import logging
import os
import time
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from peneira.operators.audit import status_by_table
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.plans.database_load import DatabaseLoader
from peneira.plans.folder_load import Loader, WarehouseLoader
from peneira.plans.recovery import repair_narrow_locks
from peneira.plans.screening import file_quality, rejected_files
from peneira.session import build_session
from peneira.sinks.database import Database
from peneira.sinks.warehouse import Warehouse
from peneira.sources.files import parse_files
from peneira.sources.folder import Folder
from peneira.streaming.watcher import watch_by_polling
from peneira.workspace import new_temp_path, scratch_space

# Read credentials from environment variables to keep them out of the process list.
CREDENTIAL_VARIABLES = {"user": "PENEIRA_DB_USER", "password": "PENEIRA_DB_PASSWORD"}
ROWS_PER_PAGE = 100


def _location(text: str) -> str:
    return text if "://" in text or text.startswith("jdbc:") else os.path.abspath(text)


def _print_report(report_df: DataFrame, *sort_cols: str) -> None:
    """Print the full report in pages, holding one partition at a time on the driver."""
    rows = report_df.orderBy(*sort_cols).toLocalIterator()
    while page := list(islice(rows, ROWS_PER_PAGE)):
        lines = [
            report_df.columns,
            *(["" if value is None else str(value) for value in row] for row in page),
        ]
        widths = [max(map(len, column)) for column in zip(*lines)]
        print(
            *(f"|{'|'.join(map(str.ljust, line, widths))}|" for line in lines),
            "",
            sep="\n",
        )


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        options.min_match_share,
        options.accept_share,
        options.warn_share,
        not options.strict_numbers,
    )


def _build_folder_source(spark: SparkSession, options: argparse.Namespace) -> Folder:
    return Folder(
        spark, options.folder, options.sheet, settle_seconds=options.settle_seconds
    )


def _build_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    source = _build_folder_source(spark, options)
    settings = (options.unit_codes.split(","), _build_thresholds(options))
    if options.destination.startswith("jdbc:"):
        credentials = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        return DatabaseLoader(
            source, Database(spark, options.destination, credentials), *settings
        )
    return WarehouseLoader(source, Warehouse(spark, options.destination), *settings)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the new, changed and failed files of a folder"""
    loader = _build_loader(spark, options)
    loader.scan()
    totals = (count("*").alias("n_files"), F.sum("rows_loaded").alias("rows_loaded"))
    _print_report(
        loader.control().groupBy("target_table", "load_status").agg(*totals),
        "target_table",
        "load_status",
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """load a folder, and go on loading whatever changes in it"""
    query = watch_by_polling(
        _build_loader(spark, options),
        new_temp_path(spark, "ticks"),
        f"{options.every} seconds",
    )
    try:
        # Sleep in Python instead of blocking in the JVM so that Ctrl-C stops the query cleanly.
        while not query.awaitTermination(0.001):
            time.sleep(1)
    except KeyboardInterrupt:
        query.stop()


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """widen the locks that well-formed values have outgrown, and load those values"""
    loader = _build_loader(spark, options)
    if not isinstance(loader, WarehouseLoader):
        raise SystemExit("only a warehouse folder can be repaired")
    with scratch_space(spark):
        repairs_by_column = repair_narrow_locks(loader).groupBy(
            "target_table", "col_name", "old_type", "new_type"
        )
        counts = (
            count("*").alias("n_nulled"),
            count_if("is_recovered").alias("n_recovered"),
        )
        _print_report(repairs_by_column.agg(*counts), "target_table", "col_name")


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """show how each file would be read and graded, without loading any"""
    folder = _build_folder_source(spark, options)
    with scratch_space(spark):
        locks_df = registry_df = None
        if options.types_of:
            warehouse = Warehouse(spark, options.types_of)
            locks_df, registry_df = warehouse.locks.read(), warehouse.registry.read()
        listing_df = folder.listing()
        parsed = parse_files(listing_df, folder.records(listing_df))
        _print_report(
            file_quality(
                parsed, locks_df, registry_df, _build_thresholds(options)
            ).drop("file_id"),
            "report_status",
            "file_path",
        )
        _print_report(rejected_files(parsed).drop("file_id"), "file_path")


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """show files, failures, rows and anomalies for each table of a warehouse"""
    warehouse = Warehouse(spark, options.warehouse)
    with scratch_space(spark):
        _print_report(
            status_by_table(warehouse.control.read(), warehouse.anomalies.read()),
            "target_table",
        )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """rewrite each table of a warehouse as one folder, without its replaced rows"""
    with scratch_space(spark):
        for table in Warehouse(spark, options.warehouse).tables().values():
            table.compact()


def _add_read_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "folder", type=_location, help="path or URI of the folder of exports"
    )
    parser.add_argument(
        "--sheet", help="worksheet to read from workbooks (default: the first)"
    )
    parser.add_argument(
        "--settle-seconds",
        type=float,
        default=1.0,
        help="leave younger files for later",
    )
    parser.add_argument(
        "--strict-numbers",
        action="store_true",
        help="never guess what the dot in 4.250 means",
    )
    threshold_help = {
        "min_match_share": "share of a column's values that must fit a number or date type",
        "accept_share": "highest share of failed values graded ACCEPT",
        "warn_share": "highest share of failed values graded WARN",
    }
    for name, help_text in threshold_help.items():
        default = getattr(DEFAULT_THRESHOLDS, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help=f"{help_text} ({default})",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peneira", description="Load dirty exports into typed, audited tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for handler in (load, watch, repair, check, status, compact):
        commands[handler] = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        commands[handler].set_defaults(run=handler)
    for handler in (load, watch, repair, check):
        _add_read_options(commands[handler])
    for handler in (load, watch, repair):
        commands[handler].add_argument(
            "destination", type=_location, help="warehouse folder, or a JDBC URL"
        )
        commands[handler].add_argument(
            "--unit-codes",
            default="",
            help="comma-separated codes to find in file names",
        )
    for handler in (status, compact):
        commands[handler].add_argument(
            "warehouse", type=_location, help="warehouse folder"
        )
    commands[watch].add_argument(
        "--every", type=int, default=30, help="seconds between scans (30)"
    )
    commands[check].add_argument(
        "--types-of", type=_location, help="warehouse whose locks and registry apply"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peneira").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except NotADirectoryError as error:
        raise SystemExit(str(error)) from error
