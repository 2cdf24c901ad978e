"""Command-line interface: ``python -m peerlens <command>``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from peerlens import schemas
from peerlens.operators.grid import DATA_START_ROW, HEADER_ROWS
from peerlens.operators.headers import HEADER_ALIASES
from peerlens.operators.inventory import summarize_store
from peerlens.operators.metrics import normalize
from peerlens.operators.sheets import inspect_sheets
from peerlens.plans.catalog import all_queries
from peerlens.session import build_session
from peerlens.sources.datasets import read_parquet, read_records
from peerlens.sources.landing import read_uploads
from peerlens.sources.reports import CsvReader, ReportReader, WorkbookReader
from peerlens.storage.store import TABLE_NAMES, LoadMode, Store
from peerlens.workflows import analysis, documents, exports
from peerlens.workflows.ingest import ingest
from peerlens.workflows.publications import clean_workbooks

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = options.run(SparkSession.getActiveSession() or build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=80)


def _inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate uploaded reports without loading them."""
    return inspect_sheets(_reader(options).sheets(_read_uploads(spark, options)))


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load uploaded reports into a store."""
    return ingest(
        Store(spark, options.store),
        _read_uploads(spark, options),
        _reader(options),
        not options.retry_known,
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load typed Parquet rows into one of a store's tables."""
    store = Store(spark, options.store)
    store.create()
    store.load(options.table, read_parquet(spark, options.path), options.mode)
    return store.table_counts()


def _summary(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report what a store holds."""
    store = Store(spark, options.store)
    return summarize_store(store.entity_year.read(), store.upload_log.read())


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SELECT on a store, with a value for each question mark."""
    return Store(spark, options.store).sql(options.statement, options.values)


def _analyse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute metrics, peer scores and ranks of all records."""
    return analysis.analyse_fleet(spark, options.source, options.within_clusters)


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild a store's tables of features and of operators."""
    store = Store(spark, options.store)
    analysis.build_features(store)
    analysis.build_operator_years(store)
    return store.table_counts()


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish percentiles, ranks, anomaly flags and projections as tables of a store."""
    store = Store(spark, options.store)
    analysis.publish_scores(store)
    return store.published_scores.read()


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge submitted rows into a store and publish new scores."""
    return analysis.refresh(
        Store(spark, options.store),
        read_parquet(spark, options.feed, schemas.REPORT_ROWS),
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the JSON records, the yearly CSV reports and the operators' workbooks."""
    records_df = normalize(read_records(spark, options.source))
    limits_df = read_parquet(spark, options.limits, schemas.EMISSION_LIMITS)
    exports.export_vehicles(records_df, f"{options.folder}/vehicles")
    exports.export_operators(records_df, limits_df, f"{options.folder}/operators")
    exports.export_annual_reports(records_df, f"{options.folder}/annual_reports")
    workbooks_df = documents.publish_operator_reports(
        records_df, limits_df, f"{options.folder}/workbooks"
    )
    if options.workbook_files:
        documents.save_as_files(workbooks_df, options.workbook_files)
    return workbooks_df.drop("content")


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean published vessel workbooks into Parquet snapshots."""
    return clean_workbooks(
        spark,
        _read_uploads(spark, options),
        options.folder,
        options.header_rows,
        options.data_start_row,
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet datasets."""
    return all_queries()[options.name](spark, options.data_dir)


def _read_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_uploads(
        spark, options.paths[0] if len(options.paths) == 1 else options.paths
    )


def _reader(options: Namespace) -> ReportReader:
    aliases = HEADER_ALIASES | {
        header.strip().lower(): column for header, column in options.alias
    }
    reader_kwargs = {
        "aliases": aliases,
        "skip_records": options.skip_records,
        "detect_header": options.detect_header,
    }
    return (
        CsvReader(**reader_kwargs)
        if options.format == "csv"
        else WorkbookReader(sheet_name=options.sheet, **reader_kwargs)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="peerlens", description="Fleet emissions analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder, rather than show it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        return subparser

    for upload_parser in (
        add_command("inspect", _inspect),
        add_command("ingest", _ingest, "store"),
    ):
        upload_parser.add_argument(
            "paths",
            nargs="+",
            help="a landing folder, or files in their order of handling",
        )
        upload_parser.add_argument("--format", choices=("xlsx", "csv"), default="xlsx")
        upload_parser.add_argument(
            "--sheet",
            help="the sheet to read, rather than the one whose name suggests a report",
        )
        upload_parser.add_argument(
            "--skip-records", type=int, default=0, help="leading records to pass over"
        )
        upload_parser.add_argument(
            "--detect-header",
            action="store_true",
            help="look for the header below title lines",
        )
        upload_parser.add_argument(
            "--alias",
            nargs=2,
            action="append",
            default=[],
            metavar=("HEADER", "COLUMN"),
            help="one more known header",
        )
    subparsers.choices["ingest"].add_argument(
        "--retry-known", action="store_true", help="try loaded content again"
    )

    load_parser = add_command("load", _load, "store")
    load_parser.add_argument("table", choices=TABLE_NAMES)
    load_parser.add_argument("path")
    load_parser.add_argument("--mode", choices=get_args(LoadMode), default="append")
    add_command("summary", _summary, "store")
    add_command("sql", _sql, "store", "statement").add_argument("values", nargs="*")
    add_command("analyse", _analyse, "source").add_argument(
        "--within-clusters", action="store_true"
    )
    add_command("build", _build, "store")
    add_command("publish", _publish, "store")
    add_command("refresh", _refresh, "store", "feed")
    export_parser = add_command("export", _export, "source", "limits", "folder")
    export_parser.add_argument(
        "--workbook-files", help="also write each workbook as a file under this folder"
    )
    clean_parser = add_command("clean", _clean, "folder")
    clean_parser.add_argument(
        "paths", nargs="+", help="a folder of workbooks, or files"
    )
    clean_parser.add_argument(
        "--header-rows",
        type=int,
        nargs="*",
        default=HEADER_ROWS,
        help="the header levels, from 0",
    )
    clean_parser.add_argument(
        "--data-start-row",
        type=int,
        default=DATA_START_ROW,
        help="the first row of data, from 0",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    return parser
