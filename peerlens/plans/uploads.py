"""Queries for inspecting and ingesting uploaded report files and workbooks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerlens.operators.admission import admit_files
from peerlens.operators.headers import detect_headers, list_header_variants
from peerlens.operators.metrics import nullify_non_finite
from peerlens.operators.sheets import inspect_sheets, list_unreadable, parse_rows
from peerlens.schemas import RECORD_COLUMNS
from peerlens.sources.datasets import (
    read_aliases,
    read_dataset,
    read_for_parsing,
    create_working_copy,
)
from peerlens.sources.reports import CsvReader, WorkbookReader
from peerlens.sources.workbooks import list_cells, list_sheets
from peerlens.storage.scratch import materialize, output_path
from peerlens.storage.store import Store
from peerlens.workflows.ingest import ingest, ingest_with_assessment, store_records
from peerlens.workflows.rejections import list_rejections

log = logging.getLogger(__name__)


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the files to ingest: those with a valid suffix that are not already loaded, deduplicated by content hash."""
    files = read_dataset(spark, data_dir, "report_files")
    upload_log = read_dataset(spark, data_dir, "upload_log")
    return admit_files(files, upload_log, CsvReader().accepts(col("filepath")))


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header variant in the report files with its mapped column, to help find missing aliases."""
    reader = _create_csv_reader(spark, data_dir)
    return list_header_variants(reader.records(_files(spark, data_dir)), reader.aliases)


def header_row_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each report file, even when title lines precede it."""
    reader = _create_csv_reader(spark, data_dir)
    return detect_headers(reader.records(_files(spark, data_dir)), reader.aliases)


def report_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report files into typed rows. Unreadable files are listed in a side output."""
    sheets = _create_csv_reader(spark, data_dir).sheets(_files(spark, data_dir))
    _report_unreadable_files(sheets)
    return parse_rows(sheets)


def report_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each report file and return its detected columns, missing required columns and null counts."""
    return inspect_sheets(
        _create_csv_reader(spark, data_dir).sheets(_files(spark, data_dir))
    ).drop("filepath", "fault")


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report files into the store, all or nothing per file, and return each file's outcome."""
    outcomes = ingest(
        _create_working_store(spark, data_dir),
        _files(spark, data_dir),
        _create_csv_reader(spark, data_dir),
    )
    return outcomes.select(
        "file_id",
        "file_hash",
        "status",
        "rows_parsed",
        "rows_ingested",
        "error_message",
    )


def report_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report files and return the reason and the offending columns and rows for each rejected file."""
    store = _create_working_store(spark, data_dir)
    files = _files(spark, data_dir)
    return list_rejections(
        ingest_with_assessment(store, files, _create_csv_reader(spark, data_dir))
    )


def report_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest interrupted before it writes the upload log, rerun it, and return the stored records."""
    store = _create_working_store(spark, data_dir)
    files = _files(spark, data_dir)
    reader = _create_csv_reader(spark, data_dir)
    store_records(store, files, reader)
    reopened_store = Store(spark, store.path)
    ingest(reopened_store, files, reader)
    return nullify_non_finite(reopened_store.entity_year.read()).select(
        *RECORD_COLUMNS, "file_id"
    )


def upload_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report files and return the upload log: existing entries plus one per new content hash."""
    store = _create_working_store(spark, data_dir)
    existing_hashes = (
        store.upload_log.read().selectExpr("file_hash", "true AS was_logged").distinct()
    )
    ingest(store, _files(spark, data_dir), _create_csv_reader(spark, data_dir))
    columns = (
        "file_hash",
        "filepath",
        "filename",
        "status",
        "bigint(rows_ingested)",
        "was_logged IS NULL AS is_new",
    )
    return (
        store.upload_log.read()
        .join(existing_hashes, "file_hash", "left")
        .selectExpr(*columns)
    )


def workbook_sheet_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets and flag the one to read. Corrupt workbooks are listed in a side output."""
    sheets = materialize(
        list_sheets(_read_workbook_uploads(spark, data_dir)), "sheet-names"
    )
    _report_unreadable_files(sheets)
    return (
        sheets.filter("fault IS NULL")
        .drop("filepath", "fault")
        .withColumnRenamed("file_id", "workbook_id")
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty cells of each readable workbook with their position, type and raw value."""
    return list_cells(_read_workbook_uploads(spark, data_dir)).withColumnRenamed(
        "file_id", "workbook_id"
    )


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report sheet of each readable workbook into typed rows."""
    sheets = _create_workbook_reader(spark, data_dir).sheets(
        _read_workbook_uploads(spark, data_dir)
    )
    return parse_rows(sheets).withColumnRenamed("file_id", "workbook_id")


def workbook_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each workbook and return its error, or its detected columns, missing columns and null counts."""
    sheets = _create_workbook_reader(spark, data_dir).sheets(
        _read_workbook_uploads(spark, data_dir)
    )
    return inspect_sheets(sheets).withColumnRenamed("file_id", "workbook_id")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into the store, all or nothing per workbook, and return each workbook's outcome."""
    outcomes = ingest(
        _create_working_store(spark, data_dir),
        _read_workbook_uploads(spark, data_dir),
        _create_workbook_reader(spark, data_dir),
    )
    columns = ("file_hash", "sheet_name", "status", "rows_parsed", "rows_ingested")
    return outcomes.select(col("file_id").alias("workbook_id"), *columns)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "report_files").drop("uploaded_at")


def _read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    workbooks = read_for_parsing(spark, data_dir, "report_workbooks")
    return workbooks.selectExpr("workbook_id AS file_id", "filepath", "content")


def _create_csv_reader(spark: SparkSession, data_dir: str) -> CsvReader:
    return CsvReader(read_aliases(spark, data_dir))


def _create_workbook_reader(spark: SparkSession, data_dir: str) -> WorkbookReader:
    return WorkbookReader(read_aliases(spark, data_dir))


def _create_working_store(spark: SparkSession, data_dir: str) -> Store:
    return create_working_copy(spark, data_dir, "entity_year", "upload_log")


def _report_unreadable_files(sheets: DataFrame) -> None:
    path = output_path(sheets.sparkSession, "unreadable-files")
    list_unreadable(sheets).write.parquet(path)
    log.info("Unreadable files are listed with their reasons in %s", path)
