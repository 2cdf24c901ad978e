"""Clean published vessel sheets and write each stage as a Parquet snapshot."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, size

from peerlens import schemas
from peerlens.concurrency import run_concurrently
from peerlens.functions.literals import literal
from peerlens.operators import vessels
from peerlens.operators.grid import (
    CLEANED_CELL_COLUMNS,
    DATA_START_ROW,
    HEADER_ROWS,
    audit_coercion,
    drop_header_rows,
    get_data_rows,
    mark_rows,
    infer_column_types,
    cast_raw_values,
)
from peerlens.sources.landing import read_uploads
from peerlens.sources.workbooks import to_grid, read_first_sheets
from peerlens.storage.figures import save_run_metrics
from peerlens.storage.scratch import materialize, scoped_scratch
from peerlens.storage.table import Table

log = logging.getLogger(__name__)

# Raw cell values with their row and column metadata. All other cell snapshots can be rebuilt from these.
_RAW_CELL_COLUMNS = (
    "sheet_id",
    "row_no",
    "col_no",
    "column_name",
    "is_numeric",
    "raw_value",
)
_RAW_CONTEXT_COLUMNS = ("raw_number", "top_group", "number_col", "name_col")


def clean_publication(grid: DataFrame, folder: str) -> DataFrame:
    """Overwrite the snapshots under ``folder`` and return the cleaned cells.

    The snapshots are ``raw_cells``, ``cleaned_cells``, ``coercion_audit``, ``vessels``, ``companies``
    and ``sheets_without_vessels``. Rows are joined to column metadata once, for the raw cells; the cleaned cells,
    the audit and the vessel and company views are derived from that snapshot.
    """
    with scoped_scratch(grid.sparkSession):
        layout = vessels.build_vessel_layout(infer_column_types(grid))
        cells = vessels.extract_listing_cells(get_data_rows(grid), layout).select(
            *_RAW_CELL_COLUMNS, *_RAW_CONTEXT_COLUMNS
        )
        raw, _ = run_concurrently(
            partial(_write_snapshot, cells, f"{folder}/raw_cells"),
            partial(_report_sheets_without_vessels, grid, layout, folder),
        )
        typed = cast_raw_values(raw)
        cleaned, *_ = run_concurrently(
            lambda: _write_snapshot(
                typed.select(*CLEANED_CELL_COLUMNS), f"{folder}/cleaned_cells"
            ),
            lambda: _write_snapshot(audit_coercion(typed), f"{folder}/coercion_audit"),
            lambda: _write_snapshot(vessels.list_vessels(raw), f"{folder}/vessels"),
            lambda: _write_snapshot(
                vessels.extract_company_cells(raw), f"{folder}/companies"
            ),
        )
    return cleaned


def clean_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str | Sequence[str],
    folder: str,
    header_rows: Sequence[int] = HEADER_ROWS,
    data_start_row: int = DATA_START_ROW,
) -> DataFrame:
    """Run ``clean_publication`` on the first sheet of every workbook and return the cells with their ``filepath``.

    An additional ``workbooks`` snapshot lists each workbook's ``sheet_id`` and ``filepath``, with the error
    in ``fault`` if it is unreadable.

    Args:
        workbooks: A folder, a file, a list of files, or a DataFrame as returned by ``read_uploads``. Its optional
            ``header_rows`` and ``data_start_row`` columns override the arguments where they are not null.
        header_rows: The zero-based row index of each header level.
    """
    uploads = (
        workbooks
        if isinstance(workbooks, DataFrame)
        else read_uploads(spark, workbooks)
    )
    for name, default in {
        "header_rows": literal(header_rows, "array<int>"),
        "data_start_row": data_start_row,
    }.items():
        override = col(name) if name in uploads.columns else lit(None)
        uploads = uploads.withColumn(name, coalesce(override, lit(default)))
    with scoped_scratch(spark):
        sheets = materialize(read_first_sheets(uploads), "first-sheets")
        manifest = sheets.filter("row_no IS NULL").withColumnRenamed(
            "file_id", "sheet_id"
        )
        manifest = _write_snapshot(
            manifest.drop("row_no", "columns", "values"), f"{folder}/workbooks"
        )
        unreadable_count, num_levels = manifest.agg(
            F.count("fault"), F.max(size("header_rows"))
        ).first()
        if unreadable_count:
            log.warning(
                "%d workbooks cannot be read; their faults are listed in %s/workbooks",
                unreadable_count,
                folder,
            )
        header_row_exprs = [
            get("header_rows", level) for level in range(num_levels or 0)
        ]
        cleaned = clean_publication(
            mark_rows(to_grid(sheets), header_row_exprs, col("data_start_row")), folder
        )
    return cleaned.join(manifest.select("sheet_id", "filepath"), "sheet_id")


def build_vessel_years(
    grid: DataFrame, folder: str, titles: Mapping[str, str] = vessels.YEARLY_TITLES
) -> DataFrame:
    """Overwrite the ``vessel_year`` table under ``folder`` and save the kept and dropped row counts in ``runs``."""
    table = Table(grid.sparkSession, f"{folder}/vessel_year", schemas.VESSEL_YEAR)
    has_key = isnotnull("imo_number") & isnotnull("year")
    with scoped_scratch(grid.sparkSession):
        vessel_years = materialize(vessels.vessel_years(grid, titles), "vessel-years")
        counts = dict(vessel_years.groupBy(has_key).agg(F.sum("listings")).collect())
        stored = table.replace(vessel_years.filter(has_key))
    save_run_metrics(
        grid.sparkSession,
        folder,
        "vessel-years",
        {"kept": counts.get(True, 0), "dropped": counts.get(False, 0)},
    )
    return stored


def publish_vessels(grid: DataFrame, layout: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``vessels`` snapshot and the list of sheets skipped because they have no IMO column."""
    cells = vessels.extract_listing_cells(drop_header_rows(grid), layout)
    vessel_snapshot, _ = run_concurrently(
        partial(_write_snapshot, vessels.list_vessels(cells), f"{folder}/vessels"),
        partial(_report_sheets_without_vessels, grid, layout, folder),
    )
    return vessel_snapshot


def publish_companies(grid: DataFrame, layout: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``companies`` snapshot with the company cells of all vessel listings."""
    return _write_snapshot(
        vessels.extract_company_cells(
            vessels.extract_listing_cells(drop_header_rows(grid), layout)
        ),
        f"{folder}/companies",
    )


def _report_sheets_without_vessels(
    grid: DataFrame, layout: DataFrame, folder: str
) -> None:
    path = f"{folder}/sheets_without_vessels"
    sheets = _write_snapshot(
        vessels.find_sheets_without_vessel_numbers(grid, layout), path
    )
    count, first_id = sheets.agg(F.count("*"), F.min("sheet_id")).first()
    if count:
        log.warning(
            "%d sheets, from sheet %d on, have no IMO column; they are listed in %s",
            count,
            first_id,
            path,
        )


def _write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    return Table(rows.sparkSession, path, rows.schema).replace(rows)
