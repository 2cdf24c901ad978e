"""Queries on published vessel sheets, which arrive as raw cell grids with three header levels."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import grid, vessels
from peerlens.operators.gap_fill import impute_cells
from peerlens.sources.datasets import read_for_parsing
from peerlens.storage.scratch import output_path
from peerlens.workflows.publications import (
    build_vessel_years,
    clean_publication,
    clean_workbooks,
    publish_companies,
    publish_vessels,
)
from peerlens.workflows.sheet_tables import publish_sheet_tables, read_sheet_tables


def grid_data_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row by its numeric cell count to detect where a sheet's headers end and its data begins."""
    return grid.score_rows(_read_sheets(spark, data_dir))


def grid_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each sheet's three merged header rows into unique column names."""
    return grid.flatten_headers(_read_sheets(spark, data_dir)).drop("last_data_row")


def grid_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sheet's columns by top-level header."""
    return grid.summarize_column_groups(
        grid.get_data_columns(_read_sheets(spark, data_dir))
    )


def grid_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each sheet's IMO number, ship name, company and verifier columns by name."""
    return vessels.match_column_roles(
        grid.get_data_columns(_read_sheets(spark, data_dir))
    )


def grid_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns are numeric from each sheet's first 200 data rows."""
    return grid.infer_column_types(_read_sheets(spark, data_dir)).drop(
        "column_name", "top_group", "last_data_row"
    )


def grid_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 values that fail coercion in each numeric column, with its total failure count."""
    return grid.audit_coercion(_load_cleaned_cells(spark, data_dir))


def grid_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 columns with the most nulls in each cleaned sheet."""
    return grid.profile_null_counts(_load_cleaned_cells(spark, data_dir))


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the cleaned cells with the column's median (numeric) or mode (text)."""
    return impute_cells(_load_cleaned_cells(spark, data_dir))


def publication_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sheets into named, typed cells and save them with the raw data, an audit and vessel and company views."""
    return clean_publication(
        _read_sheets(spark, data_dir), output_path(spark, "publication")
    )


def workbook_publication_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and snapshot workbooks as in ``publication_clean``, using each one's header rows and first data row."""
    workbooks_df = read_for_parsing(
        spark, data_dir, "publication_workbooks"
    ).withColumnRenamed("workbook_id", "file_id")
    cells_df = clean_workbooks(spark, workbooks_df, output_path(spark, "publication"))
    return cells_df.selectExpr(
        "sheet_id AS workbook_id", "filepath", "* EXCEPT (sheet_id, filepath)"
    )


def publication_sheet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sheet as a table with named, typed columns, then read all tables back using map columns."""
    return read_sheet_tables(
        publish_sheet_tables(
            _read_sheets(spark, data_dir), output_path(spark, "sheet-tables")
        )
    )


def vessel_year_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics from all sheets to a table with one row per vessel and year, then read it back."""
    return build_vessel_years(
        _read_sheets(spark, data_dir), output_path(spark, "publication")
    )


def vessel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated vessels from all sheets, with IMO number and name, then read them back."""
    sheets_df = _read_sheets(spark, data_dir)
    layout = vessels.build_vessel_layout(grid.get_data_columns(sheets_df))
    return publish_vessels(sheets_df, layout, output_path(spark, "publication"))


def company_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's company cells with its IMO number, then read them back."""
    sheets_df = _read_sheets(spark, data_dir)
    layout = vessels.build_vessel_layout(grid.infer_column_types(sheets_df))
    return publish_companies(sheets_df, layout, output_path(spark, "publication"))


def vessel_company_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each vessel to every company it was listed under."""
    sheets_df = _read_sheets(spark, data_dir)
    layout = vessels.build_vessel_layout(grid.infer_column_types(sheets_df))
    return vessels.link_companies(
        vessels.extract_listing_cells(grid.drop_header_rows(sheets_df), layout)
    )


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "publication_rows")


def _load_cleaned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets_df = _read_sheets(spark, data_dir)
    return grid.clean_cells(
        grid.get_data_rows(sheets_df),
        grid.materialize_layout(grid.infer_column_types(sheets_df)),
    )
