"""Tests for cleaning published sheets, using synthetic edge-case headers and cells."""

import json

import pyarrow.parquet as pq
import pytest

from peerlens.operators import grid
from peerlens.plans import publications
from peerlens.sources.datasets import read_dataset
from peerlens.workflows.publications import build_vessel_years, clean_publication
from peerlens.workflows.sheet_tables import publish_sheet_tables
from tests.support.inputs import write_datasets
from tests.support.results import connect, collect_sorted_values

SHEETS = {
    1: {
        0: [None, "Ship", None, "", "COMPANY", None, " "],
        1: ["Unnamed: 0", "Who\n it  is"],
        2: ["", "IMO", "imo no.", "Name of ship", "Name", "Name", "Total"],
        3: ["x", "n/a", "100.0", " First ", "Lines", None, "1"],
        4: [" ", None, "nan"],
        5: [None, None, "100", "Renamed", "lines", "b", "2"],
        6: [None, None, "1,200", None, None, "a", "3", "beyond"],
        7: [None, None, "IMO 300", "No number", "Lines", None, "10"],
        8: [None, None, "400.5", None, None, None, "#DIV/0!"],
    },
    2: {2: ["Limousine", "Company"], 9: ["500", "Orphan"]},
    3: {0: ["Only a header"]},
    4: {3: [], 4: ["no headers"]},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        {"sheet_id": sheet_id, "row_no": row_no, "cells": cells}
        for sheet_id, sheet in SHEETS.items()
        for row_no, cells in sheet.items()
    ]
    return write_datasets(
        tmp_path_factory.mktemp("sheets"), publication_rows=reversed(rows)
    )


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(grid, "ROWS_PER_BLOCK", 2)


def test_merged_headers_are_forward_filled_and_names_deduplicated(spark, data_dir):
    columns = (
        publications.grid_header_names(spark, data_dir)
        .filter("sheet_id = 1")
        .orderBy("col_no")
        .collect()
    )
    assert [column.column_name for column in columns] == [
        "col",
        "Ship | Who it is | IMO",
        "Ship | Who it is | imo no.",
        "Ship | Who it is | Name of ship",
        "COMPANY | Who it is | Name",
        "COMPANY | Who it is | Name__2",
        "Who it is | Total",
        "Who it is | Total__2",
    ]


def test_each_stage_writes_snapshot_overwritten_on_rerun(spark, data_dir, tmp_path):
    def read_snapshot(name, *columns):
        return collect_sorted_values(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    sheets_df = read_dataset(spark, data_dir, "publication_rows")
    clean_publication(
        sheets_df.withColumn("sheet_id", sheets_df["sheet_id"] + 10), str(tmp_path)
    )
    cleaned_df = clean_publication(sheets_df, str(tmp_path))
    assert (
        len(read_snapshot("cleaned_cells", "col_no"))
        == len(read_snapshot("raw_cells", "col_no"))
        == cleaned_df.count()
    )
    assert " First " in read_snapshot("raw_cells", "raw_value")
    assert read_snapshot("coercion_audit", "row_no", "raw_value") == [(8, "#DIV/0!")]
    assert read_snapshot("vessels", "imo_number", "ship_name") == [
        ("100", "First"),
        ("1200", None),
    ]
    assert read_snapshot("companies", "imo_number") == ["100"] * 4 + ["1200"] * 2
    assert read_snapshot("sheets_without_vessels", "sheet_id") == [2, 3, 4]


def test_each_sheet_is_published_as_parquet_table_overwritten_on_rerun(
    spark, data_dir, tmp_path
):
    sheets_df = read_dataset(spark, data_dir, "publication_rows")
    publish_sheet_tables(sheets_df, f"{tmp_path}/tables", rows_per_file=2)
    assert pq.read_table(f"{tmp_path}/tables/raw/sheet-1")[
        "Who it is | Total"
    ].to_pylist()[-2:] == ["10", "#DIV/0!"]
    rows = [(7, 0, ["CO₂ [t]", "co₂ [T]", "ROW_NO"]), (7, 3, [" 1.5", "x", "y"])]
    manifest_df = publish_sheet_tables(
        spark.createDataFrame(rows, sheets_df.schema), f"{tmp_path}/tables"
    )
    (row,) = spark.read.parquet(
        *collect_sorted_values(manifest_df, "cleaned_path")
    ).collect()
    assert row.asDict() == {
        "row_no": 3,
        "CO₂ [t]": 1.5,
        "co₂ [T] (column 1)": "x",
        "ROW_NO (column 2)": "y",
    }
    assert [table_dir.name for table_dir in tmp_path.glob("tables/*/sheet-*")] == [
        "sheet-7"
    ] * 2


def test_vessel_years_use_custom_header_mapping_and_count_dropped_rows(
    spark, data_dir, tmp_path
):
    sheets_df = read_dataset(spark, data_dir, "publication_rows")
    assert (
        build_vessel_years(sheets_df, str(tmp_path), {"imo no.": "year"}).count() == 2
    )
    build_vessel_years(
        sheets_df, str(tmp_path), {"Total": "year", "Name of ship": "ship_class"}
    )
    stored_rows = collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/vessel_year"),
        "imo_number",
        "year",
        "company",
        "ship_class",
    )
    assert stored_rows == [
        ("100", 1, "Lines", "First"),
        ("100", 2, "lines", "Renamed"),
        ("1200", 3, None, None),
    ]
    assert json.loads(max(tmp_path.glob("runs/vessel-years-*.json")).read_text()) == {
        "kept": 3,
        "dropped": 4,
    }
