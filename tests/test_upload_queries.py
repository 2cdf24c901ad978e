"""Compare the upload queries with a reference implementation that reads and loads the same files sequentially."""

import hashlib
from collections import defaultdict
from functools import partial

import pytest

from peerlens.plans import streams, uploads
from peerlens.plans.inputs_sql import RECORDS_CTE
from tests.support import one_by_one as plain
from tests.support.awkward import ON_BOTH_DATASETS
from tests.support.results import assert_same_rows, collect_rows

pytestmark = ON_BOTH_DATASETS


@pytest.fixture(scope="module")
def aliases(duck):
    return dict(
        duck.sql("SELECT header_text, column_name FROM header_aliases").fetchall()
    )


@pytest.fixture(scope="module")
def files(duck):
    return collect_rows(
        duck.sql("SELECT file_id, filepath, content FROM report_files ORDER BY 1")
    )


@pytest.fixture(scope="module")
def workbooks(duck):
    return collect_rows(
        duck.sql(
            "SELECT workbook_id AS file_id, filepath, content FROM report_workbooks ORDER BY 1"
        )
    )


@pytest.fixture(scope="module")
def loaded_hashes(duck):
    return {
        file_hash
        for (file_hash,) in duck.sql(
            "SELECT file_hash FROM upload_log WHERE status = 'success'"
        ).fetchall()
    }


@pytest.fixture(scope="module")
def load(duck, loaded_hashes):
    existing_keys = set(duck.sql("SELECT entity_id, year FROM entity_year").fetchall())
    return partial(plain.load, keys=existing_keys, loaded_hashes=loaded_hashes)


@pytest.fixture(scope="module")
def file_load(load, files, aliases):
    return load(files, partial(plain.read_csv, aliases=aliases))


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def expected_typed_rows(all_uploads, read_report, aliases):
    reports = {
        upload["file_id"]: read_report(upload, aliases) for upload in all_uploads
    }
    return [
        {"file_id": file_id, **row}
        for file_id, report in reports.items()
        if report
        for row in report.rows
    ]


def build_inspection_record(file_id, report):
    def count_nulls(column):
        return (
            sum(row[column] is None for row in report.rows)
            if report and column in report.columns
            else None
        )

    return {
        "file_id": file_id,
        "readable": report is not None,
        "is_valid": report is not None and not report.missing,
        "total_rows": report and len(report.rows),
        "columns_found": report and report.columns,
        "missing_required": report and report.missing,
        **{
            f"null_{column}": count_nulls(column)
            for column in ("co2", "km", "year", "entity_name")
        },
    }


def rename_workbook_id_to_file_id(df):
    return df.withColumnRenamed("workbook_id", "file_id")


def test_report_file_rows(spark, data_dir, files, aliases):
    assert_same_rows(
        uploads.report_file_rows(spark, data_dir),
        expected_typed_rows(files, plain.read_csv, aliases),
    )


def test_workbook_rows(spark, data_dir, workbooks, aliases):
    expected = expected_typed_rows(workbooks, plain.read_workbook, aliases)
    assert_same_rows(
        rename_workbook_id_to_file_id(uploads.workbook_rows(spark, data_dir)), expected
    )


def test_report_inspect(spark, data_dir, files, aliases):
    expected = [
        build_inspection_record(file["file_id"], plain.read_csv(file, aliases))
        for file in files
    ]
    assert_same_rows(uploads.report_inspect(spark, data_dir), expected)


def test_workbook_inspect(spark, data_dir, workbooks, aliases):
    expected = [
        build_inspection_record(
            workbook["file_id"], plain.read_workbook(workbook, aliases)
        )
        for workbook in workbooks
    ]
    assert_same_rows(
        rename_workbook_id_to_file_id(uploads.workbook_inspect(spark, data_dir)).drop(
            "filepath", "fault"
        ),
        expected,
    )


def test_header_mapping(spark, data_dir, files, aliases):
    file_ids_by_header = defaultdict(set)
    for file in files:
        for cell in filter(plain.strip, (plain.parse_csv_records(file) or [[]])[0]):
            file_ids_by_header[plain.strip(cell).lower()].add(file["file_id"])
    expected = [
        {
            "header_text": header,
            "column_name": plain.column_name(header, aliases),
            "is_alias": header in aliases,
            "is_used": plain.column_name(header, aliases)
            in plain.TEXT_COLUMNS + plain.NUMBER_COLUMNS,
            "files": len(file_ids),
            "first_file_id": min(file_ids),
        }
        for header, file_ids in file_ids_by_header.items()
    ]
    assert_same_rows(uploads.header_mapping(spark, data_dir), expected)


def test_header_row_detection(spark, data_dir, files, aliases):
    expected = []
    for file in filter(plain.parse_csv_records, files):
        head = [
            [plain.strip(cell).lower() for cell in record]
            for record in plain.parse_csv_records(file)[:10]
        ]
        width = max(map(len, head))
        candidate_rows = (
            row_no
            for row_no, record in enumerate(head)
            if 2 * sum(map(bool, record)) > width
        )
        header_row = (
            0
            if 10 * sum(text in aliases for text in head[0]) > 3 * width
            else next(candidate_rows, 0)
        )
        columns = [
            plain.column_name(text, aliases) for text in head[header_row] if text
        ]
        detected = {
            "header_row": header_row,
            "column_names": columns,
            "has_required": set(plain.REQUIRED_COLUMNS) <= set(columns),
        }
        expected.append({"file_id": file["file_id"], **detected})
    assert_same_rows(uploads.header_row_detection(spark, data_dir), expected)


def test_report_ingest(spark, data_dir, file_load):
    outcomes = collect_rows(uploads.report_ingest(spark, data_dir))
    columns = ("file_id", "file_hash", "status", "rows_parsed", "rows_ingested")
    assert_same_rows(
        select_columns(outcomes, *columns), select_columns(file_load.outcomes, *columns)
    )
    assert all(
        (outcome["error_message"] is None) == (outcome["status"] == "success")
        for outcome in outcomes
    )


def test_report_rejections(spark, data_dir, file_load):
    assert_same_rows(uploads.report_rejections(spark, data_dir), file_load.rejections)


def test_workbook_ingest(spark, data_dir, load, workbooks, aliases):
    outcomes_df = rename_workbook_id_to_file_id(
        uploads.workbook_ingest(spark, data_dir)
    )
    expected = load(workbooks, partial(plain.read_workbook, aliases=aliases)).outcomes
    assert_same_rows(outcomes_df, select_columns(expected, *outcomes_df.columns))


def test_report_ingest_restart(spark, data_dir, duck, file_load):
    existing_records = collect_rows(
        duck.sql(f"WITH {RECORDS_CTE} SELECT *, NULL::BIGINT AS file_id FROM records")
    )
    assert_same_rows(
        uploads.report_ingest_restart(spark, data_dir),
        existing_records + file_load.records,
    )


def test_upload_log_merge(spark, data_dir, duck, file_load):
    columns = ("file_hash", "filepath", "filename", "status", "rows_ingested", "is_new")
    entries = collect_rows(duck.sql("SELECT *, false AS is_new FROM upload_log"))
    logged_hashes = {entry["file_hash"] for entry in entries}
    for outcome in file_load.outcomes:
        if outcome["file_hash"] not in logged_hashes:
            logged_hashes.add(outcome["file_hash"])
            entries.append(
                {
                    **outcome,
                    "filename": outcome["filepath"].rpartition("/")[2],
                    "is_new": True,
                }
            )
    assert_same_rows(
        uploads.upload_log_merge(spark, data_dir), select_columns(entries, *columns)
    )


def test_workbook_sheet_choice(spark, data_dir, workbooks):
    expected = []
    for workbook in workbooks:
        sheets = plain.read_workbook_sheets(workbook["content"]) or {}
        for sheet_no, name in enumerate(sheets, 1):
            chosen_name, keyword = plain.choose_sheet(sheets)
            choice = {
                "chosen": name == chosen_name,
                "matched_word": keyword if name == chosen_name else None,
            }
            expected.append(
                {
                    "workbook_id": workbook["file_id"],
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                    **choice,
                }
            )
    assert_same_rows(uploads.workbook_sheet_choice(spark, data_dir), expected)


def test_workbook_cells(spark, data_dir, workbooks):
    cells_df = uploads.workbook_cells(spark, data_dir)
    expected = [
        dict(zip(cells_df.columns, (workbook["file_id"], sheet_no, *address, *cell)))
        for workbook in workbooks
        for sheet_no, sheet in enumerate(
            (plain.read_workbook_sheets(workbook["content"]) or {}).values(), 1
        )
        for address, cell in sheet.items()
    ]
    assert_same_rows(cells_df, expected)


def test_stream_file_intake(spark, data_dir, files, aliases, loaded_hashes):
    files_by_hash = defaultdict(list)
    for file in files:
        if file["filepath"].lower().endswith(".csv"):
            files_by_hash[hashlib.sha256(file["content"]).hexdigest()].append(file)
    expected = []
    for file_hash in files_by_hash.keys() - loaded_hashes:
        report = plain.read_csv(files_by_hash[file_hash][0], aliases)
        rows = report.rows if report else []
        expected.append(
            {
                "file_hash": file_hash,
                "first_file_id": files_by_hash[file_hash][0]["file_id"],
                "copies": len(files_by_hash[file_hash]),
                "status": (
                    "unreadable"
                    if report is None
                    else "invalid" if report.missing else "valid"
                ),
                "rows_parsed": len(rows),
                "rows_staged": sum(
                    None not in map(row.get, plain.REQUIRED_COLUMNS) for row in rows
                ),
            }
        )
    assert_same_rows(streams.stream_file_intake(spark, data_dir), expected)
