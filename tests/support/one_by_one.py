"""Sequential pure-Python reference implementation of upload ingestion, used to validate the distributed jobs."""

import csv
import hashlib
import io
import math
import re
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from peerlens.functions.text import WHITE_SPACE

TEXT_COLUMNS = ("entity_id", "entity_name", "operator_id", "type")
NUMBER_COLUMNS = ("size", "age", "year", "fuel", "co2", "km")
CRITICAL_COLUMNS = ("entity_id", "year", "co2", "km")
REQUIRED_COLUMNS = ("co2", "entity_name", "km", "year")

Sheets = dict[str, dict[tuple[int, int], tuple[str, str]]]


@dataclass
class Report:
    columns: list[str]
    rows: list[dict]
    sheet_name: str | None = None

    @property
    def missing(self) -> list[str]:
        return [name for name in REQUIRED_COLUMNS if name not in self.columns]


@dataclass
class ReferenceLoad:
    outcomes: list[dict] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)
    rejections: list[dict] = field(default_factory=list)


def strip(cell: str | None) -> str:
    return (cell or "").strip(WHITE_SPACE)


def is_blank(cell: str | None) -> bool:
    return strip(cell) in ("", "nan", "NaN", "None", "N/A", "n/a")


def parse_number(cell: str | None) -> float | None:
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", strip(cell), re.ASCII
    ):
        return None
    return value if math.isfinite(value := float(strip(cell))) else None


def to_int32(value: float | None) -> int | None:
    return (
        int(value)
        if value is not None and value.is_integer() and -(2**31) <= value < 2**31
        else None
    )


def column_name(header: str | None, aliases: Mapping[str, str]) -> str:
    normalized = strip(header).lower()
    return aliases.get(normalized, normalized.replace(" ", "_"))


def parse_csv_records(upload: dict) -> list[list[str]] | None:
    if not upload["filepath"].lower().endswith(".csv"):
        return None
    try:
        return list(
            csv.reader(io.StringIO(upload["content"].decode("utf-8-sig"), newline=""))
        )
    except UnicodeDecodeError:
        return None


def read_workbook_sheets(content: bytes) -> Sheets | None:
    """Map (row, column) to (type, value) per sheet, or return None if corrupt. Assumes the standard XLSX layout."""
    try:
        return _parse_sheets(content)
    except (zipfile.BadZipFile, ExpatError):
        return None


def _parse_sheets(content: bytes) -> Sheets:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**exponent
                for exponent, letter in enumerate(reversed(letters))
            )
            type_code = cell.getAttribute("t")
            value = (
                shared_strings[int(extract_text(cell, "v"))]
                if type_code == "s"
                else extract_text(cell, "t" if type_code == "inlineStr" else "v")
            )
            if value:
                cell_types = {"": "number", "n": "number", "b": "boolean", "e": "error"}
                cells[int(row_no), col_no] = cell_types.get(type_code, "text"), value
    return sheets


def choose_sheet(names: Iterable[str]) -> tuple[str, str | None]:
    keywords = ("data", "report", "emission", "detail")
    return next(
        (
            (name, keyword)
            for keyword in keywords
            for name in names
            if keyword in name.lower()
        ),
        (next(iter(names)), None),
    )


def read_csv(upload: dict, aliases: Mapping[str, str]) -> Report | None:
    records = parse_csv_records(upload)
    return None if records is None else _parse_report(records, aliases)


def read_workbook(upload: dict, aliases: Mapping[str, str]) -> Report | None:
    sheets = read_workbook_sheets(upload["content"])
    if sheets is None or not upload["filepath"].lower().endswith((".xlsx", ".xls")):
        return None
    sheet_name, _ = choose_sheet(sheets)
    cell_values = {
        address: value
        for address, (cell_type, value) in sheets[sheet_name].items()
        if cell_type != "error"
    }
    num_rows, num_cols = (
        max((address[axis] for address in cell_values), default=0) for axis in (0, 1)
    )
    records = [
        [cell_values.get((row + 1, column + 1)) for column in range(num_cols)]
        for row in range(num_rows)
    ]
    return _parse_report(records, aliases, sheet_name)


def load(
    uploads: Iterable[dict],
    read: Callable[[dict], Report | None],
    keys: set[tuple[str, int]],
    loaded_hashes: set[str],
    skip_known: bool = True,
) -> ReferenceLoad:
    result = ReferenceLoad()
    keys = set(keys)
    loaded_hashes = set(loaded_hashes)
    for upload in sorted(uploads, key=lambda upload: upload["file_id"]):
        file_hash = hashlib.sha256(upload["content"]).hexdigest()
        skipped = skip_known and file_hash in loaded_hashes
        report = None if skipped else read(upload)
        status, records = ("skipped", []) if skipped else _attempt_load(report, keys)
        if status in ("error", "validation_failed"):
            file_metadata = {name: upload[name] for name in ("file_id", "filepath")}
            result.rejections.append(
                {**file_metadata, "status": status, **_build_rejection(report, keys)}
            )
        if status == "success":
            loaded_hashes.add(file_hash)
            keys.update((record["entity_id"], record["year"]) for record in records)
            result.records += [
                {**record, "file_id": upload["file_id"]} for record in records
            ]
        result.outcomes.append(
            {
                "file_id": upload["file_id"],
                "filepath": upload["filepath"],
                "file_hash": file_hash,
                "sheet_name": report and report.sheet_name,
                "status": status,
                "rows_parsed": len(report.rows) if report else 0,
                "rows_ingested": len(records),
            }
        )
    return result


def _parse_report(
    records: list[list], aliases: Mapping[str, str], sheet_name: str | None = None
) -> Report | None:
    header, *data_rows = [dict(enumerate(record)) for record in records] or [{}]
    columns = [
        (column_name(raw_name, aliases), col_idx)
        for col_idx, raw_name in header.items()
        if strip(raw_name)
        and not all(is_blank(record.get(col_idx)) for record in data_rows)
    ]
    if len(dict(columns)) < len(columns):
        return None
    rows = []
    for row_no, record in enumerate(data_rows, 1):
        if cells := {
            name: record[col_idx]
            for name, col_idx in columns
            if not is_blank(record.get(col_idx))
        }:
            text_values = {name: cells.get(name) for name in TEXT_COLUMNS}
            numeric_values = {
                name: parse_number(cells.get(name)) for name in NUMBER_COLUMNS
            }
            rows.append({"row_no": row_no, **text_values, **numeric_values})
    return Report(list(dict(columns)), rows, sheet_name)


def _attempt_load(report: Report | None, keys: set) -> tuple[str, list[dict]]:
    if report is None:
        return "error", []
    if report.missing:
        return "validation_failed", []
    records = [_build_record(row, "entity_id" in report.columns) for row in report.rows]
    records = [
        record for record in records if None not in map(record.get, CRITICAL_COLUMNS)
    ]
    incoming_keys = {(record["entity_id"], record["year"]) for record in records}
    has_invalid_year = any(
        row["year"] is not None and to_int32(row["year"]) is None for row in report.rows
    )
    return (
        ("error", [])
        if has_invalid_year or len(incoming_keys) < len(records) or incoming_keys & keys
        else ("success", records)
    )


def _build_rejection(report: Report | None, keys: set) -> dict:
    cause = "missing_columns" if report else "unreadable"
    invalid_rows = []
    if report and not report.missing:
        records = {
            row["row_no"]: _build_record(row, "entity_id" in report.columns)
            for row in report.rows
        }
        complete_records = {
            row_no: row
            for row_no, row in records.items()
            if None not in map(row.get, CRITICAL_COLUMNS)
        }
        keys_by_row = {
            row_no: (record["entity_id"], record["year"])
            for row_no, record in complete_records.items()
        }
        key_counts = Counter(keys_by_row.values())
        invalid_year_rows = [
            row["row_no"]
            for row in report.rows
            if row["year"] is not None and to_int32(row["year"]) is None
        ]
        cause = "bad_year" if invalid_year_rows else "key_clash"
        invalid_rows = invalid_year_rows or [
            row_no
            for row_no, key in keys_by_row.items()
            if key in keys or key_counts[key] > 1
        ]
    column_details = {
        "columns_found": report and report.columns,
        "validation_errors": report.missing if report else [],
    }
    return {"cause": cause, **column_details, "faulty_rows": invalid_rows}


def _build_record(row: dict, has_ids: bool) -> dict:
    name_hash = (
        row["entity_name"] and hashlib.md5(row["entity_name"].encode()).hexdigest()[:12]
    )
    return {
        "entity_id": row["entity_id"] if has_ids else name_hash,
        "year": to_int32(row["year"]),
        "operator_id": strip(row["operator_id"]) or None,
        "type": strip(row["type"]).lower() or None,
        "size": row["size"],
        "age": to_int32(row["age"]),
        **{name: row[name] for name in ("fuel", "co2", "km")},
    }
