"""Small edge-case datasets. All names, values and data quality issues are synthetic."""

import hashlib
import math
import random
from pathlib import Path

import pytest

from peerlens.operators.headers import HEADER_ALIASES
from tests.support.inputs import (
    make_record,
    make_text_rows_xml,
    write_datasets,
    make_xlsx,
)

# Runs a module's tests on these tables as well as on those under TEST_DATA_DIR.
ON_BOTH_DATASETS = pytest.mark.parametrize(
    "data_dir", ["given_dir", "awkward_dir"], indirect=True
)

_HEADER = [" Company Name ", "PERIOD", "co2", "distance"]
_REPORTS = [
    [_HEADER, ["Loaded before", "2020", "1", "1"]],
    [_HEADER, ["Failed before", "2020", "1", "1"]],
    [_HEADER, ["Truck 0", "2020", "1", "1"]],
    *[
        [
            _HEADER,
            [f"Chain {n}", "2020", "1", "1"],
            [f"Chain {n + 1}", "2020.0", "2", "2"],
        ]
        for n in range(4)
    ],
    [
        [*_HEADER, "Type", "age"],
        [" \xc5se ", "2.02e3", "+7", "\xa0.5", " TANKER\t", "1.5", "beyond"],
        [],
        ["Short"],
    ],
    [
        [*_HEADER, "", "remarks"],
        ["n/a", "2020", "98,400", "1e999", "no header", "N/A"],
        ["", "", "", "", "x"],
    ],
    [
        [*_HEADER, "Entity ID"],
        ["Own id", "2020", "1", "1", " 17"],
        ["No id", "2020", "1", "1"],
    ],
    [_HEADER, ["Twice", "2020", "1", "1"], ["Twice", "2020", "1", "1"]],
    [_HEADER, ["Huge year", "3000000000", "1", "1"]],
    [[*_HEADER, "km"], ["Two distances", "2020", "1", "1", "1"]],
    [["Yearly return"], [], _HEADER, ["Below a title", "2020", "1", "1"]],
    [
        ["entity name", "year", "CO2 Emissions", "km"],
        ["Unknown spelling", "2020", "1", "1"],
    ],
    [_HEADER],
    [],
]


def write_edge_case_datasets(output_dir: Path) -> str:
    csv_texts = [
        "\r\n".join(",".join(f'"{cell}"' for cell in row) for row in report)
        for report in _REPORTS
    ]
    csv_files = [text.encode() for text in csv_texts] + [
        csv_texts[7].encode(encoding) for encoding in ("utf-8-sig", "latin-1", "utf-16")
    ]
    workbooks = [
        make_xlsx(
            {
                "Details": make_text_rows_xml(["a note"]),
                "My report": make_text_rows_xml(*report),
            }
        )
        for report in _REPORTS
    ]
    workbooks += [
        workbooks[2][:300],
        make_xlsx({"Only": '<row r="1"><c r="C1" t="e"><v>#REF!</v></c></row>'}),
    ]
    return write_datasets(
        output_dir,
        entity_year=_make_records(),
        report_files=_make_uploads(csv_files, "file_id", ".csv"),
        report_workbooks=_make_uploads(workbooks, "workbook_id", ".xlsx"),
        upload_log=[
            {
                "filepath": "old",
                "filename": "old",
                "file_hash": hashlib.sha256(content).hexdigest(),
                "status": status,
            }
            for contents in (csv_files, workbooks)
            for content, status in zip(contents, ["success", "error", None])
        ],
        header_aliases=[
            {"header_text": text, "column_name": name}
            for text, name in HEADER_ALIASES.items()
        ],
        emission_limits=[{"type": "tanker", "from_year": 2026, "max_co2_per_km": 6.0}],
    )


def _make_uploads(contents: list[bytes], id_column: str, suffix: str) -> list[dict]:
    """Build two uploads per file. Every third file also appears before and after them with an invalid extension."""
    invalid_uploads = [("in/copy.bak", content) for content in contents[::3]]
    valid_uploads = [
        (path, content)
        for path in (f"in/a{suffix}", f"B{suffix.upper()}")
        for content in contents
    ]
    uploads = enumerate(invalid_uploads + valid_uploads + invalid_uploads)
    return [
        {id_column: upload_id, "filepath": path, "content": content}
        for upload_id, (path, content) in uploads
    ][::-1]


def _make_records() -> list[dict]:
    """Generate skewed records: a third of vehicles share operator, type, size and CO2; about 10% of rows are dirty."""
    rng, records = random.Random(8), []
    dirty_values = [
        {name: None} for name in ("operator_id", "type", "size", "age", "co2", "km")
    ]
    dirty_values += [
        {"co2": math.nan},
        {"co2": -0.0},
        {"size": math.inf},
        {"fuel": -1.0},
        {"age": -2},
        {"operator_id": ""},
    ]
    for i in range(300):
        entity_id = hashlib.md5(f"Truck {i}".encode()).hexdigest()[:12]
        attributes = {
            "operator_id": f"op,{i % 40}",
            "type": rng.choice(["tanker", "Tanker", "tipper", ""]),
        }
        size = rng.uniform(10, 60)
        build_year = rng.randint(2005, 2018)
        for year in (2018, 2019, 2020, 2022):
            metrics = {
                "size": size,
                "co2": 2 + size / 10 + (year - build_year) / 10 + rng.gauss(0, 0.1),
            }
            values = {
                "age": year - build_year,
                **({"co2": 5.5} if i % 3 == 0 else attributes | metrics),
            }
            records.append(
                make_record(
                    entity_id,
                    year,
                    **values | (rng.choice(dirty_values) if rng.random() < 0.1 else {}),
                )
            )
    return records
