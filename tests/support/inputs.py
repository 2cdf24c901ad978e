"""Factories for small test inputs. All names and values are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from peerlens.sources.datasets import SCHEMAS, dataset_path

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_record(entity_id: object, year: int = 2020, **values) -> dict:
    """Build an entity-year record from valid defaults, overridden by ``values``."""
    defaults = {
        "operator_id": "acme",
        "type": "tanker",
        "size": 30.0,
        "age": 5,
        "fuel": 1.0,
        "co2": 2.0,
        "km": 1.0,
    }
    return {"entity_id": str(entity_id), "year": year, **defaults, **values}


def make_submission_row(
    submission_id: int, entity_name: str | None, day: int = 0, **overrides
) -> dict:
    """Build a submission row received ``day`` days after 2026-01-01 from valid defaults and ``overrides``."""
    defaults = {
        "row_no": 1,
        "operator_id": "acme",
        "type": "Tanker",
        "year": "2020",
        "fuel": "1",
        "co2": "2",
        "km": "1",
    }
    received_at = datetime(2026, 1, 1) + timedelta(days=day)
    return {
        "submission_id": submission_id,
        "received_at": received_at,
        "entity_name": entity_name,
        **defaults,
        **overrides,
    }


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(dataset, rows), SCHEMAS[dataset])


def write_datasets(output_dir: Path, **datasets: Iterable[dict]) -> str:
    """Write every dataset as Parquet and return the directory path. Unspecified datasets are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, datasets.get(name, [])),
            dataset_path(str(output_dir), name),
        )
    return str(output_dir)


def make_text_rows_xml(*rows: Sequence[str]) -> str:
    """Build worksheet row XML with inline string cells."""
    cell_template = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(letter, row_no, text) for letter, text in zip(ascii_uppercase, row))}</row>"
        for row_no, row in enumerate(rows, 1)
    )


def make_xlsx(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet files are numbered in reverse tab order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    tabs = "".join(
        f'<sheet name="{name}" r:id="tab{number}"/>'
        for name, number in sheet_numbers.items()
    )
    relationships = [
        (f"tab{number}", "worksheet", f"worksheets/sheet{number}.xml")
        for number in sheet_numbers.values()
    ]
    workbook = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            _make_relationships_xml([("book", "officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _make_relationships_xml(
                [*relationships, ("texts", "sharedStrings", "/xl/texts.xml")]
            ),
        )
        archive.writestr(
            "xl/texts.xml", f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>'
        )
        for name, rows in sheets.items():
            sheet = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{sheet_numbers[name]}.xml", sheet)
    return buffer.getvalue()


def _make_relationships_xml(relationships: Iterable[tuple[str, str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{elements}</Relationships>"


def _make_arrow_table(dataset: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[dataset]))
