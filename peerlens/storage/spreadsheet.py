"""Generate .xlsx workbooks. Spark expressions render the row XML; Python only zips the parts."""

import io
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    when,
)

from peerlens.functions.numbers import finite_or_null

# Namespaces and content types defined by ECMA-376.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_SHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
)
_WORKBOOK_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"
)

_INVALID_XML_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"
_SAFE_TEXT_PATTERN = r"\A[\w /-]*+\z"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_COLUMN_WIDTHS = '<cols><col min="1" max="26" width="24" customWidth="1"/></cols>'


def text_cell(value: Column) -> Column:
    """Render a text cell that is never evaluated as a formula. Invalid XML characters become U+FFFD."""
    text = regexp_replace(value, _INVALID_XML_PATTERN, "\ufffd")
    for character, entity in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    text = when(value.rlike(_SAFE_TEXT_PATTERN), value).otherwise(text)
    return _cell('<c t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>")


def label_cell(label: str) -> Column:
    """Render a cell containing a string literal."""
    return lit(f'<c t="inlineStr"><is><t>{escape(label)}</t></is></c>')


def number_cell(value: Column) -> Column:
    return _cell("<c><v>", finite_or_null(value).cast("string"), "</v></c>")


def boolean_cell(value: Column) -> Column:
    return _cell('<c t="b"><v>', value.cast("int").cast("string"), "</v></c>")


def sheet_row(cells: Sequence[Column]) -> Column:
    return concat(lit("<row>"), *cells, lit("</row>"))


def build_workbook(sheets: Mapping[str, Column]) -> Column:
    """Build workbook bytes from a mapping of sheet name to concatenated row XML. The output is deterministic."""
    sheet_names = list(sheets)

    @arrow_udf("binary")
    def zip_workbooks(*sheet_arrays: pa.Array) -> pa.Array:
        static_parts = _build_static_parts(sheet_names)
        return pa.array(
            [
                _zip_workbook(static_parts, bodies)
                for bodies in zip(*(sheet.to_pylist() for sheet in sheet_arrays))
            ],
            pa.binary(),
        )

    return zip_workbooks(*sheets.values())


def _cell(opening_tags: str, value: Column, closing_tags: str) -> Column:
    return coalesce(concat(lit(opening_tags), value, lit(closing_tags)), lit("<c/>"))


def _build_static_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    sheet_ids = range(1, len(sheet_names) + 1)
    overrides_xml = "".join(
        f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{_SHEET_CONTENT_TYPE}"/>'
        for n in sheet_ids
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_ids, sheet_names)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_WORKBOOK_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", [f"worksheets/sheet{n}.xml" for n in sheet_ids]
        ),
    }


def _build_relationships_xml(rel_type: str, targets: Sequence[str]) -> str:
    elements = (
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(elements)}</Relationships>'


def _zip_workbook(
    static_parts: Mapping[str, str], sheet_bodies: Sequence[str]
) -> bytes:
    parts = dict(static_parts)
    for sheet_id, rows_xml in enumerate(sheet_bodies, 1):
        sheet_xml = f'<worksheet xmlns="{_MAIN_NS}">{_COLUMN_WIDTHS}<sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(
                ZipInfo(part_name), part_xml, ZIP_DEFLATED, compresslevel=1
            )
    return buffer.getvalue()
