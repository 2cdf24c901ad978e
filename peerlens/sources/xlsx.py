"""Parser for the cell values of an .xlsx file (ECMA-376), a format Spark has no reader for."""

import io
import posixpath
import string
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.parsers.expat import ParserCreate
from zipfile import ZipFile

# Cell type codes and maximum sheet dimensions defined by the format.
CELL_KINDS = {
    "n": "number",
    "s": "text",
    "inlineStr": "text",
    "str": "text",
    "d": "text",
    "b": "boolean",
    "e": "error",
}
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384


class Row(NamedTuple):
    """A sparse sheet row: its non-empty cells in column order, with their types and raw values. Indices are 0-based."""

    row_no: int
    columns: list[int]
    kinds: list[str]
    values: list[str]


class Workbook:
    """An open workbook with lazily decoded sheets. Memory use scales with non-empty cells, not sheet dimensions."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = _read_relationships(self._archive, "")["officeDocument"]
        parts = _read_relationships(self._archive, workbook_part)
        string_items = (
            fromstring(self._archive.read(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )
        sheets = fromstring(self._archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )
        if not sheets:
            raise ValueError("The workbook has no sheets")
        self._shared = [_join_text_runs(item) for item in string_items]
        self._members = [parts[_get_relationship_id(sheet)] for sheet in sheets]
        self._unread = set(self._members)
        self.sheet_names = [sheet.attrib["name"] for sheet in sheets]
        self.cells_read = 0

    def rows(self, sheet_index: int) -> list[Row]:
        """Return the non-empty rows of a sheet."""
        rows, row_no = {}, -1
        with self._archive.open(self._members[sheet_index]) as stream:
            for _, element in iterparse(stream):
                if _local_name(element.tag) == "row":
                    row_no = int(element.get("r", row_no + 2)) - 1
                    if cells := _read_cells(element, self._shared):
                        rows[_check_bounds(row_no, MAX_ROWS)] = Row(
                            row_no, *map(list, zip(*cells))
                        )
                        self.cells_read += len(cells)
                    element.clear()
        self._unread.discard(self._members[sheet_index])
        return list(rows.values())

    def check_unread_sheets(self) -> None:
        """Raise if any sheet that was not decoded is truncated or is not well-formed XML."""
        for member in sorted(self._unread):
            with self._archive.open(member) as stream:
                ParserCreate().ParseFile(stream)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that a part references, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    members = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = members[
            posixpath.basename(relationship.attrib["Type"])
        ] = member
    return members


def _get_relationship_id(sheet: Element) -> str:
    (relationship_id,) = (
        value for name, value in sheet.items() if name.endswith("}id")
    )
    return relationship_id


def _read_cells(row: Element, shared_strings: list[str]) -> list[tuple[int, str, str]]:
    cells, column = {}, -1
    for cell in row:
        cell_ref = cell.get("r")
        type_code = cell.get("t", "n")
        column = (
            _column_number(cell_ref.rstrip(string.digits)) - 1
            if cell_ref
            else column + 1
        )
        if value := _read_cell_text(cell, type_code, shared_strings):
            cells[_check_bounds(column, MAX_COLUMNS)] = (
                column,
                CELL_KINDS[type_code],
                value,
            )
    return sorted(cells.values())


def _read_cell_text(
    cell: Element, type_code: str, shared_strings: list[str]
) -> str | None:
    for child in cell:
        name = _local_name(child.tag)
        if name == "v" and child.text:
            return shared_strings[int(child.text)] if type_code == "s" else child.text
        if name == "is":
            return _join_text_runs(child)
    return None


def _join_text_runs(element: Element) -> str:
    """Concatenate an element's rich text runs, skipping phonetic hints."""
    if _local_name(element.tag) == "t":
        return element.text or ""
    return "".join(
        [
            _join_text_runs(child)
            for child in element
            if _local_name(child.tag) in ("t", "r")
        ]
    )


def _check_bounds(index: int, size: int) -> int:
    if not 0 <= index < size:
        raise ValueError(f"Position {index + 1} lies outside the sheet")
    return index


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number
