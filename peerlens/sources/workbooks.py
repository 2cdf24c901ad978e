"""Decode uploaded workbooks into sheets and cells. A corrupt workbook gets a ``fault`` instead of failing the job.

Workbooks are decoded on the executors that read them. Only non-empty cells of the requested sheets are kept;
the other sheets are just streamed through as an integrity check.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from peerlens.schemas import BOOLEAN, INT, STRING, struct
from peerlens.sources.landing import UNREADABLE_FILE_MESSAGE
from peerlens.sources.xlsx import Workbook

# Keywords that identify the report sheet when found in its name, in priority order.
REPORT_SHEET_KEYWORDS = ("data", "report", "emission", "detail")

_CELLS_PER_BATCH = 100_000
_STRING_ARRAY = ArrayType(STRING)

Decoder = Callable[[Workbook], list[dict]]


def choose_sheet(names: Sequence[str]) -> tuple[int, str | None]:
    """Return the report sheet's 0-based index and the keyword its name matched, or ``(0, None)`` if none match."""
    matches = (
        (index, keyword)
        for keyword in REPORT_SHEET_KEYWORDS
        for index, name in enumerate(names)
        if keyword in name.lower()
    )
    return next(matches, (0, None))


def list_sheets(uploads: DataFrame) -> DataFrame:
    """Return one row per sheet, with ``chosen`` and ``matched_word``. A corrupt workbook yields only an error row."""
    return _decode_uploads(
        uploads,
        _decode_sheet_list,
        sheet_no=INT,
        sheet_name=STRING,
        chosen=BOOLEAN,
        matched_word=STRING,
    )


def list_cells(uploads: DataFrame) -> DataFrame:
    """List the non-empty cells of each readable workbook with their 1-based position, ``kind`` and raw value."""
    rows = _decode_uploads(
        uploads,
        _decode_all_sheets,
        tab=INT,
        row_no=INT,
        columns=ArrayType(INT),
        kinds=_STRING_ARRAY,
        values=_STRING_ARRAY,
    )
    cell = inline(arrays_zip("columns", "kinds", "values")).alias(
        "column", "kind", "value"
    )
    return rows.select("file_id", "tab", "row_no", cell).selectExpr(
        "file_id",
        "tab + 1 AS sheet_no",
        "row_no + 1 AS row_no",
        "column + 1 AS col_no",
        "kind",
        "value",
    )


def read_first_sheets(uploads: DataFrame) -> DataFrame:
    """Read each workbook's first sheet as sparse rows of ``columns`` and ``values``, with 0-based indices.

    Each workbook also yields one row with a null ``row_no``, which carries its ``fault``, if any.
    """
    return _decode_uploads(
        uploads,
        _decode_first_sheet,
        row_no=INT,
        columns=ArrayType(INT),
        values=_STRING_ARRAY,
    )


def to_grid(first_sheets: DataFrame) -> DataFrame:
    """Convert the sparse rows from ``read_first_sheets`` to a dense grid, null-filling each row as it is read."""
    gap_size = "columns[at] - coalesce(get(columns, at - 1), -1) - 1"
    cells = expr(
        f"flatten(transform(values, (value, at) -> array_append(array_repeat(string(NULL), {gap_size}), value)))"
    )
    rows = first_sheets.where("row_no IS NOT NULL").withColumnRenamed(
        "file_id", "sheet_id"
    )
    return rows.withColumn("cells", cells).drop(
        "filepath", "fault", "columns", "values"
    )


def read_report_sheets(
    uploads: DataFrame, sheet_name: str | None, header_search_rows: int
) -> DataFrame:
    """Return one row per upload, with the ``sheet_name`` and ``records`` of the named or auto-selected sheet.

    Error cells are blank. Columns that are empty in the first ``header_search_rows`` have no header and are dropped.
    """
    return _decode_uploads(
        uploads,
        partial(_decode_report_sheet, sheet_name, header_search_rows),
        sheet_name=STRING,
        records=ArrayType(_STRING_ARRAY),
    )


def _decode_sheet_list(workbook: Workbook) -> list[dict]:
    chosen_index, keyword = choose_sheet(workbook.sheet_names)
    sheets = [
        {"sheet_no": sheet_no, "sheet_name": name, "chosen": False}
        for sheet_no, name in enumerate(workbook.sheet_names, 1)
    ]
    sheets[chosen_index] |= {"chosen": True, "matched_word": keyword}
    return sheets


def _decode_all_sheets(workbook: Workbook) -> list[dict]:
    return [
        {"tab": sheet_index, **row._asdict()}
        for sheet_index in range(len(workbook.sheet_names))
        for row in workbook.rows(sheet_index)
    ]


def _decode_first_sheet(workbook: Workbook) -> list[dict]:
    return [{}, *(row._asdict() for row in workbook.rows(0))]


def _decode_report_sheet(
    sheet_name: str | None, header_search_rows: int, workbook: Workbook
) -> list[dict]:
    if sheet_name not in (None, *workbook.sheet_names):
        return [{"fault": f"There is no sheet {sheet_name!r}"}]
    sheet_index = (
        choose_sheet(workbook.sheet_names)[0]
        if sheet_name is None
        else workbook.sheet_names.index(sheet_name)
    )
    sparse_rows = {
        row.row_no: {
            column: value for column, kind, value in zip(*row[1:]) if kind != "error"
        }
        for row in workbook.rows(sheet_index)
    }
    header_columns = sorted(
        {
            column
            for row_no in range(header_search_rows)
            for column in sparse_rows.get(row_no, ())
        }
    )
    dense_rows = {
        row_no: [cells.get(column) for column in header_columns]
        for row_no, cells in sparse_rows.items()
    }
    records = [
        dense_rows.get(row_no, ()) for row_no in range(max(sparse_rows, default=-1) + 1)
    ]
    return [{"sheet_name": workbook.sheet_names[sheet_index], "records": records}]


def _decode_uploads(
    uploads: DataFrame, decoder: Decoder, **fields: DataType
) -> DataFrame:
    """Replace each upload's ``content`` with the decoder's output rows, or with a single ``fault`` row on failure."""
    decoded_schema = struct(fault=STRING, **fields)
    output_schema = StructType([*uploads.drop("content").schema, *decoded_schema])
    return uploads.mapInArrow(
        partial(_decode_batches, decoder, to_arrow_schema(decoded_schema)),
        output_schema,
    )


def _decode_batches(
    decoder: Decoder, added: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source_indices, rows, buffered_cells = [], [], 0
        for index, content in enumerate(batch["content"]):
            workbook_rows, cell_count = _decode(decoder, content.as_py())
            source_indices += [index] * len(workbook_rows)
            rows += workbook_rows
            if (
                buffered_cells := buffered_cells + cell_count
            ) >= _CELLS_PER_BATCH or index == len(batch) - 1:
                passthrough = batch.drop_columns("content").take(
                    pa.array(source_indices, pa.int32())
                )
                decoded = pa.RecordBatch.from_pylist(rows, added)
                yield pa.record_batch(
                    passthrough.columns + decoded.columns,
                    passthrough.column_names + decoded.column_names,
                )
                source_indices, rows, buffered_cells = [], [], 0


def _decode(decoder: Decoder, content: bytes | None) -> tuple[list[dict], int]:
    if content is None:
        return [{"fault": UNREADABLE_FILE_MESSAGE}], 0
    try:
        workbook = Workbook(content)
        rows = decoder(workbook)
        workbook.check_unread_sheets()
        return rows, workbook.cells_read
    # Running out of memory does not mean the file is corrupt: fail the task so that Spark retries it.
    except MemoryError:
        raise
    # Corrupt files raise errors from the zip, compression and XML layers, which share no narrower base class.
    except Exception as exc:
        return [{"fault": f"Not an intact .xlsx file: {exc!r}"}], 0
