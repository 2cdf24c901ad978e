"""Expressions that parse CSV text stored in a column, with RFC 4180 quoting.

Spark's CSV reader applies one header to all files in a read and does not number records. Each upload
has its own header, and errors are reported by record number, so uploads are parsed here instead.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    transform,
    try_validate_utf8,
    when,
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\r\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping any byte order mark. Invalid UTF-8 becomes null."""
    has_bom = startswith(content, lit(BOM_UTF8))
    without_bom = when(has_bom, substr(content, lit(len(BOM_UTF8) + 1))).otherwise(
        content
    )
    return try_validate_utf8(without_bom.cast("string"))


def split_records(text: Column) -> Column:
    """Split CSV text into records, including empty lines. Quoted line breaks do not end a record."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def split_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
