"""Expressions that parse manually entered cells into clean text and numbers.

Most cells are already clean, so trimming and parsing start with a cheap fast-path check. On typical
feeds this is several times faster than treating every cell as dirty.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    md5,
    regexp_replace,
    replace,
    substring,
    when,
)

from peerlens.functions.numbers import finite_or_null

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-sensitive placeholders that users and export tools write for missing values.
MISSING_TOKENS = ("nan", "NaN", "None", "N/A", "n/a")

ENTITY_ID_DIGITS = 12

_SPACES = r"\p{IsWhite_Space}*+"
_MISSING_VALUE = rf"\A{_SPACES}(?:{'|'.join(MISSING_TOKENS)})?{_SPACES}\z"

# Stricter than Spark's cast, which also accepts "12d", "0x1p3" and "Infinity".
_DECIMAL = rf"\A{_SPACES}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_SPACES}\z"

# A decimal that needs no trimming and is too short to overflow.
_PLAIN_DECIMAL = r"\A[0-9]{1,150}+\.?+[0-9]{0,150}+\z"


def trim(cell: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    is_trimmed = cell.between("!", "~") & substring(cell, -1, 1).between("!", "~")
    return when(is_trimmed, cell).otherwise(_strip(cell))


def normalize_whitespace(cell: Column) -> Column:
    """Trim the cell and collapse consecutive whitespace into a single space."""
    return regexp_replace(_strip(cell), f"[{WHITE_SPACE}]+", " ")


def has_value(cell: Column) -> Column:
    """Check that the cell is not null, blank or a missing-value token. The result is never null."""
    return cell.rlike(_MISSING_VALUE).eqNullSafe(False)


def clean_text(cell: Column) -> Column:
    """Trim the cell, converting missing values to null."""
    return when(has_value(cell), trim(cell))


def to_number(cell: Column, drop_commas: bool = False) -> Column:
    """Parse the trimmed cell as a finite decimal number, returning null if it is invalid.

    Spreadsheet errors and dashes become null like any other text. Thousands separators are accepted
    only with ``drop_commas``, since the comma in "12,5" could also be a decimal separator.
    """
    text = replace(cell, lit(",")) if drop_commas else cell
    fast_path = when(cell.rlike(_PLAIN_DECIMAL), cell.cast("double"))
    return fast_path.when(
        text.rlike(_DECIMAL), finite_or_null(_strip(text).cast("double"))
    )


def derive_entity_id(name: Column) -> Column:
    """Derive a stable vehicle id from the MD5 prefix of its raw, unnormalized name."""
    return when(has_value(name), substring(md5(name), 1, ENTITY_ID_DIGITS))


def _strip(cell: Column) -> Column:
    return btrim(cell, lit(WHITE_SPACE))
