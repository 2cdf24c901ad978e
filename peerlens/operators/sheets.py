"""Parse report sheets from raw text records into typed rows with canonical column names.

File-level metadata is resolved while each file is still a single row, which usually requires reading
only its first records. The records are then parsed in chunks across as many tasks as needed, and
never have to be regrouped by file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from peerlens.frames import get_parallelism, with_columns_no_pushdown
from peerlens.functions.numbers import to_exact_int
from peerlens.functions.text import derive_entity_id, has_value, to_number, trim
from peerlens.operators.headers import (
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    build_cell_parser,
    resolve_header_names,
    missing_required,
)

COUNTED_COLUMNS = ("co2", "km", "year", "entity_name")
RECORDS_PER_CHUNK = 5_000

_ALL_COLUMNS = (*TEXT_COLUMNS, *NUMBER_COLUMNS)


def find_columns(files_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Split each file's ``records`` at its ``header_row`` and resolve the names of its non-empty columns.

    Adds ``body``, the records below the header; ``names``, by position and null for a column with no header
    or no values; ``columns_found``; and ``missing_required``. Duplicate column names are reported in ``fault``.
    """
    found_cols = col("columns_found")
    parse_cells = build_cell_parser(files_df)

    def keep_if_populated(name: Column, index: Column) -> Column:
        is_populated = exists(
            "body", lambda record: has_value(get(parse_cells(record), index))
        )
        return when(name.isNotNull() & is_populated, name)

    names = transform(resolve_header_names(files_df, aliases), keep_if_populated)
    first_duplicate = get(
        F.filter(
            found_cols, lambda name, index: array_position(found_cols, name) <= index
        ),
        0,
    )
    return (
        files_df.withColumn(
            "body", F.expr("slice(records, header_row + 2, size(records))")
        )
        .transform(with_columns_no_pushdown, {"names": names})
        .withColumn("columns_found", array_compact("names"))
        .withColumns(
            {
                "fault": coalesce(
                    "fault",
                    concat(lit("More than one column stands for "), first_duplicate),
                ),
                "missing_required": missing_required(found_cols),
            }
        )
        .drop("records", "header_row")
    )


def parse_rows(sheets_df: DataFrame) -> DataFrame:
    """Parse the non-blank rows of all readable sheets. ``row_no`` is the 1-based position below the header."""
    rows_df = parse_rows_outer(sheets_df.filter("fault IS NULL"))
    return rows_df.filter("row_no IS NOT NULL").select(
        "file_id", "row_no", *TEXT_COLUMNS, *NUMBER_COLUMNS
    )


def parse_rows_outer(sheets_df: DataFrame, shuffle: bool = True) -> DataFrame:
    """Parse sheets into typed rows, keeping the sheet-level columns.

    ``row_no`` is null for blank rows and for the single placeholder row of a sheet with no rows.

    Args:
        shuffle: Repartition the record chunks across all tasks. Only needed for long sheets.
    """
    index_cols = {
        f"_{name}_at": F.expr(f"int(array_position(names, '{name}')) - 1")
        for name in _ALL_COLUMNS
    }
    named_indices = F.expr(
        "array_compact(transform(names, (name, place) -> if(name IS NULL, NULL, place)))"
    )
    parsed_records = transform(
        transform("_records", build_cell_parser(sheets_df, "body")),
        lambda cells: when(
            exists("_named", lambda index: has_value(get(cells, index))), cells
        ),
    )
    raw_values = {name: get("_cells", f"_{name}_at") for name in _ALL_COLUMNS}
    chunks_df = _split_into_chunks(sheets_df)
    return (
        (
            chunks_df.repartition(
                get_parallelism(sheets_df.sparkSession), "file_id", "_chunk"
            )
            if shuffle
            else chunks_df
        )
        .withColumns({**index_cols, "_named": named_indices})
        .select("*", posexplode_outer(parsed_records).alias("_line", "_cells"))
        .withColumns(
            {
                "row_no": F.expr(
                    f"if(_cells IS NULL, NULL, _chunk * {RECORDS_PER_CHUNK} + _line + 1)"
                ),
                **{
                    name: when(has_value(raw_values[name]), raw_values[name])
                    for name in TEXT_COLUMNS
                },
                **{name: to_number(raw_values[name]) for name in NUMBER_COLUMNS},
            }
        )
        .drop("names", "_chunk", "_records", "_named", "_line", "_cells", *index_cols)
    )


def to_records(rows_df: DataFrame) -> DataFrame:
    """Normalize the output of ``parse_rows_outer`` for storage, flagging invalid years in ``bad_year``."""
    has_id_column = array_contains("columns_found", "entity_id")
    return rows_df.withColumns(
        {
            "entity_id": when(has_id_column, col("entity_id")).otherwise(
                derive_entity_id(col("entity_name"))
            ),
            "operator_id": trim(col("operator_id")),
            "type": lower(trim(col("type"))),
            "age": to_exact_int(col("age")),
            "year": to_exact_int(col("year")),
            "bad_year": isnotnull("year") & to_exact_int(col("year")).isNull(),
        }
    )


def inspect_sheets(sheets_df: DataFrame) -> DataFrame:
    """Report the columns, missing required columns and null counts that loading each file would produce."""
    null_counts = [
        f"if(array_contains(columns_found, '{name}'), count(row_no) - count({name}), NULL)"
        for name in COUNTED_COLUMNS
    ]
    summary_exprs = {
        "total_rows": "count(row_no)",
        "columns_found": "columns_found",
        "missing_required": "missing_required",
        **{f"null_{name}": count for name, count in zip(COUNTED_COLUMNS, null_counts)},
    }
    return (
        parse_rows_outer(sheets_df)
        .groupBy("file_id", "filepath", "fault", "columns_found", "missing_required")
        .agg(
            struct(
                [F.expr(expr).alias(name) for name, expr in summary_exprs.items()]
            ).alias("found")
        )
        .selectExpr(
            "file_id",
            "filepath",
            "fault",
            "fault IS NULL AS readable",
            "fault IS NULL AND size(missing_required) = 0 AS is_valid",
            *[
                f"if(fault IS NULL, found.{name}, NULL) AS {name}"
                for name in summary_exprs
            ],
        )
    )


def list_unreadable(files_df: DataFrame) -> DataFrame:
    """Return the opened files that have an error, with ``fault`` renamed to ``reason``."""
    return files_df.filter("fault IS NOT NULL").selectExpr(
        "file_id", "filepath", "fault AS reason"
    )


def _split_into_chunks(sheets_df: DataFrame) -> DataFrame:
    """Explode the ``body`` of each readable sheet into numbered chunks."""
    starts = sequence(lit(1), size("body") + 1, lit(RECORDS_PER_CHUNK))
    chunks = transform(starts, lambda start: F.slice("body", start, RECORDS_PER_CHUNK))
    exploded_chunks = posexplode_outer(when(isnull("fault"), chunks)).alias(
        "_chunk", "_records"
    )
    return sheets_df.select("*", exploded_chunks).drop("body")
