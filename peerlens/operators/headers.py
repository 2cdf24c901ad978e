"""Detect header rows in uploaded reports and map their headers to canonical column names.

Input DataFrames have one row per file. Its ``records`` are either arrays of text cells or raw CSV
lines, which are parsed into cells only when needed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    nullif,
    size,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from peerlens.functions.csv_text import split_cells
from peerlens.functions.literals import literal
from peerlens.functions.text import trim

# Maps the headers that submitters are known to use to canonical column names. Units are never converted.
HEADER_ALIASES = {
    "reporting_entity_name": "entity_name",
    "entity name": "entity_name",
    "company name": "entity_name",
    "operator": "operator_id",
    "operator id": "operator_id",
    "operator_id": "operator_id",
    "vehicle_type": "type",
    "truck type": "type",
    "type": "type",
    "size": "size",
    "gross_mass": "size",
    "mass": "size",
    "age": "age",
    "year_built": "year_built",
    "manufacturing_year": "year_built",
    "fuel_consumption": "fuel",
    "fuel": "fuel",
    "fuel_liters": "fuel",
    "fuel_kl": "fuel",
    "co2_emissions": "co2",
    "co2": "co2",
    "co2_tonnes": "co2",
    "distance": "km",
    "kilometers": "km",
    "km": "km",
    "distance_km": "km",
    "year": "year",
    "reporting_year": "year",
    "period": "year",
}

TEXT_COLUMNS = ("entity_id", "entity_name", "operator_id", "type")
NUMBER_COLUMNS = ("size", "age", "year", "fuel", "co2", "km")
REQUIRED_COLUMNS = ("co2", "entity_name", "km", "year")

HEADER_SEARCH_RECORDS = 10
MIN_KNOWN_SHARE = 0.3
MIN_FILLED_SHARE = 0.5


def build_cell_parser(
    files: DataFrame, records_col: str = "records"
) -> Callable[[Column], Column]:
    """Return a function that converts a record to an array of cells, splitting it if it is a CSV line."""
    has_csv_lines = files.schema[records_col].dataType.elementType == StringType()
    return split_cells if has_csv_lines else lambda cells: cells


def header_text(cell: Column) -> Column:
    """Trim and lowercase a header cell, returning null if it is empty."""
    return nullif(lower(trim(cell)), lit(""))


def column_name(header: Column, aliases: Mapping[str, str]) -> Column:
    """Map a header to its canonical column name. Unknown headers are kept, with spaces replaced by underscores."""
    return coalesce(_lookup_alias(header, aliases), translate(header, " ", "_"))


def resolve_header_names(files: DataFrame, aliases: Mapping[str, str]) -> Column:
    """Return the column name for each cell of a file's ``header_row``, or null for an empty cell."""
    header_cells = build_cell_parser(files)(get("records", "header_row"))
    return transform(
        coalesce(header_cells, array()),
        lambda cell: column_name(header_text(cell), aliases),
    )


def add_header_row(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add ``header_row``: 0 if the first record matches enough aliases, else the first mostly non-empty record's index."""
    sample, width = col("_head"), col("_width")

    def non_null_ratio(cells: Column) -> Column:
        return try_divide(size(array_compact(cells)), width)

    alias_ratio = non_null_ratio(
        transform(get(sample, 0), lambda header: _lookup_alias(header, aliases))
    )
    first_filled_pos = array_position(
        transform(sample, lambda cells: non_null_ratio(cells) > MIN_FILLED_SHARE), True
    )
    header_row = when(alias_ratio > MIN_KNOWN_SHARE, 0).otherwise(
        greatest(first_filled_pos - 1, lit(0))
    )
    first_records = transform(
        F.slice("records", 1, HEADER_SEARCH_RECORDS), build_cell_parser(files)
    )
    return (
        files.withColumn(
            "_head",
            transform(first_records, lambda cells: transform(cells, header_text)),
        )
        .withColumn("_width", array_max(transform(sample, size)))
        .withColumn("header_row", header_row.cast("int"))
        .drop("_head", "_width")
    )


def detect_headers(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Locate the header row of each readable, non-empty file and check that it has all required columns."""
    names = resolve_header_names(files, aliases)
    return (
        add_header_row(files.filter("fault IS NULL AND size(records) > 0"), aliases)
        .select("file_id", "header_row", array_compact(names).alias("column_names"))
        .withColumn("has_required", size(missing_required(col("column_names"))) == 0)
    )


def list_header_variants(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """List the distinct headers in the first record of readable files, with their column name and file count."""
    header = col("header_text")
    header_cells = build_cell_parser(files)(get("records", 0))
    distinct_headers = array_distinct(
        array_compact(transform(header_cells, header_text))
    )
    return (
        files.filter("fault IS NULL")
        .select("file_id", explode(distinct_headers).alias("header_text"))
        .groupBy("header_text")
        .agg(
            column_name(header, aliases).alias("column_name"),
            _lookup_alias(header, aliases).isNotNull().alias("is_alias"),
            column_name(header, aliases)
            .isin(*TEXT_COLUMNS, *NUMBER_COLUMNS)
            .alias("is_used"),
            count("*").alias("files"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def missing_required(names: Column) -> Column:
    """Return the required columns that are missing from ``names``."""
    return array_except(literal(REQUIRED_COLUMNS, "array<string>"), names)


def _lookup_alias(header: Column, aliases: Mapping[str, str]) -> Column:
    return try_element_at(literal(dict(aliases), "map<string,string>"), header)
