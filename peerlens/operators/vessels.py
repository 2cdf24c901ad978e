"""Extract vessels and their companies from published sheets by matching column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from peerlens.frames import with_columns_no_pushdown
from peerlens.functions.numbers import to_exact_int
from peerlens.functions.text import clean_text, to_number, trim
from peerlens.operators.grid import (
    materialize_layout,
    get_data_rows,
    raw_cells,
    infer_column_types,
    cast_raw_values,
    join_layout,
)

# Regex that identifies each role in a column name, matched case-insensitively.
ROLE_PATTERNS = {
    "imo": r"(?<![\p{L}\p{N}_])IMO(?![\p{L}\p{N}_])",
    "ship_name": "ship name|name of ship",
    "company": "company",
    "verifier": "verifier",
}

# Default mapping from header titles to output columns for yearly vessel data. Units are never converted.
YEARLY_TITLES = {
    "Year": "year",
    "Class": "ship_class",
    "Deadweight [t]": "deadweight",
    "Fuel burnt [t]": "fuel",
    "CO₂ emitted [t]": "co2",
    "Distance [nm]": "miles",
}

# Larger integers may have lost precision as doubles.
MAX_VESSEL_NUMBER = 1e15


def match_column_roles(
    columns: DataFrame, patterns: Mapping[str, str] = ROLE_PATTERNS
) -> DataFrame:
    """Return one row per column and matching role. ``is_first`` marks the leftmost match per sheet and role."""
    roles = array(
        [when(_name_matches(pattern), role) for role, pattern in patterns.items()]
    )
    first_col_no = F.min("col_no").over(Window.partitionBy("sheet_id", "role"))
    return (
        columns.select(
            "sheet_id", "col_no", explode(roles).alias("role"), "column_name"
        )
        .filter(col("role").isNotNull())
        .withColumn("is_first", col("col_no") == first_col_no)
    )


def build_vessel_layout(columns: DataFrame) -> DataFrame:
    """Build the layout used in this module by adding each sheet's ``number_col``, ``name_col`` and ``company_col``."""
    patterns = {
        "number_col": ROLE_PATTERNS["imo"],
        "name_col": ROLE_PATTERNS["ship_name"],
    }
    layout = columns.withColumns(
        {
            name: _first_matching_column(_name_matches(pattern))
            for name, pattern in patterns.items()
        }
    )
    return materialize_layout(
        layout.withColumn("company_col", _first_matching_column(_is_company_column()))
    )


def find_sheets_without_vessel_numbers(grid: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the sheets excluded from the vessel views because they have no populated IMO column."""
    return (
        grid.select("sheet_id")
        .distinct()
        .join(layout.filter("col_no = number_col"), "sheet_id", "left_anti")
    )


def extract_listing_cells(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Return raw cells with their row's IMO value as ``raw_number``. All vessel views derive from these cells."""
    return _add_raw_numbers(raw_cells(rows, layout))


def list_vessels(cells: DataFrame) -> DataFrame:
    """Return one row per IMO number, with the ship name, sheet and row number of its first listing."""
    ship_name = when(isnotnull("name_col"), clean_text(col("raw_value")))
    first_listing = F.min(struct("sheet_id", "row_no", ship_name.alias("ship_name")))
    return (
        _filter_valid_vessel_numbers(
            cells.filter("col_no = coalesce(name_col, number_col)")
        )
        .groupBy("imo_number")
        .agg(first_listing.alias("first"))
        .select("imo_number", "first.ship_name", "first.sheet_id", "first.row_no")
    )


def extract_company_cells(cells: DataFrame) -> DataFrame:
    """Return each listing's cleaned cells under the Company header. Their layout must include column types."""
    return _filter_valid_vessel_numbers(
        cast_raw_values(cells.filter(_is_company_column()))
    ).select(
        "sheet_id",
        "row_no",
        "col_no",
        "imo_number",
        "column_name",
        "text_value",
        "number_value",
    )


def link_companies(cells: DataFrame) -> DataFrame:
    """Left join each vessel to every company it was listed under. ``company`` is null if there is none."""
    vessel_companies = (
        extract_company_cells(cells.filter("col_no = company_col"))
        .filter(col("text_value").isNotNull())
        .groupBy("imo_number", col("text_value").alias("company"))
        .agg(
            count("*").alias("listings"),
            F.min("sheet_id").alias("first_sheet_id"),
            F.max("sheet_id").alias("last_sheet_id"),
        )
    )
    return (
        list_vessels(cells)
        .join(vessel_companies, "imo_number", "left")
        .fillna({"listings": 0})
        .select(
            "imo_number",
            "company",
            "ship_name",
            "listings",
            "first_sheet_id",
            "last_sheet_id",
        )
    )


def vessel_years(
    grid: DataFrame, titles: Mapping[str, str] = YEARLY_TITLES
) -> DataFrame:
    """Return the first listing's values and a ``listings`` count for each IMO number and year.

    Each field is read from the sheet's leftmost column whose last header level maps to it in ``titles``. Rows
    without a valid IMO number or an integer year are grouped under null keys so that they can be counted.
    """
    fields = list(YEARLY_TITLES.values())
    if unknown := {*titles.values()} - {*fields}:
        raise ValueError(
            f"Titles can stand for {', '.join(fields)}, but not for {', '.join(sorted(unknown))}"
        )
    leaf_header = trim(substring_index("column_name", "|", -1))
    col_indexes = {
        f"{name}_at": _first_matching_column(
            leaf_header.isin([title for title in titles if titles[title] == name])
        )
        for name in fields
    }
    layout = build_vessel_layout(
        infer_column_types(grid).withColumns(
            {**col_indexes, "first_col": _first_matching_column(lit(True))}
        )
    )
    rows = _add_raw_numbers(
        join_layout(
            get_data_rows(grid),
            layout.filter("col_no = coalesce(company_col, first_col)"),
        )
    )

    value_cols = {
        name: to_number(get("cells", f"{name}_at"), drop_commas=True) for name in fields
    }
    value_cols["ship_class"] = clean_text(get("cells", "ship_class_at"))
    value_cols["company"] = when(
        ~col("is_numeric"), clean_text(get("cells", "company_col"))
    )
    first_listing = F.min(
        struct("sheet_id", "row_no", *[name for name in value_cols if name != "year"])
    )
    return (
        _add_vessel_numbers(with_columns_no_pushdown(rows, value_cols))
        .groupBy("imo_number", to_exact_int(col("year")).alias("year"))
        .agg(first_listing.alias("first"), count("*").alias("listings"))
        .select("imo_number", "year", "first.*", "listings")
    )


def _name_matches(pattern: str) -> Column:
    return col("column_name").rlike(f"(?i){pattern}")


def _is_company_column() -> Column:
    return lower("top_group") == "company"


def _first_matching_column(condition: Column) -> Column:
    return F.min(when(condition, col("col_no"))).over(Window.partitionBy("sheet_id"))


def _add_raw_numbers(rows: DataFrame) -> DataFrame:
    return rows.withColumn("raw_number", get("cells", "number_col"))


def _filter_valid_vessel_numbers(rows: DataFrame) -> DataFrame:
    """Add the parsed ``imo_number`` and drop rows where it is null."""
    return _add_vessel_numbers(rows).filter("imo_number IS NOT NULL")


def _add_vessel_numbers(rows: DataFrame) -> DataFrame:
    number = col("imo_number")
    number_str = when(
        (number % 1 == 0) & (F.abs(number) < MAX_VESSEL_NUMBER),
        number.try_cast("bigint").cast("string"),
    )
    parsed = with_columns_no_pushdown(
        rows, {"imo_number": to_number(col("raw_number"), drop_commas=True)}
    )
    return parsed.withColumn("imo_number", number_str)
