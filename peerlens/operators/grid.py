"""Parse published sheets from raw grids with multi-level headers into named, typed cells.

A grid has one row per sheet row: ``sheet_id``, a zero-based ``row_no``, and ``cells``. Schemas vary
between sheets, so cleaned cells are kept in long format. Each sheet's schema is inferred by
aggregation and joined back; windows only span a sheet's columns or a bounded number of its first rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    get,
    last,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from peerlens.functions.text import (
    clean_text,
    has_value,
    normalize_whitespace,
    to_number,
    trim,
)
from peerlens.storage.scratch import materialize

COLUMN_KEY = ["sheet_id", "col_no"]
CLEANED_CELL_COLUMNS = (
    "sheet_id",
    "row_no",
    "col_no",
    "column_name",
    "text_value",
    "number_value",
)
HEADER_ROWS = (0, 1, 2)
DATA_START_ROW = 3
LEVEL_SEPARATOR = " | "
DEFAULT_COLUMN_NAME = "col"
SAMPLED_ROWS = 200
MIN_NUMERIC_RATIO = 0.8
MAX_AUDITED_CELLS = 20
MAX_PROFILED_COLUMNS = 15
MAX_EXAMPLE_COLUMNS = 12
ROWS_PER_BLOCK = 50_000

_HEADER_LEVEL_PREFIX = "header_level_"


def mark_rows(
    grid: DataFrame,
    header_rows: Sequence[int | Column] = HEADER_ROWS,
    data_start_row: int | Column = DATA_START_ROW,
) -> DataFrame:
    """Flag each header level's row and the data rows, using fixed row numbers or per-sheet column expressions.

    The other functions in this module apply the defaults to an unmarked grid.
    """
    levels = {
        f"{_HEADER_LEVEL_PREFIX}{level}": col("row_no").eqNullSafe(row)
        for level, row in enumerate(header_rows)
    }
    return grid.withColumns({**levels, "is_data": col("row_no") >= data_start_row})


def score_rows(grid: DataFrame) -> DataFrame:
    """Count each row's numeric cells as ``score``, and flag each sheet's first top-scoring row as ``is_best``."""
    score = size(F.filter("cells", lambda cell: to_number(cell).isNotNull()))
    scores = materialize(
        grid.select("sheet_id", "row_no", score.alias("score")), "row-scores"
    )
    best_row_no = F.min(struct(-col("score"), "row_no"))["row_no"]
    best_rows = scores.groupBy("sheet_id").agg(
        best_row_no.alias("row_no"), lit(True).alias("is_best")
    )
    return scores.join(best_rows, ["sheet_id", "row_no"], "left").fillna(
        {"is_best": False}
    )


def drop_header_rows(grid: DataFrame) -> DataFrame:
    """Drop all rows before the data start row."""
    return (
        _ensure_rows_marked(grid)
        .filter("is_data")
        .select("sheet_id", "row_no", "cells")
    )


def get_data_rows(grid: DataFrame) -> DataFrame:
    """Return the non-empty rows below the headers."""
    return drop_header_rows(grid).filter(exists("cells", has_value))


def flatten_headers(grid: DataFrame) -> DataFrame:
    """Return one row per sheet column, with a unique ``column_name``, its ``top_group`` and ``last_data_row``."""
    grid, cell = _ensure_rows_marked(grid), col("cell")
    levels = [name for name in grid.columns if name.startswith(_HEADER_LEVEL_PREFIX)]
    headers = [
        expr(f"max(header) FILTER (WHERE {level}) AS {level}") for level in levels
    ]
    title = concat_ws(LEVEL_SEPARATOR, *[_header_text(col(level)) for level in levels])
    occurrence = F.row_number().over(
        Window.partitionBy("sheet_id", "title").orderBy("col_no")
    )
    return (
        _explode_cells(grid)
        .withColumn("header", when(expr(" OR ".join([*levels, "false"])), cell))
        .groupBy(*COLUMN_KEY, *levels, "header")
        .agg(
            F.max(when(col("is_data") & has_value(cell), col("row_no"))).alias(
                "last_data_row"
            )
        )
        .repartition("sheet_id")
        .groupBy(COLUMN_KEY)
        .agg(F.max("last_data_row").alias("last_data_row"), *headers)
        .withColumns({level: _forward_fill_header(col(level)) for level in levels})
        .withColumn("title", coalesce(nullif(title, lit("")), lit(DEFAULT_COLUMN_NAME)))
        .withColumn(
            "column_name", concat_ws("__", "title", when(occurrence > 1, occurrence))
        )
        .withColumn("top_group", trim(substring_index("column_name", "|", 1)))
        .select(*COLUMN_KEY, "column_name", "top_group", "last_data_row")
    )


def get_data_columns(grid: DataFrame) -> DataFrame:
    """Return the named columns with at least one value below the headers."""
    return flatten_headers(grid).filter("last_data_row IS NOT NULL")


def infer_column_types(
    grid: DataFrame,
    sample_size: int = SAMPLED_ROWS,
    min_ratio: float = MIN_NUMERIC_RATIO,
) -> DataFrame:
    """Return the data columns, with ``is_numeric`` inferred from each sheet's first ``sample_size`` data rows."""
    # Spark applies this limit in every task before the shuffle, so no partition receives all of a large sheet.
    row_number = F.row_number().over(Window.partitionBy("sheet_id").orderBy("row_no"))
    sample = (
        get_data_rows(grid)
        .withColumn("place", row_number)
        .filter(col("place") <= sample_size)
    )
    counts = (
        _explode_cells(sample)
        .groupBy(COLUMN_KEY)
        .agg(
            F.max("place").alias("last_place"),
            count(to_number(col("cell"))).alias("numbers"),
        )
    )
    return (
        get_data_columns(grid)
        .join(counts, COLUMN_KEY, "left")
        .selectExpr(
            "* EXCEPT (last_place, numbers)",
            "max(last_place) OVER (PARTITION BY sheet_id) AS sampled_rows",
            "int(coalesce(numbers, 0)) AS numeric_cells",
        )
        .withColumn("numeric_ratio", col("numeric_cells") / col("sampled_rows"))
        .withColumn("is_numeric", col("numeric_ratio") >= min_ratio)
    )


def materialize_layout(columns: DataFrame) -> DataFrame:
    """Materialize the column metadata for joining to data rows.

    The metadata is replicated for each block of a sheet's rows, so that a large sheet is joined across many tasks.
    """
    last_block = F.max(_block_index("last_data_row")).over(
        Window.partitionBy("sheet_id")
    )
    blocks = columns.withColumn("block", last_block).withColumn(
        "block", explode(sequence(lit(0), "block"))
    )
    return materialize(blocks, "sheet-layout")


def join_layout(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Join each row to every column of its sheet in ``layout``."""
    return rows.withColumn("block", _block_index("row_no")).join(
        layout, ["sheet_id", "block"]
    )


def raw_cells(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Return one row per data row and ``layout`` column, with the cell as ``raw_value``."""
    return join_layout(rows, layout).withColumn("raw_value", get("cells", "col_no"))


def clean_cells(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Return ``raw_value``, ``text_value`` and ``number_value`` for each data row and ``layout`` column."""
    return cast_raw_values(raw_cells(rows, layout))


def cast_raw_values(cells: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into ``number_value`` for numeric columns and into ``text_value`` otherwise."""
    is_numeric = col("is_numeric")
    raw_value = col("raw_value")
    return cells.withColumns(
        {
            "text_value": when(~is_numeric, clean_text(raw_value)),
            "number_value": when(is_numeric, to_number(raw_value, drop_commas=True)),
        }
    )


def audit_coercion(cells: DataFrame, max_cells: int = MAX_AUDITED_CELLS) -> DataFrame:
    """Return the first ``max_cells`` values per column that failed numeric coercion, with the total failure count."""
    failures = cells.filter(
        col("is_numeric") & col("number_value").isNull() & has_value(col("raw_value"))
    )
    failures = failures.select(
        *COLUMN_KEY, "row_no", trim(col("raw_value")).alias("raw_value")
    )
    failures = materialize(failures, "lost-values")
    row_number = F.row_number().over(Window.partitionBy(COLUMN_KEY).orderBy("row_no"))
    sample = (
        failures.withColumn("place", row_number)
        .filter(col("place") <= max_cells)
        .drop("place")
    )
    return sample.join(
        failures.groupBy(COLUMN_KEY).agg(count("*").alias("failed_cells")), COLUMN_KEY
    )


def profile_null_counts(
    cells: DataFrame, max_columns: int = MAX_PROFILED_COLUMNS
) -> DataFrame:
    """Return the columns of each sheet with the most null cells after cleaning."""
    null_count = count_if(col("text_value").isNull() & col("number_value").isNull())
    position = F.row_number().over(
        Window.partitionBy("sheet_id").orderBy(desc("null_cells"), "col_no")
    )
    return (
        cells.groupBy(COLUMN_KEY)
        .agg(
            null_count.alias("null_cells"), (null_count / count("*")).alias("null_rate")
        )
        .select(*COLUMN_KEY, position.alias("position"), "null_cells", "null_rate")
        .filter(col("position") <= max_columns)
    )


def summarize_column_groups(
    columns: DataFrame, max_examples: int = MAX_EXAMPLE_COLUMNS
) -> DataFrame:
    """Rank each sheet's top-level header groups by descending column count, listing their leftmost column names."""
    names = sort_array(collect_list(struct("col_no", "column_name")))["column_name"]
    position = F.row_number().over(
        Window.partitionBy("sheet_id").orderBy(desc("n_cols"), "top_group")
    )
    return (
        columns.groupBy("sheet_id", "top_group")
        .agg(
            count("*").cast("int").alias("n_cols"),
            F.slice(names, 1, max_examples).alias("example_columns"),
        )
        .select(
            "sheet_id",
            "top_group",
            "n_cols",
            position.alias("position"),
            "example_columns",
        )
    )


def _ensure_rows_marked(grid: DataFrame) -> DataFrame:
    return grid if "is_data" in grid.columns else mark_rows(grid)


def _block_index(row_no: str) -> Column:
    return expr(f"{row_no} DIV {ROWS_PER_BLOCK}")


def _explode_cells(rows: DataFrame) -> DataFrame:
    return rows.select("*", posexplode("cells").alias("col_no", "cell"))


def _forward_fill_header(cell: Column) -> Column:
    """Forward-fill header text, since a merged cell stores it only in its leftmost column."""
    sheet_window = Window.partitionBy("sheet_id").orderBy("col_no")
    return last(when(cell != "", cell), ignorenulls=True).over(sheet_window)


def _header_text(cell: Column) -> Column:
    text = normalize_whitespace(cell)
    return when((text != "") & ~text.rlike(r"(?i)\Aunnamed:"), text)
