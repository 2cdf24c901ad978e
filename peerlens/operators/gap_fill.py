"""Impute missing values with the exact median for numeric columns and the mode for text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from peerlens.concurrency import run_concurrently
from peerlens.operators.grid import COLUMN_KEY
from peerlens.operators.metrics import nullify_non_finite
from peerlens.operators.quantiles import group_quantiles
from peerlens.storage.scratch import materialize

NUMBER_COLUMNS = ("size", "age", "fuel", "co2", "km")
CATEGORY_COLUMNS = ("operator_id", "type")


def compute_group_modes(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's most frequent non-null value as ``mode``, breaking ties by the lowest value.

    Counting first keeps one candidate per group in memory, whereas Spark's ``mode`` buffers every distinct value.
    """
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(F.min(struct(-col("count"), value_col))[value_col].alias("mode"))
    )


def impute_records(
    records: DataFrame,
    numeric_cols: Sequence[str] = NUMBER_COLUMNS,
    categorical_cols: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Impute the given columns from table-wide statistics, counting each row's imputed values in ``filled_cells``."""
    records = nullify_non_finite(records).withColumns(
        {name: col(name).cast("double") for name in numeric_cols}
    )
    # Only one row per column is collected to the driver. An all-null column yields no row and stays null.
    medians, modes = run_concurrently(
        lambda: group_quantiles(
            _unpivot_columns(records, numeric_cols),
            ["column"],
            "value",
            {"median": 0.5},
        ).collect(),
        lambda: compute_group_modes(
            _unpivot_columns(records, categorical_cols), ["column"], "value"
        ).collect(),
    )
    fill_values = dict(medians + modes)
    null_count = sum((col(name).isNull().cast("int") for name in fill_values), lit(0))
    imputed_cols = {
        name: coalesce(name, lit(value)) for name, value in fill_values.items()
    }
    return records.withColumns({"filled_cells": null_count, **imputed_cols})


def impute_cells(cells: DataFrame) -> DataFrame:
    """Impute nulls in the cleaned cells of published sheets with each column's median or mode."""
    cells = materialize(
        cells.select("sheet_id", "row_no", "col_no", "text_value", "number_value"),
        "cells",
    )
    medians = group_quantiles(cells, COLUMN_KEY, "number_value", {"median": 0.5})
    modes = compute_group_modes(cells, COLUMN_KEY, "text_value")
    # A column is either numeric or text, so the union has at most one row per join key.
    fill_values = materialize(
        medians.unionByName(modes, allowMissingColumns=True), "typical-cells"
    )
    return cells.join(fill_values, COLUMN_KEY, "left").select(
        "sheet_id",
        "row_no",
        "col_no",
        coalesce("text_value", "mode").alias("text_value"),
        coalesce("number_value", "median").alias("number_value"),
        (col("text_value").isNull() & col("number_value").isNull()).alias("was_filled"),
    )


def _unpivot_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.unpivot([], list(columns), "column", "value")
