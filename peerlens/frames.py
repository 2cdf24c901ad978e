"""Helpers for creating, repartitioning and collecting DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

# Small enough for a task to run several sorts within a few hundred megabytes of memory.
ROWS_PER_TASK = 200_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows held on the driver."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        [
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns without predicate pushdown duplicating their expressions.

    With ``withColumns``, the optimizer inlines a column's expression into every pushed-down filter,
    once per reference. Generator output is not inlined.
    """
    columns_struct = struct([column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        inline(array(columns_struct)),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}, but found more")
    return collected


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that cannot be sized by data volume alone.

    This is the larger of the configured shuffle partition count, if set, and the default parallelism.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partitions(row_count: int) -> int:
    """Estimate the number of partitions needed to sort ``row_count`` rows in memory."""
    return math.ceil(row_count / ROWS_PER_TASK)


def estimate_core_aligned_partitions(spark: SparkSession, row_count: int) -> int:
    """Round ``estimate_partitions`` up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(estimate_partitions(row_count) / num_cores) * num_cores


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, replacing the shuffle of a later window, join or aggregation.

    Spark sizes that shuffle from a config setting and compressed bytes, so tasks grow with the row count. This scales
    the number of tasks instead.
    """
    return (
        rows.repartition(
            estimate_core_aligned_partitions(rows.sparkSession, row_count), *keys
        )
        if estimate_partitions(row_count) > 1
        else rows
    )
