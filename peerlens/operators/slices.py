"""Range-partition a numeric column into ordered slices, so that no task has to sort a whole group.

The split points come from a quantile sketch. They only affect how work is distributed: ranks and
quantiles computed from the slices are exact for any choice of split points.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from peerlens.frames import get_parallelism, estimate_partitions
from peerlens.functions.literals import literal

SLICE = "_slice"
SLICE_WIDTH = "_slice_width"

_NULL_SLICE = -1
_MAX_SLICES = 16_384

# Use one slice per task. At low parallelism, use more to balance the load if there are enough rows.
_BALANCING_SLICES = 128
_ROWS_PER_BALANCING_SLICE = 100_000

_SKETCH_SIZE_PER_PART = 32
_MAX_SKETCH_SIZE = 65_535
_PARTS_PER_MERGING_TASK = 256


class RangeSplits(NamedTuple):
    """A column's row count, non-null count and ascending equal-frequency split points; frequent values repeat."""

    rows: int
    values: int
    cuts: list[float]


def choose_slice_splits(df: DataFrame, value_col: str) -> RangeSplits:
    """Choose split points that use all available parallelism and keep each slice small enough to sort in one task."""
    num_tasks = min(get_parallelism(df.sparkSession), _MAX_SLICES)
    initial_slices = max(num_tasks, _BALANCING_SLICES)
    splits = estimate_range_splits(df, value_col, initial_slices)
    if (
        required_slices := min(estimate_partitions(splits.values), _MAX_SLICES)
    ) > initial_slices:
        return estimate_range_splits(df, value_col, required_slices)
    step = max(
        initial_slices
        // max(num_tasks, required_slices, splits.values // _ROWS_PER_BALANCING_SLICE),
        1,
    )
    return splits._replace(cuts=splits.cuts[step - 1 :: step])


def slice_by_value(
    df: DataFrame, value_col: str, splits: RangeSplits | None = None
) -> DataFrame:
    """Add ``SLICE``, an index that increases with the finite value, and ``SLICE_WIDTH``, the slice's task count.

    A value frequent enough to span several split points gets its own multi-task slice, as do nulls:
    equal values need no sorting, so such a slice can be split arbitrarily.
    """
    splits = splits or choose_slice_splits(df, value_col)
    null_width = min(
        max(
            get_parallelism(df.sparkSession),
            estimate_partitions(splits.rows - splits.values),
        ),
        _MAX_SLICES,
    )
    split_counts = Counter(splits.cuts)

    hot_values = {split: count for split, count in split_counts.items() if count > 1}
    lower_bounds = sorted(
        {*split_counts, *(math.nextafter(split, math.inf) for split in hot_values)}
    )
    widths = [1] * (len(lower_bounds) + 1)
    for split, count in hot_values.items():
        widths[bisect_right(lower_bounds, split)] = count
    width = coalesce(get(literal(widths, "array<int>"), SLICE), lit(null_width))
    return add_interval_index(df, value_col, lower_bounds, SLICE).withColumn(
        SLICE_WIDTH, width
    )


def estimate_range_splits(
    df: DataFrame, value_col: str, num_ranges: int
) -> RangeSplits:
    """Estimate, in one pass, the split points that divide a column into equal-frequency ranges."""
    sketch = kll_sketch_agg_double(
        value_col, min(_SKETCH_SIZE_PER_PART * num_ranges, _MAX_SKETCH_SIZE)
    ).alias("sketch")
    counts = F.count("*").alias("rows"), F.count(value_col).alias("count")
    if num_ranges <= _PARTS_PER_MERGING_TASK:
        summary_df = df.agg(sketch, *counts)
    else:
        # At high parallelism the sketches are large and numerous, so merge them in two stages.
        merge_key = spark_partition_id() % math.ceil(
            num_ranges / _PARTS_PER_MERGING_TASK
        )
        merged_sketch = kll_merge_agg_double("sketch").alias("sketch")
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("rows", "count")]
        summary_df = (
            df.groupBy(merge_key).agg(sketch, *counts).agg(merged_sketch, *sums)
        )
    probabilities = expr(
        f"array({', '.join(f'{index / num_ranges}D' for index in range(num_ranges))})"
    )
    quantiles = when(
        col("count") > 0, kll_sketch_get_quantile_double("sketch", probabilities)
    )
    row_count, non_null_count, lower_bounds = summary_df.select(
        "rows", "count", quantiles
    ).first()
    return RangeSplits(
        row_count, non_null_count, lower_bounds[1:] if non_null_count else []
    )


def add_interval_index(
    df: DataFrame, value_col: str, lower_bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add the number of ``lower_bounds`` (distinct and ascending) at or below the value, or -1 if it is null."""
    if not lower_bounds:
        return df.withColumn(
            output_col, when(col(value_col).isNull(), _NULL_SLICE).otherwise(0)
        )
    # Adding 0.0 normalizes -0.0, which Bucketizer's binary search would treat as less than 0.0.
    splits = [-math.inf, *(bound + 0.0 for bound in lower_bounds), math.inf]
    input_df = df.withColumn("_sought", col(value_col) + 0.0)
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_sought", outputCol="_found"
    ).transform(input_df)
    return bucketed_df.select(
        *df.columns,
        coalesce(col("_found").cast("int"), lit(_NULL_SLICE)).alias(output_col),
    )
