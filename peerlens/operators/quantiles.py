"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all distinct values of a group in one task's memory.
This module counts rows per slice of the value range, then shuffles and sorts only the slices that
contain a requested quantile position.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from peerlens.operators.slices import SLICE, slice_by_value
from peerlens.storage.scratch import materialize

MAX_COLLECTED_VALUES = 20_000


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and one column per named probability, ignoring rows with a null key or value."""
    sliced_df = slice_by_value(df.select(*keys, value_col).dropna(), value_col)
    targets_df = materialize(
        _find_quantile_slices(sliced_df, keys, value_col, probabilities.values()),
        "quantile-slices",
    )
    # A slice with a single distinct value is fully described by its count, so its rows are not needed.
    single_value_df = targets_df.filter("_least = _greatest").withColumnRenamed(
        "_least", value_col
    )
    multi_value_df = sliced_df.join(
        targets_df.filter("_least < _greatest"), [*keys, SLICE]
    )
    counts_df = multi_value_df.groupBy(
        *keys, SLICE, "_before", "_total", value_col
    ).count()
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(value_col)
    return (
        counts_df.union(single_value_df.select(counts_df.columns))
        .withColumn("_up_to", col("_before") + F.sum("count").over(slice_window))
        .groupBy(*keys, "_total")
        .agg(
            *[
                _interpolate(value_col, probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
        .drop("_total")
    )


def column_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> list[float]:
    """Return the quantiles of a whole column, or an empty list if it has no non-null values.

    With at most ``max_collected`` distinct values, such as sizes to two decimals, they are computed on
    the driver from value counts collected in a single pass. Otherwise, falls back to ``group_quantiles``.
    """
    counts = (
        df.select(value_col)
        .dropna()
        .groupBy(value_col)
        .count()
        .limit(max_collected + 1)
        .collect()
    )
    if len(counts) <= max_collected:
        return _quantiles_from_counts(sorted(counts), probabilities) if counts else []
    named_probs = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    single_group_df = df.withColumn("_column", lit(value_col))
    return list(
        group_quantiles(single_group_df, ["_column"], value_col, named_probs)
        .select(*named_probs)
        .first()
    )


def _quantile_position(probability: float) -> str:
    return f"{probability!r}D * (_total - 1)"


def _find_quantile_slices(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Iterable[float]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    count = col("count")
    conditions = [
        f"_before <= ceil({pos}) AND floor({pos}) < _before + count"
        for pos in map(_quantile_position, probabilities)
    ]
    return (
        df.groupBy(*keys, SLICE)
        .agg(
            F.count("*").alias("count"),
            F.min(value_col).alias("_least"),
            F.max(value_col).alias("_greatest"),
        )
        .withColumns(
            {
                "_before": F.sum(count).over(window.orderBy(SLICE)) - count,
                "_total": F.sum(count).over(window),
            }
        )
        .filter(" OR ".join(conditions))
    )


def _interpolate(value_col: str, probability: float) -> Column:
    pos = _quantile_position(probability)
    low, high = (
        f"min({value_col}) FILTER (WHERE _up_to > {round_fn}({pos}))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{low} + ({high} - {low}) * ({pos} - floor({pos}))")


def _quantiles_from_counts(
    counts: Sequence[tuple[float, int]], probabilities: Sequence[float]
) -> list[float]:
    values, frequencies = zip(*counts)
    cumulative_counts = list(accumulate(frequencies))
    quantiles = []
    for probability in probabilities:
        position = probability * (cumulative_counts[-1] - 1)
        low = values[bisect_right(cumulative_counts, math.floor(position))]
        high = values[bisect_right(cumulative_counts, math.ceil(position))]
        quantiles.append(low + (high - low) * (position % 1))
    return quantiles
