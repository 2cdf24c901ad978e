"""Exact ranks, percentiles and z-scores within groups of any size.

A window partitioned by year or vehicle type would put a large part of the fleet into one task. Instead,
rows are ranked within their slice of the value range, and a pre-aggregated summary of the slices
supplies the number of rows in lower slices and the group's mean and standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    first,
    isnull,
    struct,
    var_pop,
    when,
)

from peerlens.frames import repartition_by_row_count
from peerlens.operators.slices import (
    SLICE,
    SLICE_WIDTH,
    choose_slice_splits,
    slice_by_value,
)
from peerlens.storage.scratch import materialize

_SALT = "_salt"
_COUNTED = "_counted"
_TOTALS = "_totals"


@dataclass(frozen=True)
class RankSpec:
    """Grouping keys and the output column name for each requested statistic.

    Attributes:
        keys: The grouping columns. A row with a null key has no group and gets nulls.
        count: The number of non-null values in the group.
        mean: The mean of those values.
        rank: The 1-based ascending rank; ties share the minimum rank.
        midrank: The ascending rank with ties averaged.
        percentile: ``midrank`` divided by ``count``.
        zscore: Population standard deviations from the mean; null if all values are equal.
    """

    keys: Sequence[str]
    count: str | None = None
    mean: str | None = None
    rank: str | None = None
    midrank: str | None = None
    percentile: str | None = None
    zscore: str | None = None


class _Level(NamedTuple):
    """One grouping level's ordered slice window, within-slice rank expressions and totals column names."""

    ascending: WindowSpec
    places: dict[str, Column]
    totals: list[str]


def add_rank_stats(
    df: DataFrame,
    value_col: str,
    *specs: RankSpec,
    spread_by: str = "entity_id",
    counted: Column | None = None,
) -> DataFrame:
    """Add rank statistics on ``value_col`` for one or more groupings; null values are not ranked.

    The rows are shuffled once, even for nested groupings such as by year and by year and type.
    The number of partitions scales with the row count, so partition size stays bounded.

    Args:
        df: Scanned three or four times, so materialize it if it is expensive or contains floating-point sums.
        spread_by: A high-cardinality column, used to salt tied rows across tasks.
        counted: Condition selecting the rows that make up a group, by default all. Other rows are
            ranked against the group without affecting its statistics.
    """
    splits = choose_slice_splits(df, value_col)
    sliced_df = slice_by_value(df, value_col, splits).withColumns(
        {
            _SALT: F.expr(f"coalesce(pmod(hash({spread_by}), {SLICE_WIDTH}), 0)"),
            _COUNTED: (
                col(value_col) if counted is None else when(counted, col(value_col))
            ),
        }
    )
    coarsest_first = sorted(specs, key=lambda spec: len(spec.keys))
    cell_keys = [
        *dict.fromkeys(key for spec in coarsest_first for key in spec.keys),
        SLICE,
        _SALT,
    ]
    totals_df, levels, stat_exprs = _summarize_cells(sliced_df, cell_keys), [], {}
    for level, spec in enumerate(coarsest_first):
        slice_window = Window.partitionBy(*spec.keys, SLICE, _SALT)
        num_existing_cols = len(totals_df.columns)
        totals_df = _add_group_totals(totals_df, spec, level)
        rank_cols = _slice_rank_columns(
            value_col, slice_window, level, all_counted=counted is None
        )
        levels.append(
            _Level(
                _ascending_window(slice_window, value_col),
                rank_cols,
                totals_df.columns[num_existing_cols:],
            )
        )
        stat_exprs |= _rank_stat_expressions(value_col, spec, level)
    partition_keys = [*coarsest_first[0].keys, SLICE, _SALT]
    if len(levels) == 1:
        partitioned_df = repartition_by_row_count(
            sliced_df, splits.rows, *partition_keys
        )
        ranked_df = partitioned_df.withColumns(levels[0].places).join(
            totals_df, cell_keys, "left"
        )
    else:
        partitioned_df = repartition_by_row_count(
            _union_totals_rows(sliced_df, totals_df, cell_keys, levels),
            splits.rows,
            *partition_keys,
        )
        ranked_df = _rank_nested_groups(partitioned_df, levels)
    passthrough_cols = [name for name in df.columns if name not in stat_exprs]
    return ranked_df.select(
        *passthrough_cols,
        *[F.expr(expr).alias(name) for name, expr in stat_exprs.items()],
    )


def _summarize_cells(sliced_df: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    return sliced_df.groupBy(*cell_keys).agg(
        F.count(_COUNTED).alias("_rows"),
        avg(_COUNTED).alias("_mean"),
        var_pop(_COUNTED).alias("_variance"),
        F.min(_COUNTED).alias("_least"),
        F.max(_COUNTED).alias("_greatest"),
    )


def _ascending_window(slice_window: WindowSpec, value_col: str) -> WindowSpec:
    """Order by value with nulls last, so that totals rows, whose value is null, do not affect ranks."""
    return slice_window.orderBy(asc_nulls_last(value_col))


def _slice_rank_columns(
    value_col: str, slice_window: WindowSpec, level: int, all_counted: bool
) -> dict[str, Column]:
    asc_window = _ascending_window(slice_window, value_col)
    count = F.count(_COUNTED)
    if all_counted:
        count_below = F.rank().over(asc_window) - 1
    else:
        count_below = count.over(slice_window) - count.over(
            slice_window.orderBy(desc(value_col))
        )
    return {f"_below{level}": count_below, f"_up_to{level}": count.over(asc_window)}


def _add_group_totals(cells_df: DataFrame, spec: RankSpec, level: int) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(spec.keys)}"
    preceding_window = f"{group_window} ORDER BY {SLICE} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rank_offset = f"coalesce(sum(_rows) OVER ({preceding_window}), 0) AS _before{level}"
    is_rank_only = spec == RankSpec(spec.keys, rank=spec.rank)
    if is_rank_only:
        return cells_df.selectExpr("*", rank_offset)
    totals_df = cells_df.selectExpr(
        "*",
        rank_offset,
        f"sum(_rows) OVER ({group_window} ORDER BY {SLICE}) AS _through{level}",
        f"sum(_rows) OVER ({group_window}) AS _count{level}",
        f"try_divide(sum(_rows * _mean) OVER ({group_window}), sum(_rows) OVER ({group_window})) AS _mean{level}",
    )
    sum_of_squares = (
        f"sum(_rows * (_variance + pow(_mean - _mean{level}, 2))) OVER ({group_window})"
    )
    has_variance = (
        f"min(_least) OVER ({group_window}) < max(_greatest) OVER ({group_window})"
    )
    return totals_df.selectExpr(
        "*",
        f"if({has_variance}, sqrt({sum_of_squares} / _count{level}), NULL) AS _std{level}",
    )


def _union_totals_rows(
    sliced_df: DataFrame,
    totals_df: DataFrame,
    cell_keys: Sequence[str],
    levels: Sequence[_Level],
) -> DataFrame:
    """Append the totals as extra rows, so they share the data's shuffle and the ranking windows can propagate them.

    A join would use more keys than the rows are partitioned by, causing a second shuffle unless it is a broadcast.
    """
    totals_rows_df = totals_df.select(
        *cell_keys,
        struct([name for level in levels for name in level.totals]).alias(_TOTALS),
    )
    return sliced_df.unionByName(
        materialize(totals_rows_df, "slice-totals"), allowMissingColumns=True
    )


def _rank_nested_groups(df: DataFrame, levels: Sequence[_Level]) -> DataFrame:
    for level in levels:
        full_window = level.ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals_cols = {
            name: first(f"{_TOTALS}.{name}", ignorenulls=True).over(full_window)
            for name in level.totals
        }
        df = df.withColumns(level.places | totals_cols)
    return df.filter(isnull(_TOTALS))


def _rank_stat_expressions(
    value_col: str, spec: RankSpec, level: int
) -> dict[str, str]:
    # All rows of a multi-task slice are tied, regardless of which partition they are in.
    count_below = f"_before{level} + _below{level}"
    count_at_or_below = (
        f"if({SLICE_WIDTH} > 1, _through{level}, _before{level} + _up_to{level})"
    )
    midrank = f"({count_below} + 1 + {count_at_or_below}) / 2"
    has_group = " AND ".join(f"{key} IS NOT NULL" for key in spec.keys)
    is_rankable = f"{has_group} AND {value_col} IS NOT NULL"
    stats = [
        (spec.count, has_group, f"_count{level}"),
        (spec.mean, has_group, f"_mean{level}"),
        (spec.rank, is_rankable, f"{count_below} + 1"),
        (spec.midrank, is_rankable, midrank),
        (spec.percentile, is_rankable, f"try_divide({midrank}, _count{level})"),
        (
            spec.zscore,
            is_rankable,
            f"try_divide({value_col} - _mean{level}, _std{level})",
        ),
    ]
    return {
        name: f"if({condition}, {expr}, NULL)"
        for name, condition, expr in stats
        if name
    }
