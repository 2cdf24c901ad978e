"""Rankings by CO2 per km. Rank 1 has the lowest emissions, and ties share the minimum rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    lit,
    row_number,
    stddev_samp,
)

from peerlens.operators.history import three_year_window
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.storage.scratch import materialize

TYPE_KEYS = ("year", "type")
RANKINGS = (
    RankSpec(TYPE_KEYS, rank="rank_in_type"),
    RankSpec(("year",), rank="rank_global"),
)

TOP_N = 10
MIN_GROUP_SIZE = 20
MAX_VARIATION = 0.1


def add_ranks(normalized_df: DataFrame) -> DataFrame:
    """Add ``rank_in_type`` and ``rank_global`` within each year."""
    return add_rank_stats(normalized_df, METRIC, *RANKINGS)


def get_top_and_bottom(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int = TOP_N
) -> DataFrame:
    """Return the top and bottom ``n`` rows of each group, with ``side`` and ``rank``.

    All ties are kept. The qualifying values are found first, with each task emitting only ``n`` values
    per group, and are then joined back to their rows, so heavily tied rows never end up in a single task.
    """
    values_df = df.select(*keys, value_col).dropna()

    def get_first_n_values(side: str, order: Column) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order)
        return (
            values_df.withColumn("rank", row_number().over(window))
            .filter(col("rank") <= n)
            .groupBy(*keys, value_col)
            .agg(lit(side).alias("side"), F.min("rank").cast("bigint").alias("rank"))
        )

    extremes_df = get_first_n_values("top", asc(value_col)).union(
        get_first_n_values("bottom", desc(value_col))
    )
    return df.join(materialize(extremes_df, "listed-values"), [*keys, value_col])


def rank_stable(
    normalized_df: DataFrame,
    max_variation: float = MAX_VARIATION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Rank only stable vehicles, and only in groups with at least ``min_group_size`` of them.

    A record is stable if it and those of the two preceding years have a positive mean and a sample
    standard deviation of at most ``max_variation`` times that mean.
    """
    window = three_year_window()
    mean = col("mean_3y")
    stable_df = (
        filter_measured(normalized_df)
        .withColumns(
            {
                "mean_3y": avg(METRIC).over(window),
                "_std": stddev_samp(METRIC).over(window),
                "_years": count("*").over(window),
            }
        )
        .filter(
            (col("_years") == 3) & (mean > 0) & (col("_std") <= max_variation * mean)
        )
        .filter(col("type").isNotNull())
        .select("entity_id", "year", "type", METRIC, "mean_3y")
    )
    spec = RankSpec(TYPE_KEYS, count="group_size", rank="rank_in_type")
    ranked_df = add_rank_stats(materialize(stable_df, "steady-records"), METRIC, spec)
    return ranked_df.filter(col("group_size") >= min_group_size)
