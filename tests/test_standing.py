"""Check range-partitioned ranks and quantiles against pandas on data skewed towards one group and one value."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from peerlens.operators.quantiles import column_quantiles, group_quantiles
from peerlens.operators.ranking import get_top_and_bottom
from peerlens.operators.slices import (
    SLICE,
    SLICE_WIDTH,
    estimate_range_splits,
    slice_by_value,
)
from peerlens.operators.standing import RankSpec, add_rank_stats
from tests.support.results import collect_sorted_values


@pytest.fixture(scope="module")
def table():
    rng, row_count = np.random.default_rng(3), 6000
    special_values = rng.choice(
        [0.5, 0.0, -0.0, np.nan], row_count, p=[0.7, 0.1, 0.1, 0.1]
    )
    return pd.DataFrame(
        {
            "entity_id": range(row_count),
            "year": rng.choice([2020, 2021], row_count, p=[0.9, 0.1]),
            "type": rng.choice(
                ["a", "b", "rare", None], row_count, p=[0.7, 0.248, 0.002, 0.05]
            ),
            "x": np.where(
                rng.random(row_count) < 0.6,
                special_values,
                rng.normal(size=row_count).round(2),
            ),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table))


def assert_columns(actual, **expected):
    actual = actual.toPandas().sort_values("entity_id")
    for name, values in expected.items():
        assert np.allclose(
            actual[name], values, rtol=1e-10, atol=1e-12, equal_nan=True
        ), name


def test_rank_stats_for_nested_groups_match_pandas(rows, table):
    type_spec = RankSpec(
        ["year", "type"], count="n", rank="rank", percentile="percentile", zscore="z"
    )
    groups = table.groupby(["year", "type"])["x"]
    assert_columns(
        add_rank_stats(rows, "x", type_spec, RankSpec(["year"], rank="overall")),
        n=groups.transform("count"),
        rank=groups.rank(method="min"),
        percentile=groups.rank(pct=True),
        z=(table["x"] - groups.transform("mean")) / groups.transform("std", ddof=0),
        overall=table.groupby("year")["x"].rank(method="min"),
    )


def test_uncounted_rows_are_ranked_without_affecting_group(rows, table):
    def compute_midrank(row):
        counted_values = table["x"][
            (table["year"] == row.year) & (table["entity_id"] < 1000)
        ]
        return (
            np.nan
            if np.isnan(row.x)
            else (counted_values < row.x).sum()
            + ((counted_values == row.x).sum() + 1) / 2
        )

    ranked_df = add_rank_stats(
        rows,
        "x",
        RankSpec(["year"], midrank="midrank"),
        counted=col("entity_id") < 1000,
    )
    assert_columns(
        ranked_df, midrank=[compute_midrank(row) for row in table.itertuples()]
    )


def test_constant_group_has_null_zscore_and_single_row_has_top_percentile(spark):
    df = spark.createDataFrame(
        [(1, "flat", 0.1), (2, "flat", 0.1), (3, "flat", 0.1), (4, "lone", 7.0)]
    )
    ranked_df = add_rank_stats(
        df.toDF("entity_id", "type", "x"),
        "x",
        RankSpec(["type"], percentile="p", zscore="z"),
    )
    assert collect_sorted_values(ranked_df, "p", "z") == [(2 / 3, None)] * 3 + [
        (1.0, None)
    ]


def test_frequent_value_does_not_skew_tasks(rows, table):
    slices = slice_by_value(rows, "x").groupBy(SLICE, SLICE_WIDTH).count().collect()
    assert (table["x"] == 0.5).mean() > 1 / 3
    assert max(count / width for _, width, count in slices) < len(table) / 4


def test_range_splits_are_even_at_high_parallelism(spark):
    boundaries = estimate_range_splits(
        spark.range(100_000).selectExpr("double(id) AS x"), "x", 1000
    ).cuts
    assert boundaries == pytest.approx(list(range(100, 100_000, 100)), abs=50)


def test_group_quantiles_match_pandas(rows, table):
    probabilities = {
        "least": 0.0,
        "p05": 0.05,
        "median": 0.5,
        "p95": 0.95,
        "greatest": 1.0,
    }
    actual = (
        group_quantiles(rows, ["year", "type"], "x", probabilities)
        .toPandas()
        .set_index(["year", "type"])
    )
    expected = (
        table.groupby(["year", "type"])["x"]
        .quantile(list(probabilities.values()))
        .unstack()
        .dropna()
    )
    assert np.allclose(actual.sort_index(), expected, rtol=1e-12, atol=0)


@pytest.mark.parametrize("max_fetched", [10, 10_000])
def test_column_quantiles_match_pandas_regardless_of_fetch_limit(
    rows, table, max_fetched
):
    actual = column_quantiles(rows, "x", [0.01, 0.25, 0.999], max_fetched)
    assert actual == pytest.approx(table["x"].quantile([0.01, 0.25, 0.999]).tolist())


def test_top_and_bottom_rankings_include_ties(rows, table):
    ranks = {
        side: table.groupby("type")["x"].rank(method="min", ascending=side == "top")
        for side in ("bottom", "top")
    }
    expected = [
        (side, entity_id, int(rank))
        for side in ranks
        for entity_id, rank in ranks[side].items()
        if rank <= 400
    ]
    assert (
        collect_sorted_values(
            get_top_and_bottom(rows, ["type"], "x", 400), "side", "entity_id", "rank"
        )
        == expected
    )
