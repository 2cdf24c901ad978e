"""Check that approximate queries stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from peerlens.operators.fleet_mix import TOLERANCE
from peerlens.plans import features, fleets, peers, store, store_sql
from peerlens.plans.inputs_sql import FLEET_CTES
from tests.support.all_pairs import assert_nearest_fleets
from tests.support.awkward import ON_BOTH_DATASETS
from tests.support.results import collect_rows

pytestmark = ON_BOTH_DATASETS


def test_approx_size_quartiles_are_within_rank_error_bound(spark, data_dir, duck):
    sizes = (
        duck.sql(
            f"WITH {FLEET_CTES} SELECT size FROM normalized WHERE size IS NOT NULL"
        )
        .df()["size"]
        .to_numpy()
    )
    buckets = (
        features.size_quartiles_approx(spark, data_dir).orderBy("size_bucket").collect()
    )
    assert [bucket.size_bucket for bucket in buckets] == [0, 1, 2, 3]
    assert buckets[-1].upper_edge == sizes.max()
    lower_edge = -np.inf
    for bucket in buckets:
        quantile = (bucket.size_bucket + 1) / 4
        assert bucket.upper_edge in sizes
        assert (sizes < bucket.upper_edge).sum() <= (quantile + 0.001) * len(sizes) + 1
        assert (sizes <= bucket.upper_edge).sum() >= (quantile - 0.001) * len(sizes) - 1
        assert (
            bucket.records
            == ((lower_edge < sizes) & (sizes <= bucket.upper_edge)).sum()
        )
        assert bucket.total_records == len(sizes)
        lower_edge = bucket.upper_edge


def test_approx_peer_percentiles_are_within_one_point_and_monotonic(
    spark, data_dir, duck
):
    exact = duck.sql(f"WITH {FLEET_CTES} SELECT * FROM scored").df()
    estimated = peers.peer_percentile_approx(spark, data_dir).toPandas()
    joined = exact.merge(
        estimated,
        "outer",
        ["entity_id", "year"],
        suffixes=("", "_estimate"),
        validate="1:1",
    )
    assert len(joined) == len(exact) == len(estimated)
    assert (
        joined["peer_count"].fillna(-1) == joined["peer_count_estimate"].fillna(-1)
    ).all()
    assert np.allclose(
        joined["percentile_co2_estimate"],
        joined["percentile_co2"],
        rtol=0,
        atol=0.01,
        equal_nan=True,
    )
    ranked = joined.dropna(subset="percentile_co2").sort_values("x")
    assert ranked["percentile_co2_estimate"].between(0, 1).all()
    assert ranked.groupby(["year", "peer_group"])[
        "percentile_co2_estimate"
    ].is_monotonic_increasing.all()
    assert (
        ranked.groupby(["year", "peer_group", "x"])["percentile_co2_estimate"]
        .nunique()
        .max()
        == 1
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, duck):
    def index_by_group(result):
        return {
            (row["level"], row["type"], row["year"]): row
            for row in collect_rows(result)
        }

    exact = index_by_group(duck.sql(store_sql.EXACT_FLEET_COUNTS))
    estimated = index_by_group(store.fleet_counts_approx(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group]["records"] == counts["records"]
        for name in ("entities", "operators"):
            assert estimated[group][name] == pytest.approx(
                counts[name], rel=0.05, abs=2
            )


def test_nearest_fleets_are_within_tolerance(spark, data_dir, duck):
    records = duck.sql(f"WITH {FLEET_CTES} SELECT * FROM measured").df()
    assert_nearest_fleets(
        fleets.operator_nearest_peers(spark, data_dir), records, TOLERANCE
    )
