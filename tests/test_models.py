import math
import random

import pytest

from peerlens.models.boosted import (
    BoostedModel,
    fit_boosted,
    hold_out_last_year,
    evaluate_predictions,
)
from peerlens.models.clusters import (
    USAGE_FEATURES,
    ClusterModel,
    fit_clusters,
    refit_clusters,
    build_weighted_points,
)
from peerlens.models.pooled import fit_pooled, score_residuals
from peerlens.operators.metrics import normalize
from tests.support.inputs import make_dataframe, make_record
from tests.support.results import assert_same_rows, collect_sorted_values


def make_fleet(spark, record_overrides):
    return normalize(
        make_dataframe(
            spark,
            "entity_year",
            [
                make_record(i, **overrides)
                for i, overrides in enumerate(record_overrides)
            ],
        )
    )


def test_cluster_model_is_independent_of_partitioning_and_can_be_reloaded(
    spark, tmp_path
):
    rng = random.Random(7)
    records = make_fleet(
        spark,
        [{"size": rng.gauss(30, 8), "km": rng.uniform(1e4, 2e5)} for _ in range(500)],
    )
    model = fit_clusters(records, USAGE_FEATURES, standardize=True)
    assert len(model.centres) == 6 and model.scales[1] == 0
    assert (
        fit_clusters(records.repartition(3), USAGE_FEATURES, standardize=True) == model
    )
    model.save(spark, f"{tmp_path}/model.json")
    assert_same_rows(
        ClusterModel.load(spark, f"{tmp_path}/model.json").assign(records),
        model.assign(records),
    )


@pytest.mark.parametrize(
    ("sizes", "clusters"),
    [
        ([30 + step / 1000 for step in range(6)], 6),
        ([0.1, 0.1, 0.1, 5.0], 2),
        ([1.0, 2.0, 3.0, 4.0, 5.0, 1e12], 6),
    ],
    ids=["close together", "too few points", "far outlier"],
)
def test_no_cluster_is_empty_given_enough_distinct_points(spark, sizes, clusters):
    records = make_fleet(spark, [{"size": size} for size in sizes])
    assert set(
        collect_sorted_values(fit_clusters(records).assign(records), "cluster")
    ) == set(range(clusters))


def test_fit_clusters_raises_when_centroids_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr("peerlens.models.clusters._MAX_PASSES", 1)
    monkeypatch.setattr("peerlens.models.clusters.TOLERANCE", -1.0)
    with pytest.raises(ArithmeticError, match="still moving"):
        fit_clusters(make_fleet(spark, [{}]))


def test_refit_breaks_ties_by_lowest_cluster_and_keeps_empty_clusters(spark):
    model = ClusterModel(["size"], [[0.0], [2.0], [100.0]], [1.0])
    points = build_weighted_points(
        make_fleet(spark, [{"size": size} for size in (None, 1.0, 3.0, 3.0)]), ["size"]
    )
    summary_df = refit_clusters(model, points).describe(points)
    assert collect_sorted_values(summary_df, "centre_size", "members", "cost") == [
        (0.5, 2, 0.5),
        (3.0, 2, 0.0),
        (100.0, 0, 0.0),
    ]


def test_pooled_fit_is_exact_with_collinear_age_and_year(spark):
    record_overrides = [
        {
            "year": 2015 + age,
            "age": age,
            "type": vehicle_type,
            "size": 0.1,
            "co2": effect + 0.3 * age,
        }
        for vehicle_type, effect in {"a": 1.0, "b": 2.5}.items()
        for age in range(8)
    ]
    records = make_fleet(spark, record_overrides)
    for row in score_residuals(records, fit_pooled(records)).collect():
        assert (
            row.fitted == pytest.approx(row.co2_per_km)
            and row.normalized_residual is None
        )


def test_reloaded_boosted_model_captures_nonlinearity_and_handles_unseen_types(
    spark, tmp_path
):
    record_overrides = [
        {"year": year, "age": age, "co2": abs(age - 10.0)}
        for year in range(2018, 2022)
        for age in range(21)
    ]
    train_df, holdout_df = hold_out_last_year(
        make_fleet(
            spark, [*record_overrides, {"year": 2021, "type": "unseen", "co2": 5.0}]
        )
    )
    fit_boosted(train_df).save(str(tmp_path))
    predictions = BoostedModel.load(spark, str(tmp_path)).predict(holdout_df)
    metrics = evaluate_predictions(predictions).first()
    assert metrics.records == 22 and metrics.model_mae < 0.2 * metrics.baseline_mae
    assert all(map(math.isfinite, collect_sorted_values(predictions, "prediction")))


def test_fit_boosted_returns_none_without_training_years(spark):
    train_df, _ = hold_out_last_year(make_fleet(spark, [{}, {}]))
    assert fit_boosted(train_df) is None
