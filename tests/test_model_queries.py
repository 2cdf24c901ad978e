"""Check fitted models against NumPy reference implementations and evaluate their holdout accuracy."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from peerlens.plans import clusters, forecasts, forecasts_sql
from peerlens.plans.inputs_sql import FLEET_CTES
from tests.support.awkward import ON_BOTH_DATASETS
from tests.support.results import assert_same_rows, collect_rows

pytestmark = ON_BOTH_DATASETS

KEY = ["entity_id", "year"]


@pytest.fixture(scope="module")
def normalized(duck):
    return duck.sql(f"WITH {FLEET_CTES} SELECT * FROM normalized").df()


@pytest.fixture(scope="module")
def described(duck):
    return duck.sql(f"WITH {FLEET_CTES} SELECT * FROM described").df()


@pytest.fixture(scope="module")
def least_squares(described):
    """Return the reference least-squares coefficients by name and the RMSE of the fit."""
    # Years near 2020 are nearly constant; centring them keeps the problem well conditioned.
    type_dummies = pd.get_dummies(described["type"])
    means = described[["age", "size", "year"]].mean()
    design = type_dummies.join(described[means.index] - means).astype(float)
    coefficients = pd.Series(
        np.linalg.lstsq(design, described["x"], rcond=None)[0], design.columns
    )
    # One step of iterative refinement recovers the precision lost in the first solve.
    coefficients += np.linalg.solve(
        design.T @ design, design.T @ (described["x"] - design @ coefficients)
    )
    rmse = math.sqrt(((described["x"] - design @ coefficients) ** 2).mean())
    coefficients[type_dummies.columns] -= coefficients[means.index] @ means
    return coefficients.to_dict(), rmse


def predict_linear(coefficients, row, years_ahead=0):
    trend = (coefficients["age"] + coefficients["year"]) * years_ahead
    return (
        coefficients[row["type"]]
        + sum(coefficients[name] * row[name] for name in ("age", "size", "year"))
        + trend
    )


@cache
def student_quantile_by_integration(degrees_of_freedom):
    angles = np.linspace(0, math.pi / 2, 400_001)
    density = np.cos(angles) ** (degrees_of_freedom - 1)
    cumulative_mass = np.append(0, np.cumsum(density[1:] + density[:-1]))
    return math.sqrt(degrees_of_freedom) * math.tan(
        np.interp(0.95 * cumulative_mass[-1], cumulative_mass, angles)
    )


def best_cost_of_random_starts(points, num_starts=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_starts):
        centroids = rng.choice(np.unique(points, axis=0), 6, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points, labels, assigned_centroids, tolerance):
    assert set(labels) == set(range(6))
    centroids = np.vstack(
        [np.unique(assigned_centroids[labels == label], axis=0) for label in range(6)]
    )
    assert len(centroids) == 6
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[np.arange(len(points)), labels] == pytest.approx(
        squared_distances.min(axis=1)
    )
    for label, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= tolerance
        )
    assert squared_distances.min(axis=1).sum() <= 1.05 * best_cost_of_random_starts(
        points
    )


def test_clusters_by_size_and_age(spark, data_dir, normalized):
    fitted = normalized.merge(
        clusters.peer_clusters_fit(spark, data_dir).toPandas(),
        "outer",
        KEY,
        validate="1:1",
    )
    points = fitted[["size", "age"]].fillna(0).to_numpy(float)
    assert (points == fitted[["point_size", "point_age"]].to_numpy()).all()
    assert_good_clustering(
        points,
        fitted["cluster"].to_numpy(),
        fitted[["centre_size", "centre_age"]].to_numpy(),
        0.25,
    )


def test_clusters_by_standardized_usage(spark, data_dir, normalized):
    fitted = normalized.merge(
        clusters.usage_clusters_fit(spark, data_dir).toPandas(),
        "outer",
        KEY,
        validate="1:1",
    )
    points = fitted[["size", "age", "km"]].fillna(0).to_numpy(float)
    centroids = fitted[["centre_size", "centre_age", "centre_km"]].to_numpy()
    stddevs = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    assert_good_clustering(
        points / stddevs, fitted["cluster"].to_numpy(), centroids / stddevs, 0.05
    )


def test_projection_margins(spark, data_dir, duck):
    expected = collect_rows(duck.sql(forecasts_sql.PROJECTION_WITH_STANDARD_ERRORS))
    for row in expected:
        standard_error = row.pop("standard_error")
        row["margin"] = (
            standard_error
            and standard_error * student_quantile_by_integration(row["points"] - 2)
        )
    assert_same_rows(forecasts.entity_projection(spark, data_dir), expected)


def test_pooled_coefficients(spark, data_dir, described, least_squares):
    fitted = forecasts.pooled_regression_coefficients(spark, data_dir).collect()
    coefficients = {
        row.type if row.term == "intercept" else row.term: row.coefficient
        for row in fitted
    }
    assert coefficients == pytest.approx(
        least_squares[0], abs=1e-11 * described["x"].mean()
    )


def test_pooled_residuals(spark, data_dir, described, least_squares):
    coefficients, rmse = least_squares
    scored = described.merge(
        forecasts.pooled_regression_residuals(spark, data_dir).toPandas(), "outer", KEY
    )
    fitted = np.array(
        [predict_linear(coefficients, row) for row in scored.to_dict("records")]
    )
    assert np.allclose(scored["fitted"], fitted, rtol=1e-8, atol=0)
    assert np.allclose(scored["residual_std"], rmse, rtol=1e-8, atol=0)
    assert np.allclose(
        scored["efficiency_ratio"],
        np.where(fitted > 0, scored["x"] / fitted, np.nan),
        equal_nan=True,
    )
    assert np.allclose(scored["normalized_residual"], (scored["x"] - fitted) / rmse)


def test_pooled_forecast(spark, data_dir, duck, described, least_squares):
    coefficients, rmse = least_squares
    limits = duck.sql(
        "SELECT type, from_year, max_co2_per_km FROM emission_limits ORDER BY from_year DESC"
    ).fetchall()
    expected = []
    for row in (
        described.sort_values("year")
        .drop_duplicates("entity_id", keep="last")
        .to_dict("records")
    ):
        for horizon in (3, 5, 10):
            target_year, forecast = row["year"] + horizon, predict_linear(
                coefficients, row, horizon
            )
            limit = next(
                (
                    max_co2
                    for vehicle_type, from_year, max_co2 in limits
                    if vehicle_type == row["type"] and from_year <= target_year
                ),
                None,
            )
            forecast_fields = {
                "forecast": forecast,
                "margin": 1.96 * rmse,
                "max_co2_per_km": limit,
            }
            key = {
                "entity_id": row["entity_id"],
                "horizon": horizon,
                "target_year": target_year,
            }
            expected.append(
                {**key, **forecast_fields, "over_limit": limit and forecast > limit}
            )
    assert_same_rows(forecasts.pooled_forecast(spark, data_dir), expected)


def test_boosted_model_outperforms_baseline_on_holdout_year(spark, data_dir, described):
    is_holdout = described["year"] == described["year"].max()
    training = described[~is_holdout]
    scored = described[is_holdout].merge(
        forecasts.boosted_forecast(spark, data_dir).toPandas(), "outer", KEY
    )
    baseline = (
        scored["type"]
        .map(training.groupby("type")["x"].mean())
        .fillna(training["x"].mean())
    )
    assert np.allclose(scored["baseline"], baseline, rtol=1e-9, atol=0)
    assert (scored["co2_per_km"] == scored["x"]).all()
    assert np.isfinite(scored["prediction"]).all()
    assert scored.groupby(["type", "size", "age"])["prediction"].nunique().max() == 1
    assert (scored["prediction"] - scored["x"]).abs().mean() <= 0.9 * (
        baseline - scored["x"]
    ).abs().mean()
