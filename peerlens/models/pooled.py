"""Fleet-wide linear regression of CO2 per km on age, size and year, with a fixed effect per type.

Demeaning within each type eliminates the fixed effects, so fitting takes one aggregation and a
system of three equations, regardless of the number of types and records.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from peerlens import schemas
from peerlens.frames import create_local_df
from peerlens.functions.numbers import ZERO_TOLERANCE
from peerlens.operators.limits import add_limits, effective_limit
from peerlens.operators.metrics import METRIC, filter_complete
from peerlens.operators.projection import HORIZONS
from peerlens.storage.scratch import materialize

PREDICTORS = ("age", "size", "year")

# Half-width of a normal 95% interval, in standard deviations.
INTERVAL_DEVIATIONS = 1.96

_VARIABLES = (*PREDICTORS, METRIC)
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
_REFERENCE_YEAR = 2020

# Relative singular value cutoff below which predictors are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11

# Below this fraction of unexplained variance, subtracting moments causes catastrophic cancellation.
_NEAR_PERFECT_FIT = 1e-6


@dataclass(frozen=True)
class PooledModel:
    """A fitted pooled regression model.

    Attributes:
        slopes: The coefficient of each predictor.
        intercepts: The ``intercept`` for each ``type``, including its fixed effect.
        residual_std: The root mean squared residual.
    """

    slopes: Mapping[str, float]
    intercepts: DataFrame
    residual_std: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is null for types not seen during fitting."""
        prediction = sum(
            (slope * col(predictor) for predictor, slope in self.slopes.items()),
            col("intercept"),
        )
        return (
            df.join(self.intercepts, "type", "left")
            .withColumn(output_col, prediction)
            .drop("intercept")
        )

    def coefficients(self) -> DataFrame:
        """Return one row per ``term``: a slope for each predictor and an intercept for each ``type``."""
        schema = schemas.struct(term=schemas.STRING, coefficient=schemas.DOUBLE)
        slopes = create_local_df(
            self.intercepts.sparkSession, list(self.slopes.items()), schema
        )
        intercepts = self.intercepts.selectExpr(
            "'intercept' AS term", "type", "intercept AS coefficient"
        )
        return intercepts.unionByName(slopes, allowMissingColumns=True)


def fit_pooled(normalized: DataFrame) -> PooledModel:
    """Fit the model by ordinary least squares. Collinear predictors share their effect."""
    records = filter_complete(normalized)
    moments = records.groupBy("type").agg(
        F.count("*").alias("records"),
        *[avg(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[
            regr_sxy(_centre_variable(left), _centre_variable(right)).alias(
                f"{left}_by_{right}"
            )
            for left, right in _PAIRS
        ],
    )
    moments = materialize(moments, "type-moments")
    count, cross_products = _pooled_cross_products(moments)
    slopes = _solve_normal_equations(cross_products[:-1, :-1], cross_products[:-1, -1])
    effect_at_means = sum(slope * col(f"mean_{name}") for name, slope in slopes.items())
    intercepts = moments.select(
        "type", (col(f"mean_{METRIC}") - effect_at_means).alias("intercept")
    )

    residual_ss = cross_products[-1, -1] - cross_products[:-1, -1] @ list(
        slopes.values()
    )
    if residual_ss < _NEAR_PERFECT_FIT * cross_products[-1, -1]:
        fitted = PooledModel(slopes, intercepts, 0.0).predict(records, "fitted")
        residual_ss = fitted.agg(expr(f"sum(pow({METRIC} - fitted, 2))")).first()[0]
    return PooledModel(slopes, intercepts, math.sqrt(residual_ss / max(count, 1)))


def score_residuals(normalized: DataFrame, model: PooledModel) -> DataFrame:
    """Score each record against its fitted value. An ``efficiency_ratio`` below 1 is better than expected."""
    actual = col(METRIC)
    fitted = col("fitted")
    std = lit(model.residual_std)
    return model.predict(filter_complete(normalized), "fitted").select(
        "entity_id",
        "year",
        METRIC,
        "fitted",
        when(fitted > 0, actual / fitted).alias("efficiency_ratio"),
        std.alias("residual_std"),
        when(std >= ZERO_TOLERANCE, try_divide(actual - fitted, std)).alias(
            "normalized_residual"
        ),
    )


def forecast_fleet(
    normalized: DataFrame,
    model: PooledModel,
    limits: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Forecast each horizon from each vehicle's latest record and compare with the target year's limit."""
    attributes = struct("year", "type", "size", "age")
    latest = (
        filter_complete(normalized)
        .groupBy("entity_id")
        .agg(F.max(attributes).alias("latest"))
    )
    future_records = (
        add_limits(latest.select("entity_id", "latest.*"), limits)
        .withColumn("horizon", explode(lit(list(horizons))))
        .withColumns(
            {"age": expr("bigint(age) + horizon"), "year": expr("year + horizon")}
        )
        .withColumn("max_co2_per_km", effective_limit(col("year")))
    )
    return model.predict(future_records, "forecast").select(
        "entity_id",
        "horizon",
        col("year").alias("target_year"),
        "forecast",
        lit(INTERVAL_DEVIATIONS * model.residual_std).alias("margin"),
        "max_co2_per_km",
        expr("forecast > max_co2_per_km AS over_limit"),
    )


def _centre_variable(variable: str) -> Column:
    """Cast to double and offset ``year``, improving precision without changing deviations from the mean."""
    return col(variable).cast("double") - (_REFERENCE_YEAR if variable == "year" else 0)


def _pooled_cross_products(moments: DataFrame) -> tuple[int, np.ndarray]:
    """Return the record count and the cross-product matrix of deviations from the per-type means."""
    columns = ["records", *[f"{left}_by_{right}" for left, right in _PAIRS]]
    count, *sums = [total or 0 for total in moments.groupBy().sum(*columns).first()]
    upper = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    upper[np.triu_indices_from(upper)] = sums
    return count, upper + np.triu(upper, 1).T


def _solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> dict[str, float]:
    norms = np.sqrt(np.where(xtx.diagonal() > 0, xtx.diagonal(), 1.0))
    scaled_slopes = np.linalg.lstsq(
        xtx / np.outer(norms, norms), xty / norms, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    return dict(zip(PREDICTORS, (scaled_slopes / norms).tolist()))
