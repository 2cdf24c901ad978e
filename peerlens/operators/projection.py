"""Per-vehicle linear trend forecasts, limit crossing detection and backtesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    last,
    lit,
    regr_sxx,
    sqrt,
    struct,
    try_divide,
)

from peerlens.functions.numbers import snap_to_zero
from peerlens.functions.trend import fit_line, evaluate_line, student_quantile
from peerlens.operators.history import history_window
from peerlens.operators.limits import (
    LOOKAHEAD_YEARS,
    add_limits,
    first_crossing,
    effective_limit,
)
from peerlens.operators.metrics import METRIC, filter_measured

HORIZONS = (3, 5, 10)
BACKTEST_HORIZONS = (1, 3, 5)
MIN_BACKTEST_POINTS = 3
MIN_RESIDUAL_STD = 1e-10


def fit_trend_lines(normalized_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each measured vehicle's trend ``line``, its ``last_year`` and the ``extra_cols`` from that year."""
    return (
        filter_measured(normalized_df)
        .groupBy("entity_id")
        .agg(
            fit_line(METRIC).alias("line"),
            F.max(struct("year", *extra_cols)).alias("latest"),
        )
        .select("entity_id", "line", "latest.*")
        .withColumnRenamed("year", "last_year")
    )


def forecast_at_horizons(
    line: Column, year: Column, horizons: Sequence[int] = HORIZONS
) -> Column:
    """Evaluate the trend line at each horizon after ``year``; return an empty array if the slope is null."""
    return array_compact(
        array([evaluate_line(line, year + horizon) for horizon in horizons])
    )


def project(normalized_df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return the forecast and its 95% prediction ``margin`` at each horizon for every vehicle with a trend."""
    line = col("line")
    # Summing squared residuals directly, unlike subtracting moments, is numerically stable for a near-perfect fit.
    residual = col(METRIC) - evaluate_line(line, col("year"))
    fits_df = (
        filter_measured(normalized_df)
        .withColumn("line", fit_line(METRIC, Window.partitionBy("entity_id")))
        .filter(line["slope"].isNotNull())
        .groupBy("entity_id", "line")
        .agg(
            F.max("year").alias("last_year"),
            F.sum(residual * residual).alias("residual_squares"),
            regr_sxx(METRIC, "year").alias("year_squares"),
        )
    )
    num_points = line["points"]
    target_year = col("last_year") + col("horizon")
    residual_std = snap_to_zero(
        sqrt(try_divide("residual_squares", num_points - 2)), MIN_RESIDUAL_STD
    )
    leverage = 1 / num_points + F.pow(target_year - line["mean_year"], 2) / col(
        "year_squares"
    )
    return fits_df.withColumn("horizon", explode(lit(list(horizons)))).select(
        "entity_id",
        "horizon",
        num_points.alias("points"),
        target_year.alias("target_year"),
        evaluate_line(line, target_year).alias("forecast"),
        (student_quantile(num_points - 2) * residual_std * sqrt(1 + leverage)).alias(
            "margin"
        ),
    )


def find_limit_crossings(
    normalized_df: DataFrame, limits_df: DataFrame, years: int = LOOKAHEAD_YEARS
) -> DataFrame:
    """Return the vehicles whose trend exceeds their limit within ``years``, with the first year it does."""
    last_year = col("last_year")
    crossing = array_compact(array(first_crossing(col("line"), last_year, years)))
    is_over_limit = coalesce(col(METRIC) > effective_limit(last_year), lit(False))
    return add_limits(fit_trend_lines(normalized_df, "type", METRIC), limits_df).select(
        "entity_id",
        "type",
        "last_year",
        inline(crossing),
        is_over_limit.alias("over_already"),
    )


def backtest(
    normalized_df: DataFrame, horizons: Sequence[int] = BACKTEST_HORIZONS
) -> DataFrame:
    """Compute the mean absolute error of trend and naive (last value) forecasts, by type and horizon.

    Each record holds the line fitted on data up to its own year, and later records look it up through
    a window, so one sort by vehicle serves all horizons and no future data leaks into a forecast.
    """
    fitted_df = filter_measured(normalized_df).withColumn(
        "line", fit_line(METRIC, history_window())
    )
    origins = [
        struct(
            lit(horizon).alias("horizon"),
            last("line")
            .over(history_window().rangeBetween(-horizon, -horizon))
            .alias("line"),
            last(METRIC)
            .over(history_window().rangeBetween(-horizon, -horizon))
            .alias("naive"),
        )
        for horizon in horizons
    ]
    actual = col(METRIC)
    forecast = evaluate_line(col("line"), col("year"))
    return (
        fitted_df.withColumn("origins", array(origins))
        .select("type", "year", METRIC, inline("origins"))
        .filter(col("type").isNotNull() & (col("line.points") >= MIN_BACKTEST_POINTS))
        .groupBy("type", "horizon")
        .agg(
            count("*").alias("cases"),
            snap_to_zero(avg(F.abs(forecast - actual))).alias("trend_mae"),
            snap_to_zero(avg(F.abs(col("naive") - actual))).alias("naive_mae"),
        )
    )
