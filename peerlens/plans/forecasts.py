"""Forecasting queries based on per-vehicle trends or fleet-wide models."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.models.boosted import (
    fit_boosted,
    hold_out_last_year,
    evaluate_predictions,
)
from peerlens.models.pooled import fit_pooled, forecast_fleet, score_residuals
from peerlens.operators.metrics import METRIC
from peerlens.operators.projection import backtest, find_limit_crossings, project
from peerlens.plans.inputs import load_normalized_records
from peerlens.schemas import RECORD_KEY
from peerlens.sources.datasets import read_dataset
from peerlens.storage.figures import save_run_metrics
from peerlens.storage.scratch import output_path


def entity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each vehicle's trend 3, 5 and 10 years ahead, with a 95% prediction interval."""
    return project(load_normalized_records(spark, data_dir))


def limit_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles projected to exceed their regulatory limit within ten years, with the crossing year."""
    return find_limit_crossings(
        load_normalized_records(spark, data_dir),
        read_dataset(spark, data_dir, "emission_limits"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trend forecasts against a naive last-value baseline, reporting errors by type and horizon."""
    return backtest(load_normalized_records(spark, data_dir))


def pooled_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled linear regression and return its age, size and year slopes and per-type intercepts."""
    return fit_pooled(load_normalized_records(spark, data_dir)).coefficients()


def pooled_regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled linear regression, save its coefficients and return each record's residual."""
    records = load_normalized_records(spark, data_dir)
    model = fit_pooled(records)
    output_dir = output_path(spark, "pooled-model")
    model.coefficients().write.parquet(f"{output_dir}/coefficients")
    save_run_metrics(spark, output_dir, "fit", {"slopes": model.slopes})
    return score_residuals(records, model)


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vehicle 3, 5 and 10 years ahead with the pooled regression and check it against its limit."""
    records = load_normalized_records(spark, data_dir)
    return forecast_fleet(
        records, fit_pooled(records), read_dataset(spark, data_dir, "emission_limits")
    )


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save boosted trees on earlier years, and return predictions and a baseline for the held-out last year."""
    training, held_out = hold_out_last_year(load_normalized_records(spark, data_dir))
    model = fit_boosted(training)
    if model is None:
        return held_out.selectExpr(
            *RECORD_KEY, METRIC, "0D AS baseline", "0D AS prediction"
        ).limit(0)
    output_dir = output_path(spark, "boosted-model")
    model.save(output_dir)
    predictions = model.predict(held_out).select(
        *RECORD_KEY, METRIC, "baseline", "prediction"
    )
    save_run_metrics(
        spark,
        output_dir,
        "held-out-errors",
        evaluate_predictions(predictions).first().asDict(),
    )
    return predictions
