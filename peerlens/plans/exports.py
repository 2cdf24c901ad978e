"""Queries that export results for downstream systems and users, then read back and return the output."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.plans.inputs import load_normalized_records
from peerlens.sources.datasets import read_dataset
from peerlens.storage.scratch import output_path
from peerlens.workflows.documents import publish_operator_reports
from peerlens.workflows.exports import (
    export_annual_reports,
    export_operators,
    export_vehicles,
)


def entity_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON record per vehicle with its latest percentile, peer group, anomaly flag and forecasts."""
    return export_vehicles(
        load_normalized_records(spark, data_dir), output_path(spark, "vehicle-records")
    )


def operator_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON record per operator with its latest efficiency, mean percentile, anomalies and limit crossings."""
    limits = read_dataset(spark, data_dir, "emission_limits")
    return export_operators(
        load_normalized_records(spark, data_dir),
        limits,
        output_path(spark, "operator-records"),
    )


def annual_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV report per year with each operator's fleet size, totals, efficiency and rank."""
    return export_annual_reports(
        load_normalized_records(spark, data_dir), output_path(spark, "annual-reports")
    )


def operator_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one workbook per operator and year with its vehicles' percentiles, ranks, flags and projections."""
    limits = read_dataset(spark, data_dir, "emission_limits")
    return publish_operator_reports(
        load_normalized_records(spark, data_dir),
        limits,
        output_path(spark, "operator-reports"),
    )
