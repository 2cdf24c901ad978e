"""Exports for downstream systems: one JSON record per vehicle and per operator, and annual CSV reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from peerlens import schemas
from peerlens.functions.numbers import finite_or_null
from peerlens.functions.trend import fit_line
from peerlens.operators.anomaly import flag_anomalies
from peerlens.operators.benchmark import add_peer_scores
from peerlens.operators.buckets import add_peer_groups
from peerlens.operators.fleets import (
    filter_known_operators,
    rank_fleets,
    weighted_efficiency,
)
from peerlens.operators.limits import add_limits, first_crossing
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.projection import forecast_at_horizons, fit_trend_lines
from peerlens.storage.scratch import scoped_scratch
from peerlens.storage.table import Table

_JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}

# RFC 4180 quoting. Spark's defaults would trim ids and change the line breaks within them.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_vehicles(normalized: DataFrame, folder: str) -> DataFrame:
    """Overwrite the vehicle export with each vehicle's latest peer percentile, anomaly flag and forecasts."""
    records = fit_trend_lines(
        _score_and_flag_anomalies(normalized), "percentile_co2", "peer_group", "anomaly"
    ).select(
        "entity_id",
        col("last_year").alias("year"),
        col("percentile_co2").alias("percentile"),
        "peer_group",
        col("anomaly").alias("anomaly_flag"),
        transform(
            forecast_at_horizons(col("line"), col("last_year")), finite_or_null
        ).alias("forecast"),
    )
    return _json_export_table(
        normalized.sparkSession, folder, schemas.VEHICLE_RECORD
    ).replace(records)


def export_operators(
    normalized: DataFrame, limits: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the operator export with each fleet's latest efficiency, percentile, anomalies and limit crossings."""
    vehicle_window = Window.partitionBy("entity_id")
    crossing_year = first_crossing(col("line"), col("year"))["crossing_year"]
    fleets = (
        add_limits(_score_and_flag_anomalies(normalized), limits)
        .withColumns(
            {
                "line": fit_line(METRIC, vehicle_window),
                "last_year": F.max("year").over(vehicle_window),
            }
        )
        .transform(filter_known_operators)
        .withColumn("crossing_year", when(expr("year = last_year"), crossing_year))
        .groupBy(schemas.FLEET_KEY)
        .agg(
            struct(
                "year",
                count("*").alias("vehicles"),
                finite_or_null(weighted_efficiency()).alias("weighted_efficiency"),
                avg("percentile_co2").alias("mean_percentile"),
                count_if("anomaly").alias("anomalies"),
                count("crossing_year").alias("crossing_vehicles"),
                F.min("crossing_year").alias("first_crossing_year"),
            ).alias("fleet")
        )
    )
    records = (
        fleets.groupBy("operator_id")
        .agg(F.max("fleet").alias("latest"))
        .select("operator_id", "latest.*")
    )
    return _json_export_table(
        normalized.sparkSession, folder, schemas.OPERATOR_RECORD
    ).replace(records)


def export_annual_reports(
    normalized: DataFrame, folder: str, years: Collection[int] | None = None
) -> DataFrame:
    """Write each fleet's totals and rank as CSV partitioned by year, then read back and return the full export.

    Args:
        years: Overwrite only these year partitions, leaving the others unchanged.
    """
    table = Table(
        normalized.sparkSession,
        folder,
        schemas.ANNUAL_REPORT,
        partition_by="year",
        file_format="csv",
        options=_CSV_OPTIONS,
    )
    with scoped_scratch(normalized.sparkSession):
        if years is None:
            table.replace(rank_fleets(normalized))
        else:
            # Include each preceding year to compute the previous ranks.
            ranking_input = normalized.filter(
                col("year").isin([*years, *(year - 1 for year in years)])
            )
            table.replace(
                rank_fleets(ranking_input).filter(col("year").isin(list(years))), years
            )
    # CSV cannot distinguish an empty string from null, and exported ids are never null.
    return table.read().fillna({"operator_id": ""})


def _score_and_flag_anomalies(normalized: DataFrame) -> DataFrame:
    return flag_anomalies(add_peer_scores(filter_measured(add_peer_groups(normalized))))


def _json_export_table(spark: SparkSession, folder: str, schema: StructType) -> Table:
    return Table(spark, folder, schema, file_format="json", options=_JSON_OPTIONS)
