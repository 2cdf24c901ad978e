"""Time-series features computed from each vehicle's history.

A vehicle has one record per year, so window partitions stay at a few dozen rows regardless of fleet size.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, avg, col, count, expr, lag, regr_slope

from peerlens.functions.numbers import snap_to_zero
from peerlens.operators.metrics import METRIC, filter_measured


def history_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ordered by year."""
    return Window.partitionBy("entity_id").orderBy("year")


def three_year_window() -> WindowSpec:
    """Return a window over a record's calendar year and the two before it; missing years leave fewer rows."""
    return history_window().rangeBetween(-2, Window.currentRow)


def require_one_record_per_year(records: DataFrame) -> DataFrame:
    """Return the records unchanged, failing the job if a vehicle has duplicate records for a year."""
    message = expr(
        "concat('Vehicle ', entity_id, ' has more than one record for ', year)"
    )
    lagged = records.withColumn("_year_before", lag("year").over(history_window()))
    return lagged.filter(
        assert_true(expr("NOT _year_before <=> year"), message).isNull()
    ).drop("_year_before")


def add_temporal_features(normalized: DataFrame) -> DataFrame:
    """Add the previous record's metric, even across missing years, and the rolling three-year mean and trend."""
    rolling_window = three_year_window()
    return normalized.withColumns(
        {
            "co2_per_km_lag1": lag(METRIC).over(history_window()),
            "window_points": count(METRIC).over(rolling_window).cast("int"),
            "rolling_mean_3y": avg(METRIC).over(rolling_window),
            "trend_co2_3y": regr_slope(METRIC, "year").over(rolling_window),
        }
    ).withColumn("trend_co2_3y", snap_to_zero(col("trend_co2_3y")))


def compute_history_trends(normalized: DataFrame) -> DataFrame:
    """Compute the year range, mean and least-squares slope of each vehicle's full history."""
    return (
        filter_measured(normalized)
        .groupBy("entity_id")
        .agg(
            count("*").alias("points"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg(METRIC).alias("mean_co2_per_km"),
            snap_to_zero(regr_slope(METRIC, "year")).alias("slope"),
        )
    )
