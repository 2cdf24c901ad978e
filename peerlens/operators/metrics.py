"""Derive usage-normalized metrics from stored records, the first step of every analysis."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from peerlens.functions.numbers import finite_or_null

# The metric used to compare vehicles, in tonnes per km. Lower is better.
METRIC = "co2_per_km"

MEASURES = ("size", "fuel", "co2", "km")


def nullify_non_finite(records: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the measure columns with null."""
    return records.withColumns(
        {measure: finite_or_null(col(measure)) for measure in MEASURES}
    )


def has_usage() -> Column:
    """Check that distance and fuel are finite and positive, using plain comparisons to allow predicate pushdown."""
    km, fuel = col("km"), col("fuel")
    return (km > 0) & (km < math.inf) & (fuel > 0) & (fuel < math.inf)


def normalize(records: DataFrame) -> DataFrame:
    """Filter to records with valid usage and add fuel and CO2 per km. CO2 may be null, zero or negative."""
    return nullify_non_finite(records.filter(has_usage())).withColumns(
        {
            "fuel_per_km": finite_or_null(try_divide("fuel", "km")),
            METRIC: finite_or_null(try_divide("co2", "km")),
            "km_per_year": col("km"),
        }
    )


def filter_measured(normalized: DataFrame) -> DataFrame:
    """Return the normalized records with non-null CO2 per km."""
    return normalized.filter(col(METRIC).isNotNull())


def filter_complete(normalized: DataFrame) -> DataFrame:
    """Return the normalized records with non-null CO2 per km, type, size and age."""
    return filter_measured(normalized).dropna(subset=["type", "size", "age"])
