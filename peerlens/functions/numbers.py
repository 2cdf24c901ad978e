"""Numeric expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

# Differences this small are floating-point noise.
ZERO_TOLERANCE = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    return when(F.abs(value) < math.inf, value)


def to_exact_int(value: Column) -> Column:
    """Cast to a 32-bit integer, returning null if the value is fractional or out of range."""
    return when(value == rint(value), value.try_cast("int"))


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Set values within ``tolerance`` of zero to exactly zero, so a constant series shows no trend."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
