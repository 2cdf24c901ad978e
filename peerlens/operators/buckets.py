"""Rule-based peer groups: vehicles bucketed by year, type, size quartile and age band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from peerlens.operators.quantiles import column_quantiles

PEER_KEYS = ("year", "type", "size_bucket", "age_bucket")

# Inclusive bounds of each age band, in years.
AGE_BANDS = ((0, 3), (4, 7), (8, 12), (13, 100))


class DuplicateBucketEdgesError(ValueError):
    """Raised when there are too many tied sizes to form four distinct buckets."""


def compute_size_quartiles(normalized: DataFrame, strict: bool = False) -> list[float]:
    """Return the three exact size quartiles across all years and types, or an empty list if no size is known.

    Raises:
        DuplicateBucketEdgesError: With ``strict``, if any two of the minimum, quartiles and maximum are equal.
    """
    edges = column_quantiles(normalized, "size", (0.0, 0.25, 0.5, 0.75, 1.0))
    if strict and len(set(edges)) < len(edges):
        raise DuplicateBucketEdgesError(
            f"Size bucket edges coincide: minimum, quartiles and maximum are {edges}"
        )
    return edges[1:-1]


def size_bucket(size: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index, the number of edges below ``size``. A size on an edge falls in the lower bucket."""
    return when(
        size.isNotNull(), sum(((size > edge).cast("int") for edge in edges), lit(0))
    )


def age_bucket(age: Column) -> Column:
    """Return the age band index, or null for an age outside all bands."""
    return coalesce(
        *[when(age.between(*band), index) for index, band in enumerate(AGE_BANDS)]
    )


def add_peer_groups(normalized: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``size_bucket``, ``age_bucket`` and the label ``peer_group``, such as ``tanker/2/0``."""
    edges = compute_size_quartiles(normalized, strict)
    bucketed = normalized.withColumns(
        {
            "size_bucket": size_bucket(col("size"), edges),
            "age_bucket": age_bucket(col("age")),
        }
    )
    label = concat("type", lit("/"), "size_bucket", lit("/"), "age_bucket")
    return bucketed.withColumn("peer_group", label)
