"""Regulatory limits on CO2 per km. Each applies from its ``from_year`` until the next limit for that type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    collect_list,
    get,
    greatest,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from peerlens.functions.numbers import ZERO_TOLERANCE
from peerlens.functions.trend import evaluate_line

LOOKAHEAD_YEARS = 10


def add_limits(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``limits``, a small array of the limits for the row's type, latest first, used by the expressions below."""
    schedule = sort_array(
        collect_list(struct("from_year", "max_co2_per_km")), asc=False
    )
    return df.join(limits.groupBy("type").agg(schedule.alias("limits")), "type", "left")


def effective_limit(year: Column) -> Column:
    """Return the limit in effect in ``year``, or null if there is none."""
    return get(F.filter("limits", lambda limit: limit["from_year"] <= year), 0)[
        "max_co2_per_km"
    ]


def first_crossing(
    trend: Column, base_year: Column, horizon: int = LOOKAHEAD_YEARS
) -> Column:
    """Return ``crossing_year``, ``forecast`` and ``max_co2_per_km`` where a trend first exceeds the limit, or null."""
    forecasts = transform(
        sequence(base_year + 1, base_year + horizon),
        lambda year: struct(
            year.alias("crossing_year"),
            evaluate_line(trend, year).alias("forecast"),
            effective_limit(year).alias("max_co2_per_km"),
        ),
    )
    crossings = F.filter(
        forecasts,
        lambda entry: entry["forecast"] - entry["max_co2_per_km"] > ZERO_TOLERANCE,
    )
    # Most trends stay below even the lowest limit, so skip the per-year check for them.
    max_forecast = greatest(
        evaluate_line(trend, base_year + 1), evaluate_line(trend, base_year + horizon)
    )
    return when(max_forecast > array_min("limits.max_co2_per_km"), get(crossings, 0))
