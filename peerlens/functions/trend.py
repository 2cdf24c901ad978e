"""Linear regression on yearly values, and the Student's t quantile for interval estimates."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    struct,
    when,
)

CONFIDENCE = 0.95

# Above this many degrees of freedom, the series in ``student_quantile`` is accurate to nine digits.
_TABULATED_DEGREES = 64


def fit_line(value_col: str, window: WindowSpec | None = None) -> Column:
    """Fit a least-squares regression of ``value_col`` on year, as an aggregate or over a window.

    The line is stored as its slope and centroid, which is far better conditioned than an
    intercept at year zero. The slope is null with fewer than two distinct years.
    """
    aggregates = {
        "points": regr_count,
        "mean_year": regr_avgx,
        "mean": regr_avgy,
        "slope": regr_slope,
    }
    stats = {
        name: aggregate(value_col, "year") for name, aggregate in aggregates.items()
    }
    return struct(
        [
            (stat.over(window) if window else stat).alias(name)
            for name, stat in stats.items()
        ]
    )


def evaluate_line(line: Column, year: Column) -> Column:
    """Evaluate a line from ``fit_line`` at ``year``."""
    return line["mean"] + line["slope"] * (year - line["mean_year"])


def student_quantile(dof: Column) -> Column:
    """Return the two-sided 95% Student's t critical value, or null below one degree of freedom."""
    z = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
    # Abramowitz and Stegun 26.7.5: the quantile as a power series in 1 / dof.
    coefficients = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = sum(
        (coef * F.pow(dof, -power) for power, coef in enumerate(coefficients, 1)),
        lit(z),
    )
    lookup_table = lit([_exact_quantile(n) for n in range(1, _TABULATED_DEGREES + 1)])
    return when(dof > _TABULATED_DEGREES, series).otherwise(
        get(lookup_table, (dof - 1).cast("int"))
    )


@cache
def _exact_quantile(dof: int) -> float:
    low, high = 0.0, math.pi / 2
    while (angle := (low + high) / 2) not in (low, high):
        low, high = (
            (angle, high)
            if _central_probability(angle, dof) < CONFIDENCE
            else (low, angle)
        )
    return math.sqrt(dof) * math.tan(angle)


def _central_probability(angle: float, dof: int) -> float:
    """Compute P(|T| < sqrt(dof) * tan(angle)) using Abramowitz and Stegun 26.7.3 and 26.7.4."""
    parity = dof % 2
    total = 0.0
    term = math.sin(angle) * math.cos(angle) ** parity
    for power in range(parity, dof - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return (angle + total) * 2 / math.pi if parity else total
