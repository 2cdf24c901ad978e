"""Anomaly detection against a vehicle's own history, its peers, or both."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from peerlens.functions.numbers import ZERO_TOLERANCE
from peerlens.operators.benchmark import filter_comparable
from peerlens.operators.buckets import PEER_KEYS
from peerlens.operators.history import history_window
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.quantiles import group_quantiles
from peerlens.schemas import RECORD_KEY
from peerlens.storage.scratch import materialize

BASELINE_RECORDS = 3
BASELINE_DEVIATIONS = 2
PEER_TAILS = (0.05, 0.95)
MIN_LEVEL_SPREAD = 1e-9
MIN_PAIRS = 10
RESIDUAL_DEVIATIONS = 3


def deviates_from_baseline(value_col: str, min_std: float = 0.0) -> Column:
    """Check whether the value is an outlier from ``rolling_mean``. False for an incomplete or constant baseline."""
    std = col("rolling_std")
    exceeds_threshold = (
        F.abs(col(value_col) - col("rolling_mean")) > BASELINE_DEVIATIONS * std
    )
    return coalesce((std > min_std) & exceeds_threshold, lit(False))


def flag_against_history(normalized: DataFrame) -> DataFrame:
    """Return the measured records with ``self_flag`` and a rolling baseline over the previous three records."""
    baseline = _rolling_baseline(
        METRIC, history_window().rowsBetween(-BASELINE_RECORDS, -1)
    )
    return (
        filter_measured(normalized)
        .withColumns(baseline)
        .withColumn("self_flag", deviates_from_baseline(METRIC))
    )


def compute_prior_baselines(reports: DataFrame, normalized: DataFrame) -> DataFrame:
    """Compute a baseline for each reported vehicle and year from its latest records before that year."""
    baseline = _rolling_baseline(
        METRIC, history_window().rowsBetween(1 - BASELINE_RECORDS, 0)
    )
    baseline_periods = (
        filter_measured(normalized)
        .join(reports.select("entity_id").distinct(), "entity_id", "left_semi")
        .withColumns({**baseline, "through_year": lead("year").over(history_window())})
        .select("entity_id", col("year").alias("after_year"), "through_year", *baseline)
    )
    return (
        reports.select(RECORD_KEY)
        .distinct()
        .join(baseline_periods, "entity_id")
        .filter("year > after_year AND (through_year IS NULL OR year <= through_year)")
        .select(*RECORD_KEY, *baseline)
    )


def peer_tail() -> Column:
    """Return ``low`` or ``high`` if ``percentile_co2`` is in a tail of the peer distribution, otherwise null."""
    low, high = PEER_TAILS
    percentile = col("percentile_co2")
    return when(percentile < low, "low").when(percentile > high, "high")


def flag_anomalies(scored: DataFrame) -> DataFrame:
    """Return the measured benchmark records with ``self_flag``, ``peer_flag`` and ``anomaly`` (both flags set)."""
    return (
        flag_against_history(scored)
        .withColumn("peer_flag", peer_tail().isNotNull())
        .withColumn("anomaly", col("self_flag") & col("peer_flag"))
    )


def flag_shifts_against_peers(peer_records: DataFrame) -> DataFrame:
    """Flag level shifts in a vehicle's metric relative to its peer group median.

    A proportional change across the whole group, such as a hard winter, leaves relative levels unchanged.
    """
    comparable = filter_comparable(peer_records)
    medians = group_quantiles(comparable, PEER_KEYS, METRIC, {"_median": 0.5}).filter(
        col("_median") > 0
    )
    return (
        comparable.join(materialize(medians, "peer-medians"), list(PEER_KEYS))
        .withColumn("relative_level", col(METRIC) / col("_median"))
        .withColumns(
            _rolling_baseline(
                "relative_level", history_window().rowsBetween(-BASELINE_RECORDS, -1)
            )
        )
        .select(
            "entity_id",
            "year",
            "relative_level",
            col("rolling_mean").alias("baseline_level"),
            deviates_from_baseline("relative_level", MIN_LEVEL_SPREAD).alias("shifted"),
        )
    )


def flag_against_autoregression(
    normalized: DataFrame, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Regress each year's metric on the previous year's, per type, and flag large residuals."""
    pairs = (
        filter_measured(normalized)
        .withColumn(
            "previous", F.max(METRIC).over(history_window().rangeBetween(-1, -1))
        )
        .select("entity_id", "year", "type", METRIC, "previous")
        .dropna(subset=["type", "previous"])
    )
    pairs = materialize(pairs, "year-pairs")
    models = materialize(_fit_autoregression(pairs, min_pairs), "autoregression")
    expected = col("mean") + col("slope") * (col("previous") - col("mean_previous"))
    threshold = greatest(RESIDUAL_DEVIATIONS * col("residual_std"), lit(ZERO_TOLERANCE))
    return pairs.join(models, "type").select(
        "entity_id",
        "year",
        "type",
        METRIC,
        expected.alias("expected"),
        "residual_std",
        (F.abs(col(METRIC) - expected) > threshold).alias("anomaly"),
    )


def _fit_autoregression(pairs: DataFrame, min_pairs: int) -> DataFrame:
    slope = regr_slope(METRIC, "previous")
    residual_ss = regr_syy(METRIC, "previous") - slope * regr_sxy(METRIC, "previous")
    return (
        pairs.groupBy("type")
        .agg(
            slope.alias("slope"),
            avg(METRIC).alias("mean"),
            avg("previous").alias("mean_previous"),
            sqrt(try_divide(greatest(residual_ss, lit(0.0)), count("*") - 2)).alias(
                "residual_std"
            ),
            ((count("*") >= min_pairs) & (F.min("previous") < F.max("previous"))).alias(
                "usable"
            ),
        )
        .filter("usable")
    )


def _rolling_baseline(value_col: str, window: WindowSpec) -> dict[str, Column]:
    is_complete = count(value_col).over(window) == BASELINE_RECORDS
    is_constant = F.min(value_col).over(window) == F.max(value_col).over(window)
    return {
        "rolling_mean": when(is_complete, avg(value_col).over(window)),
        "rolling_std": when(
            is_complete,
            when(is_constant, 0.0).otherwise(stddev_samp(value_col).over(window)),
        ),
    }
