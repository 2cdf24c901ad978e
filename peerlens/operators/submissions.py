"""Parse, validate and deduplicate the feed of submitted report rows.

Rows arrive as strings and may be redelivered as exact duplicates. Record versions are selected with
aggregations rather than window functions, so that partial aggregation reduces heavily resubmitted
(skewed) keys in each task before the shuffle.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    isnull,
    lower,
    size,
    struct,
    when,
)

from peerlens.frames import repartition_by_row_count, with_columns_no_pushdown
from peerlens.functions.numbers import to_exact_int
from peerlens.functions.text import clean_text, derive_entity_id, to_number
from peerlens.operators.key_filter import split_by_keys
from peerlens.operators.metrics import METRIC, normalize
from peerlens.schemas import RECORD_COLUMNS, RECORD_KEY
from peerlens.storage.scratch import materialize

ROW_KEY = ["submission_id", "row_no"]
VERSION_ORDER = ["received_at", "submission_id", "row_no"]
CRITICAL_COLUMNS = ("entity_id", "year", "co2", "km")
VOLUNTARY_METRICS = ("metric_a", "metric_b")
FLAGGED_COLUMNS = (*VOLUNTARY_METRICS, "fuel", "km")
RECORD_VALUES = [column for column in RECORD_COLUMNS if column not in RECORD_KEY]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``entity_id``, and clean and cast the string columns. Unparseable values become null."""
    critical_cols = {name: to_number(col(name)) for name in ("year", "co2", "km")}
    critical_cols["entity_id"] = derive_entity_id(col("entity_name"))
    other_cols = {
        name: to_number(col(name))
        for name in ("size", "age", "fuel", *VOLUNTARY_METRICS)
    }
    other_cols |= {
        "operator_id": clean_text(col("operator_id")),
        "type": lower(clean_text(col("type"))),
    }
    parsed = with_columns_no_pushdown(feed, critical_cols).withColumns(other_cols)
    return parsed.withColumns(
        {name: to_exact_int(col(name)) for name in ("age", "year")}
    )


def has_critical_values() -> Column:
    """Return a predicate that is true when all critical columns of a parsed row are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in CRITICAL_COLUMNS))


def storable_rows(feed: DataFrame) -> DataFrame:
    """Return the parsed rows with no nulls in critical columns, without deduplicating them."""
    return parse_feed(feed).filter(has_critical_values())


def distinct_rows(feed: DataFrame) -> DataFrame:
    """Parse the feed, select the version and record columns, and drop duplicate rows."""
    return parse_feed(feed).select(*VERSION_ORDER, *RECORD_COLUMNS).distinct()


def get_valid_records(feed: DataFrame) -> DataFrame:
    """Return the deduplicated rows with no nulls in critical columns."""
    return distinct_rows(feed).filter(has_critical_values())


def count_dropped(rows: DataFrame) -> DataFrame:
    """Return one row with the ``submitted`` and ``dropped`` counts for the output of ``distinct_rows``."""
    return rows.agg(
        count("*").alias("submitted"), count_if(~has_critical_values()).alias("dropped")
    )


def get_latest_records(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest valid row for each vehicle and year, including any ``extra_cols``."""
    return _select_version(storable_rows(feed), F.max, extra_cols).drop("versions")


def get_earliest_records(feed: DataFrame) -> DataFrame:
    """Return the earliest valid row for each vehicle and year."""
    return _select_version(storable_rows(feed), F.min).drop("versions")


def get_latest_with_version_counts(feed: DataFrame) -> DataFrame:
    """Return the latest records with a ``versions`` count that excludes redelivered duplicates."""
    return _select_version(get_valid_records(feed), F.max)


def join_stored_records(
    incoming: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Add a ``stored`` struct with the matching record's ``version`` and ``columns``, or null if unmatched.

    ``records`` is prefiltered by the incoming keys. This avoids shuffling it for a small feed, and
    shuffles only the candidate matches for a large one.
    ``incoming`` should be materialized, as it is reused and its size determines the join strategy.
    """
    stored = struct(struct(VERSION_ORDER).alias("version"), *columns).alias("stored")
    candidates, _ = split_by_keys(records, incoming, RECORD_KEY)
    row_count = incoming.count()
    matches = repartition_by_row_count(candidates, row_count, *RECORD_KEY).join(
        incoming, RECORD_KEY, "left_semi"
    )
    return repartition_by_row_count(incoming, row_count, *RECORD_KEY).join(
        matches.select(*RECORD_KEY, stored), RECORD_KEY, "left"
    )


def supersedes_stored() -> Column:
    """Return a predicate for ``join_stored_records`` rows that are unmatched or newer. An all-null stored version sorts first."""
    return isnull("stored") | (col("stored.version") < struct(VERSION_ORDER))


def find_key_conflicts(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Return the vehicle-year keys that are submitted more than once or already exist in ``records``."""
    incoming_keys = (
        storable_rows(feed)
        .select(*RECORD_KEY, *ROW_KEY)
        .distinct()
        .groupBy(*RECORD_KEY, "submission_id")
        .count()
        .groupBy(RECORD_KEY)
        .agg(
            F.sum("count").alias("incoming_rows"),
            count("*").alias("submissions"),
            F.min("submission_id").alias("first_submission_id"),
            (F.max("count") > 1).alias("repeated_in_submission"),
        )
    )
    incoming_keys = materialize(incoming_keys, "incoming-keys")
    stored_keys = (
        records.join(incoming_keys, RECORD_KEY, "left_semi")
        .selectExpr(*RECORD_KEY, "true AS in_store")
        .distinct()
    )
    return (
        incoming_keys.join(stored_keys, RECORD_KEY, "left")
        .fillna({"in_store": False})
        .filter((col("incoming_rows") > 1) | col("in_store"))
    )


def validate_rows(feed: DataFrame) -> DataFrame:
    """Parse each distinct row and add its rejection ``reasons``, an ``accepted`` flag and its ``raw`` values."""
    fuel = col("fuel")
    rejection_rules = {
        "no_entity": col("entity_id").isNull(),
        **{f"no_{name}": col(name).isNull() for name in ("year", "fuel", "co2", "km")},
        "negative_fuel": fuel < 0,
        "fuel_without_km": (col("km") == 0) & (fuel > 0),
    }
    reasons = array_compact(
        array(
            [when(condition, reason) for reason, condition in rejection_rules.items()]
        )
    )
    return (
        parse_feed(feed.distinct().withColumn("raw", struct(feed.columns)))
        .withColumn("reasons", reasons)
        .withColumn("accepted", size("reasons") == 0)
    )


def flag_missing(feed: DataFrame) -> DataFrame:
    """Return each distinct row's voluntary metrics and ``is_missing_<column>`` flags. Nulls are not imputed."""
    flags = [
        col(name).isNull().cast("int").alias(f"is_missing_{name}")
        for name in FLAGGED_COLUMNS
    ]
    return parse_feed(feed).select(*ROW_KEY, *VOLUNTARY_METRICS, *flags).distinct()


def compare_reporters(feed: DataFrame) -> DataFrame:
    """Compare mean CO2 per km between records with and without each voluntary metric, by type and year."""
    is_missing = col("reported").isNull()
    return (
        normalize(get_latest_records(feed, *VOLUNTARY_METRICS))
        .filter(col("type").isNotNull())
        .unpivot(
            ["type", "year", METRIC], list(VOLUNTARY_METRICS), "metric", "reported"
        )
        .groupBy("type", "year", "metric")
        .agg(
            count("*").alias("records"),
            avg(is_missing.cast("int")).alias("missing_rate"),
            avg(when(~is_missing, col(METRIC))).alias("mean_reported"),
            avg(when(is_missing, col(METRIC))).alias("mean_missing"),
        )
    )


def _select_version(
    parsed: DataFrame,
    agg_func: Callable[[Column], Column],
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    version = agg_func(struct(*VERSION_ORDER, *RECORD_VALUES, *extra_cols))
    return (
        parsed.groupBy(RECORD_KEY)
        .agg(version.alias("version"), count("*").alias("versions"))
        .select(*RECORD_KEY, "version.*", "versions")
    )
