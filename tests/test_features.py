import math

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from peerlens.functions.trend import student_quantile
from peerlens.operators.anomaly import flag_against_history
from peerlens.operators.buckets import DuplicateBucketEdgesError, add_peer_groups
from peerlens.operators.gap_fill import impute_records
from peerlens.operators.history import (
    add_temporal_features,
    require_one_record_per_year,
)
from peerlens.operators.metrics import normalize
from peerlens.operators.projection import find_limit_crossings, project
from tests.support.inputs import make_dataframe, make_record
from tests.support.results import collect_sorted_values


def make_normalized_df(spark, records):
    return normalize(make_dataframe(spark, "entity_year", records))


def make_history(entity_id, co2_by_year, **overrides):
    return [
        make_record(entity_id, year, co2=co2, **overrides)
        for year, co2 in co2_by_year.items()
    ]


def test_normalize_keeps_only_finite_positive_km_and_fuel(spark):
    invalid_usage = [
        {name: value}
        for name in ("km", "fuel")
        for value in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    records = [make_record("dropped", **values) for values in invalid_usage] + [
        make_record("a", co2=math.nan),
        make_record("b", co2=-1.0),
    ]
    assert collect_sorted_values(
        make_normalized_df(spark, records), "entity_id", "co2_per_km"
    ) == [("a", None), ("b", -1.0)]


def test_buckets_are_right_inclusive(spark):
    ages = [-1, 0, 3, 4, 7, 8, 12, 13, 100, 101, None]
    sizes = [1.0, 2.0, 2.0, 2.0, 3.0, 3.0, 5.0, 5.0, 8.0, 9.0, None]
    records = [
        make_record(f"{i:02}", age=age, size=size)
        for i, (age, size) in enumerate(zip(ages, sizes))
    ]
    bucketed_rows = (
        add_peer_groups(make_normalized_df(spark, records))
        .orderBy("entity_id")
        .collect()
    )
    assert [row.age_bucket for row in bucketed_rows] == [
        None,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        None,
        None,
    ]
    assert [row.size_bucket for row in bucketed_rows] == [
        *pd.qcut(sizes[:-1], 4, labels=False),
        None,
    ]
    assert [row.peer_group for row in bucketed_rows[:2]] == [None, "tanker/0/0"]


def test_duplicate_size_edges_raise_in_strict_mode(spark):
    df = make_normalized_df(
        spark,
        [make_record(i, size=size) for i, size in enumerate([1.0, 1.0, 1.0, 1.0, 2.0])],
    )
    assert collect_sorted_values(add_peer_groups(df), "size_bucket") == [0, 0, 0, 0, 3]
    with pytest.raises(DuplicateBucketEdgesError):
        add_peer_groups(df, strict=True)


def test_lag_spans_year_gaps_but_rolling_window_is_range_based(spark):
    features_df = add_temporal_features(
        make_normalized_df(
            spark, make_history("a", {2015: 1.0, 2019: 2.0, 2020: None, 2021: 5.0})
        )
    )
    assert collect_sorted_values(
        features_df,
        "year",
        "co2_per_km_lag1",
        "window_points",
        "rolling_mean_3y",
        "trend_co2_3y",
    ) == [
        (2015, None, 1, 1.0, None),
        (2019, 1.0, 1, 2.0, None),
        (2020, 2.0, 1, 2.0, None),
        (2021, None, 2, 3.5, 1.5),
    ]


def test_duplicate_year_fails_uniqueness_check(spark):
    with pytest.raises(
        PySparkException, match="Vehicle a has more than one record for 2020"
    ):
        require_one_record_per_year(
            make_normalized_df(
                spark, [make_record("a"), make_record("a"), make_record("b")]
            )
        ).collect()


def test_zero_variance_baseline_flags_no_anomalies(spark):
    constant_co2, varying_co2 = (
        {2017: 0.1, 2018: co2_2018, 2019: 0.1, 2020: 9.0} for co2_2018 in (0.1, 0.2)
    )
    flagged_df = flag_against_history(
        make_normalized_df(
            spark,
            make_history("flat", constant_co2) + make_history("varied", varying_co2),
        )
    )
    assert collect_sorted_values(
        flagged_df.where("self_flag"), "entity_id", "year"
    ) == [("varied", 2020)]


def test_imputation_uses_lowest_tied_mode_and_skips_all_null_columns(spark):
    values = [("b", 1), ("B", 2), (None, None)]
    records = [
        make_record(i, type=vehicle_type, age=age, size=None)
        for i, (vehicle_type, age) in enumerate(values)
    ]
    imputed_df = impute_records(make_dataframe(spark, "entity_year", records)).where(
        "entity_id = '2'"
    )
    assert collect_sorted_values(imputed_df, "type", "age", "size", "filled_cells") == [
        ("B", 1.5, None, 2)
    ]


def test_student_quantiles_match_published_tables(spark):
    degrees_of_freedom_df = spark.createDataFrame(
        [(0,), (1,), (2,), (30,), (64,), (65,), (1000,)], "n bigint"
    )
    quantiles = [
        row[0]
        for row in degrees_of_freedom_df.select(student_quantile(col("n"))).collect()
    ]
    assert quantiles == pytest.approx(
        [None, 12.706205, 4.302653, 2.042272, 1.997730, 1.997138, 1.962339], abs=1e-6
    )


def test_forecast_margin_is_null_for_two_points_and_zero_for_perfect_fit(spark):
    histories = make_history("two", {2020: 1.0, 2021: 2.0}) + make_history(
        "perfect", {2018: 0.1, 2019: 0.2, 2021: 0.4}
    )
    forecast_df = project(
        make_normalized_df(spark, [make_record("one"), *histories]), horizons=[3]
    )
    expected = [("perfect", pytest.approx(0.7), 0.0), ("two", 5.0, None)]
    assert (
        collect_sorted_values(forecast_df, "entity_id", "forecast", "margin")
        == expected
    )


def test_detects_limit_crossings_from_rising_trend_or_stricter_limit(spark):
    limits_by_year = {2020: 10.0, 2028: 4.0}
    limits = [
        {"type": "tanker", "from_year": year, "max_co2_per_km": limit}
        for year, limit in limits_by_year.items()
    ]
    records = [
        *make_history("rising", {2020: 6.0, 2021: 8.0}),
        *make_history("steady", {2020: 5.0, 2021: 5.0}),
        *make_history("over", {2020: 13.0, 2021: 12.0}),
        *make_history("on the limit", {2020: 4.0, 2021: 4.0}),
        *make_history("unregulated", {2020: 50.0, 2021: 60.0}, type="tipper"),
    ]
    crossings_df = find_limit_crossings(
        make_normalized_df(spark, records),
        make_dataframe(spark, "emission_limits", limits),
    )
    expected = [("over", 2022, True), ("rising", 2023, False), ("steady", 2028, False)]
    assert (
        collect_sorted_values(
            crossings_df, "entity_id", "crossing_year", "over_already"
        )
        == expected
    )
