"""Test queries on small tables against hand-computed results, mostly at threshold boundaries."""

import hashlib
import math

import pytest

from peerlens.plans import (
    anomalies,
    exports,
    fleets,
    forecasts,
    peers,
    publications,
    store,
)
from tests.support.inputs import make_record, write_datasets
from tests.support.results import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **datasets: query(spark, write_datasets(tmp_path, **datasets))


def assert_selected_rows(df, columns, *expected):
    assert_same_rows(
        df.select(columns.split()),
        [dict(zip(columns.split(), row)) for row in expected],
    )


def build_group_records(id_prefix, co2_values, **overrides):
    """Build one record per CO2 value, with entity ID ``<id_prefix><1-based index>``."""
    return [
        make_record(f"{id_prefix}{index}", co2=float(value), **overrides)
        for index, value in enumerate(co2_values, 1)
    ]


def build_yearly_records(entity_id, co2_values, last_year=2020, **overrides):
    years = range(last_year - len(co2_values) + 1, last_year + 1)
    return [
        make_record(entity_id, year, co2=float(value), **overrides)
        for year, value in zip(years, co2_values)
    ]


def hash_name_to_id(name):
    return hashlib.md5(name.encode()).hexdigest()[:12]


def test_peer_fallback_applies_only_below_twenty_peers(run):
    records = (
        build_group_records("young", range(1, 20), age=3)
        + build_group_records("mid", range(21, 41), age=4)
        + build_group_records("old", [7, 7], age=13)
    )
    result = run(peers.peer_fallback_benchmark, entity_year=records).filter(
        "entity_id IN ('young19', 'mid1', 'old1')"
    )
    expected = [
        ("young19", True, 39, 19 / 39),
        ("mid1", False, 20, 1 / 20),
        ("old1", True, 2, 0.75),
    ]
    assert_selected_rows(
        result, "entity_id widened peer_count percentile_co2", *expected
    )


def test_stable_rankings_require_twenty_stable_vehicles(run):
    stable_vehicles = [
        (f"{vehicle_type}{n}", [10, 10, 10], vehicle_type)
        for vehicle_type in "ab"
        for n in range(19)
    ]
    edge_cases = [
        ("at the limit", [11, 10, 9], "a"),
        ("beyond", [11.1, 10, 9], "b"),
        ("too new", [10, 10], "b"),
    ]
    records = [
        row
        for name, values, vehicle_type in stable_vehicles + edge_cases
        for row in build_yearly_records(name, values, type=vehicle_type)
    ]
    result = run(peers.stable_rankings, entity_year=records)
    assert_selected_rows(
        result,
        "type mean_3y group_size rank_in_type",
        ("a", 10.0, 20, 1),
        *[("a", 10.0, 20, 2)] * 19,
    )


def test_percentile_trend_spans_gaps_and_slope_requires_two_years(run):
    records = [
        make_record("a1", 2016),
        make_record("a1", 2018, age=None),
        *build_group_records("a", [1, 2]),
    ]
    expected = [
        ("a1", [2016, 2020], [1.0, 0.5], 0.5, -0.125),
        ("a2", [2020], [1.0], 1.0, None),
    ]
    result = run(peers.percentile_trend, entity_year=records)
    assert_selected_rows(
        result, "entity_id years percentiles latest_percentile slope", *expected
    )


def test_peer_anomalies_exclude_exact_5th_and_95th_percentiles(run):
    records = (
        build_group_records("a", range(20), type="a")
        + build_group_records("b", range(21), type="b")
        + build_group_records("lone", [1], type="c")
    )
    expected = [
        ("a20", "high"),
        ("b1", "low"),
        ("b20", "high"),
        ("b21", "high"),
        ("lone1", "high"),
    ]
    assert_selected_rows(
        run(anomalies.peer_anomalies, entity_year=records), "entity_id side", *expected
    )


def test_combined_anomaly_requires_both_flags_and_z_score_above_two(run):
    records = build_yearly_records(
        "both", [1, 2, 3, 4.1], type="a"
    ) + build_yearly_records("at the limit", [1, 2, 3, 4], type="b")
    records += build_yearly_records(
        "no peers", [1, 2, 3, 9], type=None
    ) + build_yearly_records("flat", [2, 2, 2, 9], type="c")
    expected = [("both", True, True, True), ("no peers", True, False, False)]
    expected += [("at the limit", False, True, False), ("flat", False, True, False)]
    result = run(anomalies.combined_anomalies, entity_year=records).filter(
        "year = 2020"
    )
    assert_selected_rows(result, "entity_id self_flag peer_flag anomaly", *expected)


def test_peer_adjusted_shifts_ignore_group_wide_changes(run):
    records = build_yearly_records("follows", [4, 5, 6, 50]) + build_yearly_records(
        "median", [10, 10, 10, 100]
    )
    records += build_yearly_records("shifts", [19, 20, 21, 300]) + build_group_records(
        "negative median", [-1], type="other"
    )
    expected = [
        ("follows", 0.5, 0.5, False),
        ("median", 1.0, 1.0, False),
        ("shifts", 3.0, 2.0, True),
    ]
    result = run(anomalies.peer_adjusted_shifts, entity_year=records).filter(
        "year = 2020"
    )
    assert_selected_rows(
        result, "entity_id relative_level baseline_level shifted", *expected
    )


def test_autoregression_requires_ten_pairs(run):
    pairs = [
        [previous, 2 * previous + residual]
        for previous in range(1, 6)
        for residual in (-1, 1)
    ]
    pairs_by_type = {
        "ten": pairs,
        "nine": pairs[1:],
        "constant": [[1, current] for current in range(10)],
    }
    histories = [
        build_yearly_records((vehicle_type, n), pair, type=vehicle_type)
        for vehicle_type in pairs_by_type
        for n, pair in enumerate(pairs_by_type[vehicle_type])
    ]
    records = [row for history in histories for row in history]
    expected = [
        ("ten", 2.0 * previous, math.sqrt(10 / 8), False) for previous, _ in pairs
    ]
    assert_selected_rows(
        run(anomalies.autoregressive_anomalies, entity_year=records),
        "type expected residual_std anomaly",
        *expected,
    )


def test_backtest_requires_three_prior_years_and_has_no_lookahead(run):
    result = run(
        forecasts.forecast_backtest,
        entity_year=build_yearly_records("a", [1, 2, 3, 10])
        + build_yearly_records("b", [1, 2, 9]),
    )
    assert_selected_rows(
        result, "type horizon cases trend_mae naive_mae", ("tanker", 1, 1, 6.0, 7.0)
    )


def test_operator_is_benchmarked_against_all_vehicles_in_its_peer_groups(run):
    records = [
        make_record("a", co2=2.0, km=2.0),
        make_record("b", co2=3.0),
        *build_group_records("unowned", [2, 8], operator_id=None),
    ]
    columns = "operator_id vehicles mean_percentile best_quarter_share actual_co2 expected_co2 co2_ratio"
    assert_selected_rows(
        run(fleets.operator_vs_fleet, entity_year=records),
        columns,
        ("acme", 2, 0.5, 0.5, 5.0, 9.0, 5 / 9),
    )


def test_operator_composition_treats_null_as_a_category(run):
    records = [
        make_record("a", size=1.0),
        make_record("b", size=2.0, km=2.0),
        make_record("c", size=None, type=None, km=7.0),
    ]
    records += [
        make_record(size, size=size, operator_id=None) for size in (3.0, 4.0, 5.0)
    ]
    result = run(fleets.operator_composition, entity_year=records)
    assert_selected_rows(
        result,
        "type size_bucket vehicle_share km_share",
        ("tanker", 0, 2 / 3, 0.3),
        (None, None, 1 / 3, 0.7),
    )


def test_share_of_exactly_half_falls_in_lower_band(run):
    operator_fleets = {
        ("half", 1.0): "ba",
        ("also half", 2.0): "aabc",
        ("more", 3.0): "aab",
    }
    records = [
        make_record(
            (operator_id, n), operator_id=operator_id, type=vehicle_type, co2=co2
        )
        for (operator_id, co2), vehicle_types in operator_fleets.items()
        for n, vehicle_type in enumerate(vehicle_types)
    ]
    expected = [
        ("half", "a", 2, 2, 0.5),
        ("also half", "a", 2, 2, 1.0),
        ("more", "a", 3, 1, 1.0),
    ]
    result = run(fleets.operator_similar_benchmark, entity_year=records)
    assert_selected_rows(
        result,
        "operator_id main_type share_band similar_operators percentile",
        *expected,
    )


def test_operator_records_export_covers_only_latest_fleet(run):
    records = (
        build_yearly_records("rising", [1, 2])
        + build_yearly_records("level", [4, 4])
        + build_yearly_records("sold", [1, 3], 2019)
    )
    limits = [{"type": "tanker", "from_year": 2000, "max_co2_per_km": 4.0}]
    columns = "year vehicles weighted_efficiency mean_percentile anomalies crossing_vehicles first_crossing_year"
    result = run(
        exports.operator_records_export, entity_year=records, emission_limits=limits
    )
    assert_selected_rows(result, columns, (2020, 2, 3.0, 0.75, 0, 1, 2023))


def test_ingestion_summary_lists_top_ten_operators_and_breaks_ties_by_code_point(run):
    records = [
        make_record(n // 2, 2019 + n % 2, operator_id=name)
        for n, name in enumerate([*"zzjihgfedcbA", None, None])
    ]
    (summary,) = run(
        store.ingestion_summary, entity_year=records, upload_log=[{"file_hash": "0"}]
    ).collect()
    assert summary == (
        7,
        [2019, 2020],
        14,
        1,
        [("z", 2), *[(name, 1) for name in "Abcdefghi"]],
        [("tanker", 14)],
    )


def test_empty_tables_return_zero_counts_or_no_rows(run):
    assert run(store.ingestion_summary).collect() == [(0, [], 0, 0, [], [])]
    for query in (
        peers.stable_rankings,
        fleets.operator_nearest_peers,
        store.published_scores_lookup,
    ):
        assert run(query).isEmpty()


def test_averages_exclude_null_and_non_finite_values_per_column(run):
    records = [
        make_record(1, co2=-1.0, km=math.inf),
        make_record(2, co2=math.nan, km=0.0),
        make_record(3, co2=4.0, km=6.0),
    ]
    records += [make_record(4, type="Tanker", co2=None), make_record(5, type=None)]
    result = run(store.type_statistics, entity_year=records)
    assert_selected_rows(
        result,
        "type records avg_co2 avg_km",
        ("tanker", 3, 1.5, 3.0),
        ("Tanker", 1, None, 1.0),
    )


def test_entity_coverage_counts_missing_years_and_preserves_null_last_operator(run):
    records = [
        make_record("a", 2015),
        make_record("a", 2016, km=0.0, operator_id="other"),
        make_record("a", operator_id=None),
    ]
    columns = "years_reported first_year last_year missing_years usable_years operators last_operator_id"
    assert_selected_rows(
        run(store.entity_coverage, entity_year=records),
        columns,
        (3, 2015, 2020, 3, 2, 2, None),
    )


def sheet(*rows):
    return [
        {"sheet_id": 1, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows)
    ]


def test_column_groups_count_non_empty_columns_and_limit_examples_to_twelve(run):
    grid = sheet(
        ["b", "B", "Wide"],
        [],
        ["x", "y", *"abcdefghijklmn"],
        ["1", "1", None, *["1"] * 13],
    )
    expected = [
        ("Wide", 13, 1, [f"Wide | {title}" for title in "bcdefghijklm"]),
        ("B", 1, 2, ["B | y"]),
    ]
    result = run(publications.grid_column_groups, publication_rows=grid)
    assert_selected_rows(
        result,
        "top_group n_cols position example_columns",
        *expected,
        ("b", 1, 3, ["b | x"]),
    )


def test_null_profile_counts_unparseable_numbers_and_is_limited_to_fifteen_columns(run):
    grid = sheet(
        [],
        [],
        [],
        *[["1"] * 17] * 3,
        ["1"] * 16,
        [*["1"] * 15, "#DIV/0!", "n/a"],
        ["N/A"],
    )
    expected = [
        (1, 16, 2, 0.4),
        (2, 15, 1, 0.2),
        *[(col_no + 3, col_no, 0, 0.0) for col_no in range(13)],
    ]
    assert_selected_rows(
        run(publications.grid_null_profile, publication_rows=grid),
        "position col_no null_cells null_rate",
        *expected,
    )
