"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from peerlens.operators.submissions import join_stored_records, get_latest_records
from peerlens.plans import features, peers, publications
from peerlens.plans.store import type_year_lookup
from peerlens.storage.scratch import materialize
from tests.support.inputs import make_dataframe, make_record, make_submission_row


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan):
    """Return the input columns of each shuffle exchange in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_usage_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir, plan_of):
    plan = plan_of(features.entity_trend(spark, data_dir))
    assert "GreaterThan(km,0.0)" in plan and "GreaterThan(fuel,0.0)" in plan
    assert (
        "ReadSchema: struct<entity_id:string,year:int,fuel:double,co2:double,km:double>"
        in plan
    )


def test_parameterized_sql_filters_are_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(type_year_lookup(spark, data_dir, "tanker", 2020))
    assert "EqualTo(type,tanker)" in plan and "EqualTo(year,2020)" in plan


def test_year_filter_prunes_partitions(spark, store, plan_of):
    store.entity_year.append(
        make_dataframe(
            spark, "entity_year", [make_record("a", 2020), make_record("a", 2021)]
        )
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2021",
        plan_of(store.entity_year.read().filter("year = 2021")),
    )


def test_nested_ranks_shuffle_once_and_sort_within_slices(spark, data_dir, plan_of):
    plan = plan_of(peers.entity_rankings(spark, data_dir))
    windows = set(re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan))
    assert len(get_shuffle_columns(plan)) == 1 and "Join" not in plan
    assert len(windows) == plan.count(") Window\n") == plan.count(") Sort\n") == 2
    assert all("_slice" in window for window in windows)


def test_sheet_row_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 200, Partial" in plan_of(
        publications.grid_numeric_columns(spark, data_dir)
    )


def test_large_store_is_prefiltered_with_broadcast_semi_join(spark, plan_of):
    stored_df = spark.range(10**12).selectExpr(
        "string(id) AS entity_id",
        "int(id % 10) AS year",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "id AS submission_id",
        "1 AS row_no",
    )
    incoming_df = materialize(
        get_latest_records(
            make_dataframe(spark, "report_rows", [make_submission_row(1, "a")])
        ),
        "incoming",
    )
    plan = plan_of(join_stored_records(incoming_df, stored_df))
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan
