"""Tests for merge shuffle behaviour when the change set is too large to broadcast."""

import pytest

from peerlens.operators.key_filter import split_by_keys
from peerlens.schemas import INT, STRING, struct
from peerlens.storage.table import Table
from tests.support.results import collect_sorted_values


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_preserves_order_of_unaffected_rows(spark, tmp_path):
    table = Table(
        spark,
        f"{tmp_path}/table",
        struct(name=STRING, year=INT, value=INT),
        ["name", "year"],
        "year",
    )
    name_expr = "sha2(string(id), 256) AS name"
    table.replace(
        spark.range(30_000, numPartitions=1).selectExpr(
            name_expr, "2020 AS year", "id AS value"
        )
    )
    table.merge(
        spark.range(29_998, 30_002).selectExpr(
            name_expr, "2020 + id % 2 AS year", "-1 AS value"
        )
    )

    values = table.read().toArrow()["value"].to_pylist()
    assert sorted(values) == [-1] * 4 + [*range(29_998), 29_999]
    order_preserved = [value for value in values if value >= 0] == sorted(values)[4:]
    assert order_preserved


def test_split_by_keys_preserves_rows_and_matches_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr("peerlens.operators.key_filter._WORDS", 2)
    df = spark.range(2000).selectExpr("id", "nullif(id DIV 2, 500) AS key")
    keys_df = spark.range(40).selectExpr("int(id % 20) AS key")
    candidate_ids, unmatched_ids = (
        collect_sorted_values(split_df, "id")
        for split_df in split_by_keys(df, keys_df, ["key"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert candidate_ids[:40] == list(range(40)) and 40 < len(candidate_ids) < 500
