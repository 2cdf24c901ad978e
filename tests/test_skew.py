"""Check that a hot key with a third of the rows is spread across tasks when auto-broadcast and AQE are disabled."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from peerlens.operators.admission import admit_files
from peerlens.operators.components import connected_components
from peerlens.operators.fleet_mix import find_nearest_fleets
from peerlens.operators.metrics import normalize
from peerlens.operators.skew import salted_join
from tests.support.inputs import make_dataframe, make_record
from tests.support.results import assert_same_rows, collect_sorted_values

STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def static_plans(spark):
    for name, value in STATIC_PLAN_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in STATIC_PLAN_SETTINGS:
        spark.conf.unset(name)


def largest_partition_share(df):
    partition_sizes = Counter(
        collect_sorted_values(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, how):
    left_df = spark.range(6000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END) AS key"
    )
    right_df = spark.range(10_000).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = salted_join(left_df, right_df, ["key"], how, spread_by="id")
    unsalted_df = left_df.join(right_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.25
        < 1 / 3
        < largest_partition_share(unsalted_df)
    )


def test_duplicate_files_do_not_skew_partitions(spark):
    content_expr = "binary(string(if(id % 3 = 0, 0, id))) AS content"
    uploads = spark.range(9000).selectExpr(
        "id AS file_id", "'a.csv' AS filepath", content_expr
    )
    assert (
        largest_partition_share(
            admit_files(uploads, make_dataframe(spark, "upload_log", []), lit(True))
        )
        < 0.25
    )


def test_common_fleet_mix_does_not_skew_partitions(spark):
    records = [
        make_record(i, operator_id=str(i), type=str(i % 3 and i % 200))
        for i in range(6000)
    ]
    assert (
        largest_partition_share(
            find_nearest_fleets(
                normalize(make_dataframe(spark, "entity_year", records))
            )
        )
        < 0.25
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(9).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(2000, 2500)],
        (7000, 7000),
        (8000, None),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in (*range(2001, 2500), 5000)
    ]
    assert collect_sorted_values(roots, "node", "root") == expected
