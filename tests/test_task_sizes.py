"""Task count must scale with row count so task size stays bounded, regardless of the session's shuffle partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.operators.submissions import join_stored_records
from peerlens.plans.store import published_scores_lookup
from tests.support.inputs import make_record, write_datasets
from tests.support.plans import get_explain_output, vehicle_shuffle_partition_counts
from tests.support.results import collect_sorted_values

ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("peerlens.frames.ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr("peerlens.operators.slices._BALANCING_SLICES", 16)


@pytest.mark.parametrize("nested", [[], [RankSpec(["year", "type"], rank="in_type")]])
def test_ranking_partition_size_is_bounded(spark, nested):
    value_expr = "double(CASE WHEN id < 1000 THEN id WHEN id < 1500 THEN 1000 END) AS x"
    df = spark.range(2000).selectExpr(
        "id AS entity_id", "2020 + id DIV 2000 AS year", "id % 3 AS type", value_expr
    )
    ranked_df = add_rank_stats(
        df, "x", RankSpec(["year"], rank="rank"), *nested
    ).withColumn("task", spark_partition_id())
    _, ranks, partition_ids = zip(
        *collect_sorted_values(ranked_df, "entity_id", "rank", "task")
    )
    assert list(ranks) == [*range(1, 1001), *[1001] * 500, *[None] * 500]
    assert max(Counter(partition_ids).values()) <= 6 * ROWS_PER_TASK


def test_published_scores_lookup_scales_shuffle_partitions_with_row_count(
    spark, tmp_path
):
    records = [
        make_record(entity_id, year, co2=float(entity_id))
        for entity_id in range(400)
        for year in (2020, 2021)
    ]
    scores_df = published_scores_lookup(
        spark, write_datasets(tmp_path, entity_year=records)
    )
    assert (
        min(vehicle_shuffle_partition_counts(get_explain_output(scores_df)), default=0)
        >= len(records) / ROWS_PER_TASK
    )
    assert collect_sorted_values(scores_df, "rank_global") == sorted(
        [*range(1, 401)] * 2
    )


def test_join_stored_records_partition_size_is_bounded_for_large_feed(spark):
    def make_records_df(start, end):
        version_exprs = (
            "CAST(NULL AS timestamp_ntz) AS received_at",
            "id AS submission_id",
            "1 AS row_no",
        )
        return spark.range(start, end).selectExpr(
            "string(id) AS entity_id", "int(id % 10) AS year", *version_exprs
        )

    joined_df = join_stored_records(
        make_records_df(1000, 3000), make_records_df(0, 2000)
    ).withColumn("task", spark_partition_id())
    _, stored_ids, partition_ids = zip(
        *collect_sorted_values(
            joined_df, "submission_id", "stored.version.submission_id", "task"
        )
    )
    assert list(stored_ids) == [*range(1000, 2000), *[None] * 1000]
    assert max(Counter(partition_ids).values()) <= 2 * ROWS_PER_TASK
