import hashlib
import json
from datetime import datetime
from pathlib import Path

import pytest

from peerlens.operators.submissions import count_dropped, distinct_rows
from peerlens.plans.store import SCORES_BY_OPERATOR_SQL
from peerlens.workflows.analysis import build_operator_years, publish_scores, refresh
from peerlens.workflows.quarantine import quarantine
from tests.support.inputs import make_dataframe, make_record, make_submission_row
from tests.support.results import collect_sorted_values

OLD_TIMESTAMP = datetime(2001, 1, 1)


@pytest.fixture(autouse=True)
def stored(spark, store):
    entity_ids = [
        hashlib.md5(name).hexdigest()[:12] for name in (b"corrected", b"untouched")
    ]
    records = [
        make_record(entity_id, created_at=OLD_TIMESTAMP, updated_at=OLD_TIMESTAMP)
        for entity_id in entity_ids
    ]
    store.entity_year.append(make_dataframe(spark, "entity_year", records))


@pytest.fixture
def feed(spark):
    rows = [
        make_submission_row(1, "corrected", day=5, co2="30", type="n/a"),
        make_submission_row(2, "corrected", day=4, co2="20"),
        make_submission_row(3, "corrected", day=6, co2="#VALUE!", fuel="-1"),
        *[make_submission_row(4, "new", day=1, co2="40")] * 2,
        make_submission_row(5, "new", day=2, co2="50"),
    ]
    return make_dataframe(spark, "report_rows", rows)


def test_sql_returns_only_latest_published_scores(store, feed):
    publish_scores(store)
    refresh(store, feed)
    scores_df = store.sql(SCORES_BY_OPERATOR_SQL, {"operator_id": "acme", "horizon": 5})
    scores = collect_sorted_values(
        scores_df, "co2_per_km", "rank_global", "anomaly", "operator_rank"
    )
    assert scores == [(2.0, 1, False, 1), (30.0, 2, False, 1), (50.0, 3, False, 1)]


def test_rebuild_writes_one_row_per_fleet_with_json_composition(store):
    build_operator_years(store)
    build_operator_years(store)
    (fleet,) = store.operator_year.read().collect()
    assert (fleet.fleet_size, fleet.composition_vector) == (
        2,
        '{"tanker":1.0}',
    ) and fleet.created_at > OLD_TIMESTAMP


def test_submitted_and_dropped_counts_exclude_duplicates(feed):
    assert count_dropped(distinct_rows(feed)).first().asDict() == {
        "submitted": 5,
        "dropped": 1,
    }


def test_valid_rows_are_parsed_and_invalid_rows_are_quarantined_raw(
    spark, feed, tmp_path
):
    quarantine(feed, str(tmp_path / "vetted"))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/vetted/verdict={verdict}")
        for verdict in ("accepted", "quarantined")
    )
    assert collect_sorted_values(accepted_df, "submission_id", "co2") == [
        (1, 30.0),
        (2, 20.0),
        (4, 40.0),
        (5, 50.0),
    ]
    assert collect_sorted_values(quarantined_df, "raw.co2", "reasons") == [
        ("#VALUE!", ["no_co2", "negative_fuel"])
    ]
