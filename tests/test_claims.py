import random

import pytest

from peerlens.operators.claims import find_conflicting_files
from tests.support.results import collect_sorted_values


def resolve_claims_sequentially(files):
    claimed_keys, rejected_ids = set(), []
    for file_id, keys in sorted(files.items()):
        if claimed_keys & keys:
            rejected_ids.append(file_id)
        else:
            claimed_keys |= keys
    return rejected_ids


def make_conflict_chain():
    return {file_id: {file_id, file_id + 1} for file_id in range(600)}


def make_conflicts_with_hot_key():
    rng = random.Random(6)
    return {
        file_id: {*rng.sample(range(1, 300), 2), rng.choice([0, -file_id, -file_id])}
        for file_id in range(200)
    }


@pytest.mark.parametrize("claims_per_block", [50, 10_000])
@pytest.mark.parametrize(
    "files",
    [make_conflict_chain(), make_conflicts_with_hot_key()],
    ids=["chain", "tangle"],
)
def test_conflicting_files_match_sequential_load(spark, files, claims_per_block):
    claims = [(file_id, str(key)) for file_id, keys in files.items() for key in keys]
    conflicts_df = find_conflicting_files(
        spark.createDataFrame(claims, "file_id bigint, claim string"), claims_per_block
    )
    assert collect_sorted_values(
        conflicts_df, "file_id"
    ) == resolve_claims_sequentially(files)
