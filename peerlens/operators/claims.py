"""Resolve key conflicts between files as if the files had been loaded sequentially.

Files load atomically, so a file is rejected if any of its keys (claims) belongs to an earlier *accepted*
file. In a chain of corrections each decision depends on the previous one, which a single join cannot
express. Only conflicting claims are processed. They are range-partitioned by file id into blocks, and
each block is resolved in order, deferring files that depend on unresolved files in earlier blocks.
This resolves the bulk of the conflicts on hot keys. The rest split into connected components, such as
chains that span blocks, and each component is resolved in one more pass, regardless of its length.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from peerlens.operators.components import connected_components
from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize

CLAIMS_PER_BLOCK = 100_000


def find_conflicting_files(
    claims: DataFrame, claims_per_block: int = CLAIMS_PER_BLOCK
) -> DataFrame:
    """Return the ``file_id`` of each file that shares a ``claim`` with an accepted file that has a lower id."""
    duplicate_counts = _count_duplicate_claims(claims)
    num_blocks = math.ceil(
        (duplicate_counts.agg(F.sum("count")).first()[0] or 1) / claims_per_block
    )
    if num_blocks == 1:
        return (
            _resolve_conflicts(claims.join(duplicate_counts, "claim").repartition(1))
            .filter("NOT won")
            .select("file_id")
        )

    conflicts = _filter_conflicting_claims(claims, duplicate_counts)
    accepted = materialize(
        _resolve_conflicts(conflicts.repartitionByRange(num_blocks, "file_id")).filter(
            "won"
        ),
        "winning-files",
    )
    accepted_claims = conflicts.join(accepted, "file_id", "left_semi").select("claim")
    unresolved_claims = conflicts.join(accepted, "file_id", "left_anti").select(
        "file_id", "claim"
    )
    rejected = salted_join(
        unresolved_claims,
        accepted_claims,
        ["claim"],
        spread_by="file_id",
        sizes=duplicate_counts,
    )
    rejected = materialize(rejected.select("file_id").distinct(), "losing-files")

    remaining = unresolved_claims.join(rejected, "file_id", "left_anti")
    remaining = _filter_conflicting_claims(
        remaining, _count_duplicate_claims(remaining)
    )
    roots = connected_components(
        remaining.select("file_id", "first_claimant")
    ).withColumnRenamed("node", "file_id")
    components = remaining.join(roots, "file_id", "left").repartition(
        coalesce("root", "file_id")
    )
    return rejected.union(
        _resolve_conflicts(components).filter("NOT won").select("file_id")
    )


def _count_duplicate_claims(claims: DataFrame) -> DataFrame:
    claim_counts = claims.groupBy("claim").agg(
        F.min("file_id").alias("first_claimant"), count("*").alias("count")
    )
    return materialize(claim_counts.filter("count > 1"), "disputes")


def _filter_conflicting_claims(
    claims: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    return materialize(
        salted_join(
            claims,
            duplicate_counts,
            ["claim"],
            spread_by="file_id",
            sizes=duplicate_counts,
        ),
        "disputed-claims",
    )


def _resolve_conflicts(partitioned_claims: DataFrame) -> DataFrame:
    sorted_claims = partitioned_claims.select(
        "file_id", "claim", "first_claimant"
    ).sortWithinPartitions("file_id")
    return sorted_claims.mapInArrow(
        _resolve_block_conflicts, "file_id bigint, won boolean"
    )


def _resolve_block_conflicts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accept or reject each file in the partition. ``won`` is null if it depends on an earlier partition."""
    claims = (claim for batch in batches for claim in zip(*batch.to_pydict().values()))
    decisions: dict[int, bool | None] = {}
    accepted_keys, unresolved_keys = set(), set()
    for file_id, file_claims in groupby(claims, itemgetter(0)):
        _, keys, first_claimants = zip(*file_claims)
        decisions[file_id] = None
        if not accepted_keys.isdisjoint(keys):
            decisions[file_id] = False
        elif min(first_claimants) in decisions and unresolved_keys.isdisjoint(keys):
            decisions[file_id] = True
            accepted_keys.update(keys)
        else:
            unresolved_keys.update(keys)
    yield pa.record_batch(
        {
            "file_id": pa.array(decisions, pa.int64()),
            "won": pa.array(decisions.values(), pa.bool_()),
        }
    )
