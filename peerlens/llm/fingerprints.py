"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is a fixed-size invertible Bloom lookup table (IBLT) of a document's paragraph digests.
Subtracting two fingerprints cancels the shared paragraphs, and peeling recovers the remaining digests exactly.
"""

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    collect_set,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

from peerlens.llm.arrays import to_list_array, chunk_by_size
from peerlens.llm.bloom_lookup import (
    NUM_SUBTABLES,
    PeeledKeys,
    build_tables,
    count_keys,
    peel,
)

CELLS_PER_SUBTABLE = 8
PARAGRAPH_CHARS = 80

_SENTENCE_END = r"(?:[.!?]\S*|[。！？])"
_DIFF_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, likeness: double, cells: long>"
)
_DIGESTS_PER_CHUNK = 2**18


def split_paragraphs(
    text: Column | str, cut_after: int | None = PARAGRAPH_CHARS
) -> Column:
    """Split text into trimmed, non-blank lines. Null text returns an empty array.

    Extracted text often lacks line breaks, so a one-word edit would mark all of it as changed. A paragraph therefore
    also ends at the first sentence boundary past ``cut_after`` characters. Pass None to disable this.
    """
    sentence_pattern = (
        "" if cut_after is None else rf"[^\r\n]{{{cut_after},}}?{_SENTENCE_END}|"
    )
    return regexp_extract_all(
        coalesce(text, lit("")), lit(rf"(?=\S)(?:{sentence_pattern}[^\r\n]*\S)"), 0
    )


def paragraph_digests(
    text: Column | str, cut_after: int | None = PARAGRAPH_CHARS
) -> Column:
    """Return the ``xxhash64`` of each distinct paragraph. Moving or repeating a paragraph does not change the set."""
    return array_distinct(
        transform(
            split_paragraphs(text, cut_after), lambda paragraph: xxhash64(paragraph)
        )
    )


def fingerprint(
    digests: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Encode a digest set as a Base64 IBLT. Equal texts have equal fingerprints; null is treated as the empty set."""

    @arrow_udf("string")
    def encode_batch(digest_sets: pa.Array) -> pa.Array:
        tables = build_tables(digest_sets, cells_per_subtable).astype("<i8")
        return pa.array([base64.b64encode(table).decode() for table in tables])

    return encode_batch(coalesce(digests, array()))


def diff_fingerprints(
    old_fingerprint: Column | str,
    new_fingerprint: Column | str,
    old_digests: Column | str,
    new_digests: Column | str,
) -> Column:
    """Return a struct of sorted ``removed`` and ``added`` digests, ``likeness``, and the number of ``cells`` needed.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. The diff is computed from
    the fingerprints, which must be the same size. The digests are only a fallback: if the fingerprints differ too
    much to peel, the tables are rebuilt, doubling in size until peeling succeeds.
    """

    @arrow_udf(_DIFF_SCHEMA)
    def reconcile_batch(
        old: pa.Array, new: pa.Array, old_sets: pa.Array, new_sets: pa.Array
    ) -> pa.Array:
        sizes = (
            old_sets.value_lengths().to_numpy() + new_sets.value_lengths().to_numpy()
        )
        chunks = chunk_by_size(sizes, _DIGESTS_PER_CHUNK)
        return pa.concat_arrays(
            [
                _reconcile(old[chunk], new[chunk], old_sets[chunk], new_sets[chunk])
                for chunk in chunks
            ]
        )

    digest_sets = (coalesce(digests, array()) for digests in (old_digests, new_digests))
    return reconcile_batch(old_fingerprint, new_fingerprint, *digest_sets)


def compare_texts(
    df: DataFrame,
    text_col: str,
    *version_cols: str,
    cut_after: int | None = PARAGRAPH_CHARS,
) -> DataFrame:
    """Compare ``text_col`` with each of ``version_cols``, row by row.

    Replaces each of these columns with ``<name>_fingerprint`` and adds ``<name>_difference`` for each version,
    overwriting existing columns with those names. Null is treated as empty text, and duplicate rows are preserved.
    Only digests are sent to Python workers, and no shuffle is needed.
    """
    names = (text_col, *version_cols)
    with_digests = df.withColumns(
        {name: paragraph_digests(name, cut_after) for name in names}
    )
    with_fingerprints = with_digests.withColumns(
        {f"{name}_fingerprint": fingerprint(name) for name in names}
    )
    differences = {
        f"{name}_difference": diff_fingerprints(
            f"{text_col}_fingerprint", f"{name}_fingerprint", text_col, name
        )
        for name in version_cols
    }
    return with_fingerprints.withColumns(differences).drop(*names)


def compare_snapshots(
    old: DataFrame, new: DataFrame, cut_after: int | None = PARAGRAPH_CHARS
) -> DataFrame:
    """Return ``doc_id`` and the ``diff_fingerprints`` fields for each id in either corpus snapshot.

    A document missing from a snapshot is treated as empty. Rows with the same id, including null, are merged into
    one document. No text is shuffled.
    """
    digests = paragraph_digests("text", cut_after)
    combined = old.select("doc_id", digests.alias("old")).unionByName(
        new.select("doc_id", digests.alias("new")), allowMissingColumns=True
    )
    digest_sets = (
        array_distinct(flatten(collect_set(side))).alias(side)
        for side in ("old", "new")
    )
    diff = diff_fingerprints(fingerprint("old"), fingerprint("new"), "old", "new")
    return (
        combined.groupBy("doc_id")
        .agg(*digest_sets)
        .select("doc_id", diff.alias("found"))
        .select("doc_id", "found.*")
    )


def _reconcile(
    old: pa.Array, new: pa.Array, old_sets: pa.ListArray, new_sets: pa.ListArray
) -> pa.Array:
    old_tables = _decode_fingerprints(old)
    tables = old_tables - _decode_fingerprints(new)
    pending = np.arange(len(old))
    cell_counts = np.zeros(len(old), np.int64)
    peeled_batches = []
    while len(pending):
        cell_counts[pending] = NUM_SUBTABLES * tables.shape[2]
        peeled, failed = peel(tables)
        peeled_batches.append(peeled._replace(owners=pending[peeled.owners]))
        pending = pending[failed]
        next_size = 2 * tables.shape[2]
        tables = build_tables(old_sets.take(pending), next_size) - build_tables(
            new_sets.take(pending), next_size
        )

    peeled = PeeledKeys(*map(np.concatenate, zip(*peeled_batches)))
    removed, added = (_group_keys_by_table(peeled, sign, len(old)) for sign in (1, -1))
    intersection_sizes = count_keys(old_tables) - removed.value_lengths().to_numpy()
    union_sizes = count_keys(old_tables) + added.value_lengths().to_numpy()
    jaccard = np.divide(
        intersection_sizes, union_sizes, out=np.ones(len(old)), where=union_sizes > 0
    )
    columns = [removed, added, pa.array(jaccard), pa.array(cell_counts)]
    return pa.StructArray.from_arrays(
        columns, ["removed", "added", "likeness", "cells"]
    )


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data = b"".join(map(base64.b64decode, fingerprints.to_pylist()))
    return np.frombuffer(data, "<i8").reshape(len(fingerprints), NUM_SUBTABLES, -1, 2)


def _group_keys_by_table(
    peeled: PeeledKeys, sign: int, table_count: int
) -> pa.ListArray:
    table_ids = peeled.owners[peeled.signs == sign]
    keys = peeled.keys[peeled.signs == sign]
    return to_list_array(
        keys[np.lexsort((keys, table_ids))],
        np.bincount(table_ids, minlength=table_count),
    )
