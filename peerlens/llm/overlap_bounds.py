"""Exact bounds, based on shingle frequencies, on which shingle sets can meet the similarity threshold.

Shared boilerplate puts unrelated documents into the same buckets. These bounds separate them in linear work,
with no false negatives. Both functions take rows with a ``node`` and its ``shingles``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, explode, lit, nvl, xxhash64

from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize


def prune_by_overlap_bound(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop sets that have too many unshared shingles to meet the threshold with any other set."""
    keyed = sets.withColumn("set_key", xxhash64("node", "shingles"))
    by_shingle = keyed.select("set_key", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        count("*").alias("holders"), F.min("set_key").alias("set_key")
    ).filter("holders = 1")
    with_counts = keyed.join(
        unshared.groupBy("set_key").agg(count("*").alias("own")), "set_key", "left"
    )
    size = F.size("shingles").cast("long")
    return with_counts.filter(
        100 * (size - nvl("own", lit(0))) >= threshold_pct * size
    ).select(sets.columns)


def prefix_filter_shingles(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``node``, ``n_shingles`` and each set's rarest shingles as ``bucket``. Any two similar sets share one.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by either set's suffix starting at
    their first common shingle. That suffix must meet the threshold in both sets, and a stricter one in the smaller set
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
    """
    keyed = sets.withColumns(
        {
            "set_key": xxhash64("node", "shingles"),
            "n_shingles": F.size("shingles").cast("long"),
        }
    )
    exploded = keyed.select(
        "node", "set_key", "n_shingles", explode("shingles").alias("bucket")
    )
    counts = materialize(exploded.groupBy("bucket").count(), "holders")
    rank = (
        dense_rank().over(Window.partitionBy("set_key").orderBy("count", "bucket")) - 1
    )
    size = col("n_shingles")
    suffix_size = col("rest")
    ranked = salted_join(
        exploded, counts, ["bucket"], spread_by="set_key", sizes=counts
    ).withColumn("rest", size - rank)
    probe_prefix = materialize(
        ranked.filter(100 * suffix_size >= threshold_pct * size).filter("count > 1"),
        "rare-shingles",
    )
    index_prefix = (
        probe_prefix.filter(
            (100 + threshold_pct) * suffix_size >= 2 * threshold_pct * size
        )
        .select("bucket")
        .distinct()
    )
    shared = salted_join(
        probe_prefix, index_prefix, ["bucket"], spread_by="set_key", sizes=counts
    )
    return shared.select("node", "n_shingles", "bucket")
