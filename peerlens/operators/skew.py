"""Salted joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from peerlens.frames import get_parallelism
from peerlens.functions.literals import literal

_PARTS_PER_TASK = 4
_SMALLEST_PART = 128


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``keys``, salting hot keys to distribute their rows across tasks.

    A hot key's left rows are salted with a hash of ``spread_by``, and its right rows are replicated for each
    salt. ``sizes`` optionally gives a precomputed row ``count`` per key; infrequent keys may be omitted.
    Only the most frequent keys, a few per task, are collected and broadcast. The rest are too small to cause skew.
    """
    spark, keys = left_df.sparkSession, list(keys)
    key_hash = xxhash64(
        *[col(key).cast(left_df.schema[key].dataType.simpleString()) for key in keys]
    )
    salt_counts = _compute_salt_counts(
        left_df.groupBy(keys).count() if sizes is None else sizes, key_hash
    )
    if not salt_counts:
        return left_df.join(right_df, keys, how)
    hot_keys_df = spark.range(1, numPartitions=1).select(
        inline(literal(salt_counts, "array<struct<_key: long, _parts: int>>"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col("_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

    num_salts = coalesce("_parts", lit(1))
    salted_df = add_salt(left_df, pmod(F.hash(spread_by), num_salts))
    replicated_df = add_salt(right_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(sizes: DataFrame, key_hash: Column) -> list[dict[str, int]]:
    num_buckets = _PARTS_PER_TASK * get_parallelism(sizes.sparkSession)
    candidates_df = sizes.filter(col("count") > _SMALLEST_PART).select(
        key_hash, "count"
    )
    key_counts = dict(candidates_df.orderBy(desc("count")).limit(num_buckets).collect())
    bucket_size = max(_SMALLEST_PART, sum(key_counts.values()) / num_buckets)
    return [
        {"_key": key, "_parts": math.ceil(count / bucket_size)}
        for key, count in key_counts.items()
        if count > bucket_size
    ]
