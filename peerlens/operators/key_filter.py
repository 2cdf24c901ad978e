"""Use a Bloom filter to separate the rows that cannot match a join, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words. With ten million keys, the false positive rate is about one in seven.
_WORDS = 2**20


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows whose join key may be in ``lookup`` and rows whose key definitely is not.

    Each lookup key sets one bit in a Bloom filter of bounded size, which can be broadcast when the keys cannot.
    Hash collisions cause false positives, so candidates still need the exact join.
    """
    key_hash = xxhash64(
        *[col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    word_index = pmod(shiftright(key_hash, 6), lit(_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )
