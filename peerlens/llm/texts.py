"""Arrow text utilities for applying kernels in size-bounded chunks and splitting texts into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from peerlens.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    get_string_buffers,
    segment_positions,
    chunk_by_size,
    segment_sums,
    mix64,
)

CHUNK_BYTES = 2**20
SPACE = ord(" ")

_ROW_OVERHEAD = 64
_BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

Batches = Iterator[pa.RecordBatch]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, the code of each occurrence, and the word count of each text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``chunk_bytes`` each, to bound a kernel's working memory."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD, chunk_bytes
    )


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. The kernel never receives nulls or an empty batch."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [kernel(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        _release_memory()
        return pa.concat_arrays(results)

    return apply_in_chunks(text_or_empty(text))


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` and release unused memory afterwards, for kernels that allocate large buffers."""

    def run_and_release(batches: Batches) -> Batches:
        yield from kernel(batches)
        _release_memory()

    return df.mapInArrow(run_and_release, schema)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.dictionary_encode()
    counts = segment_sums(is_word, split.value_lengths().to_numpy())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)


def split_before_spaces(texts: pa.Array, punctuation: bytes = b"") -> EncodedWords:
    """Split texts before each space that follows a non-whitespace character, preserving every byte.

    Each word keeps its leading whitespace. Space-preserving tokenizers never merge across these boundaries.
    Characters in ``punctuation`` are also split from a preceding ASCII letter, which leaves fewer distinct words.
    """
    data, offsets = get_string_buffers(texts)
    space_indices = np.flatnonzero(data == SPACE)
    prev1, prev2, prev3 = (
        data[np.maximum(space_indices - lag, 0)] for lag in (1, 2, 3)
    )
    # In UTF-8, every non-ASCII whitespace character has a lead byte of C2 or E1 to E3.
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[(prev1 > SPACE) & ~maybe_unicode_space]] = True
    for mark in punctuation:
        mark_indices = np.flatnonzero(data == mark)
        is_boundary[mark_indices[is_ascii_letter(data[mark_indices - 1])]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return EncodedWords(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a uint64 by summing its 8-byte blocks, each mixed with its position."""
    data, offsets = get_string_buffers(strings)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    block_counts = np.maximum(-(-np.diff(offsets) // 8), 1)
    bytes_left = np.repeat(np.diff(offsets), block_counts) - 8 * segment_positions(
        block_counts
    )
    blocks = uint64_windows[
        np.repeat(offsets[1:], block_counts) - bytes_left
    ] & _BYTE_PREFIX_MASKS.take(bytes_left, mode="clip")
    return np.add.reduceat(
        mix64(mix64(blocks) + bytes_left.view(np.uint64)),
        counts_to_offsets(block_counts)[:-1],
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and the Arrow and NumPy allocators would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
