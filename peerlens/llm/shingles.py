"""Word shingle sets as 64-bit hashes, min-max hash signatures, and exact pairwise Jaccard comparison within a block."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from peerlens.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    mix64,
)
from peerlens.llm.texts import hash_strings, map_texts, split_words

_TEXT_BYTES_PER_CHUNK = 2**19
_INCIDENCE_CELLS = 2**22
# An odd multiplier: 2 ** 64 divided by the golden ratio.
_WORD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``words`` consecutive words; a shorter
    text yields a single shingle of all its words, and a text without words yields none.
    ``permutations`` and ``miss_rate`` tune LSH banding: the longest band length is used for which a pair exactly at
    the threshold has a false-negative probability (no shared band) of at most ``miss_rate``.
    """

    words: int = 5
    percent: int = 80
    permutations: int = 128
    miss_rate: float = 1e-4
    seed: int = 0

    @property
    def band_length(self) -> int:
        num_hashes = 2 * self.permutations
        threshold = self.percent / 100
        valid_lengths = (
            r
            for r in range(1, num_hashes + 1)
            if (1 - threshold**r) ** (num_hashes // r) <= self.miss_rate
        )
        return max(valid_lengths, default=1)

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted, distinct shingle hashes of the full text."""
        return map_texts(text, self._shingle_lists, "array<long>")

    def summary(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``set_digest``, and ``buckets`` (one LSH bucket per band)."""
        result_type = (
            "struct<n_shingles: long, set_digest: binary, buckets: array<long>>"
        )
        return map_texts(text, self._summaries, result_type, _TEXT_BYTES_PER_CHUNK)

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the signature of each non-empty set: its per-permutation minima, followed by its maxima.

        Both the minimum and the maximum match between two sets with probability equal to their Jaccard similarity, so
        each permutation yields two signature values (Ji et al., "Min-Max Hash for Jaccard Similarity", ICDM 2013).
        """
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        keys = (hashes >> 32).astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1]
        permuted = np.empty_like(keys)
        extrema = np.empty((2, self.permutations, len(counts)), np.uint32)
        for factor, shift, minima, maxima in zip(factors | 1, shifts, *extrema):
            np.add(np.multiply(keys, factor, out=permuted), shift, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extrema.reshape(2 * self.permutations, len(counts)).T

    def alike(self, sets: pa.ListArray) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold. Empty sets never match."""
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        codes = sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = segment_ids(sizes)[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        intersections = np.zeros((len(sets), len(sets)))
        chunk_width = max(min(_INCIDENCE_CELLS // len(sets), is_shared.sum()), 1)
        for start in range(0, is_shared.sum(), chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            incidence = np.zeros((len(sets), chunk_width), np.float32)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += incidence @ incidence.T
        return (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of all texts as one flat array, and the size of each set."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
        padded_offsets = counts_to_offsets(words.counts + self.words)
        padded_hashes = np.zeros(padded_offsets[-1] + self.words, np.uint64)
        padded_hashes[_positions(padded_offsets, words.counts)] = hash_strings(
            words.distinct
        )[words.codes]
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(self.words):
            rolling_hashes *= _WORD_MULTIPLIER
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        hashes = mix64(rolling_hashes[_positions(padded_offsets, counts)])
        set_offsets = counts_to_offsets(counts)
        for start, stop in pairwise(set_offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[set_offsets] = True
        return hashes[is_first[:-1]], segment_sums(is_first[:-1], counts)

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        hashes, counts = self.shingle_sets(texts)
        return to_list_array(hashes.view(np.int64), counts)

    def _summaries(self, texts: pa.Array) -> pa.Array:
        hashes, counts = self.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(counts_to_offsets(counts).tolist())
        ]
        signatures = self.signatures(hashes, counts[counts > 0])
        band_length = self.band_length
        num_bands = signatures.shape[1] // band_length
        buckets = mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(band_length):
            buckets = mix64(
                buckets + signatures[:, row : num_bands * band_length : band_length]
            )
        columns = [
            pa.array(counts),
            pa.array(digests),
            to_list_array(buckets.ravel().view(np.int64), num_bands * (counts > 0)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_digest", "buckets"]
        )


def _positions(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[:-1], counts) + segment_positions(counts)
