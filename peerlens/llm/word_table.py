"""A cache from words to token ids that calls the tokenizer only on cache misses."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from peerlens.llm.arrays import to_list_array
from peerlens.llm.texts import chunk_texts

MAX_TABLE_BYTES = 64 * 2**20

_BYTES_PER_CALL = 2**16


class WordTokenCache:
    """Caches token ids by word. The cache is cleared when it exceeds ``max_bytes``, which affects only performance."""

    def __init__(self, tokenizer_json: str, max_bytes: int = MAX_TABLE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_bytes = max_bytes
        self._forget()

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        requested = words.cast(pa.string()).dictionary_encode()
        # Use the few requested words as the build side, to avoid building a hash table of the entire cache.
        matches = pc.index_in(self._words, requested.dictionary)
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        if len(misses := requested.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            encoded = [
                self._encode(misses[chunk])
                for chunk in chunk_texts(misses, _BYTES_PER_CALL)
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, misses]
            ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices[requested.indices.to_numpy()])

    def _encode(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.int32), counts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
