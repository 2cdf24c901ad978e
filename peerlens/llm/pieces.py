"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerlens.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    segment_ids,
    segment_positions,
    segment_sums,
)
from peerlens.llm.texts import (
    Batches,
    map_batches,
    split_before_spaces,
    text_or_empty,
    chunk_texts,
)
from peerlens.llm.word_table import WordTokenCache

_TEXT_BYTES_PER_CHUNK = 2 * 2**20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    Each full text is encoded with a byte-level BPE file from the ``tokenizers`` library, without added tokens, and
    ``eos_id`` is appended; a null or empty text yields only that id. Only documents longer than ``capacity`` are
    split: the first piece holds the remainder and the rest are full. ``ids`` holds little-endian uint32 values,
    the format trainers memory-map. Duplicate rows and rows with a null id are processed like any other.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts, partial(_split_documents, tokenizer_json, capacity, eos_id), schema
    )


def _split_documents(
    tokenizer_json: str, capacity: int, eos_id: int, batches: Batches
) -> Batches:
    token_cache = None
    for batch in batches:
        token_cache = token_cache or WordTokenCache(tokenizer_json)
        for chunk in chunk_texts(batch["text"], _TEXT_BYTES_PER_CHUNK):
            words = split_before_spaces(batch["text"][chunk], punctuation=b".,!?")
            word_ids = token_cache.ids(words.distinct).take(words.codes)
            token_counts = segment_sums(
                word_ids.value_lengths().to_numpy(), words.counts
            )
            ids = np.insert(
                word_ids.flatten().to_numpy().astype("<u4"),
                np.cumsum(token_counts),
                eos_id,
            )

            full_piece_counts, remainders = np.divmod(token_counts, capacity)
            doc_indices = segment_ids(full_piece_counts + 1)
            piece_indices = segment_positions(full_piece_counts + 1)
            end_offsets = remainders[doc_indices] + 1 + capacity * piece_indices
            lengths = np.minimum(end_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8), ids.itemsize * counts_to_offsets(lengths)
                    ),
                }
            )
