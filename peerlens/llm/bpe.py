"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join with the vocabulary.

Supports tokenizers that use an end-of-word suffix and drop whitespace, so a word's token ids do not depend on its
context. Spark splits the texts into words. Each *block* of documents is then dictionary-encoded and sends its
distinct words, in one *request* per hash bucket, to the task that owns the bucket. That task tokenizes each word
once for the whole corpus. Its *responses* are joined back to their block and reassembled by word position.

Each word is shuffled once per block, so frequent words cause no skew. Requests and positions are stored as
compressed arrays, because shuffling one row per word would take several times the size of the corpus.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline_outer,
    lit,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import from_arrow_schema

from peerlens.frames import create_local_df, get_parallelism
from peerlens.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    to_binary_array,
    get_string_buffers,
    chunk_by_size,
    segment_sums,
)
from peerlens.llm.texts import Batches, hash_strings, map_batches, text_or_empty
from peerlens.llm.word_table import WordTokenCache
from peerlens.schemas import INT, STRING, struct
from peerlens.storage.scratch import materialize

BLOCK_WORDS = 6_000_000

# Excludes the dotted capital I (U+0130), whose lowercase form ends in a combining mark rather than a letter.
_LATIN = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
# Split on ASCII whitespace, and separate Latin words from trailing punctuation as the tokenizer would.
_WORD = rf"{_LATIN}++(?:(?![.,;:!?])\S++)?|\S++"
_WORDS_PER_CHUNK = 2**16
_REQUEST_BYTES_PER_CHUNK = 2**21
# Block id offset between consecutive partitions. It is prime so that their blocks are assigned to different tasks.
_PARTITION_STRIDE = 2**32 + 61

_BLOCK_COLUMNS = {
    "doc_ids": pa.list_(pa.int64()),
    "word_counts": pa.binary(),
    "word_buckets": pa.binary(),
    "positions": pa.binary(),
}
_REQUEST_COLUMNS = {
    "bucket": pa.int32(),
    "word_lengths": pa.binary(),
    "word_bytes": pa.binary(),
}
_SPLIT_SCHEMA = pa.schema({"block": pa.int64(), **_BLOCK_COLUMNS, **_REQUEST_COLUMNS})
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)


class WordBpe:
    """Distributed BPE tokenizer loaded from a ``tokenizers`` file with an end-of-word suffix and no decoder."""

    def __init__(self, tokenizer_path: str | Path):
        self._json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        if not config["model"].get("end_of_word_suffix") or config["decoder"]:
            raise ValueError(
                f"{tokenizer_path} is not a word-end BPE tokenizer without a decoder"
            )
        self._lower_cases = "Lowercase" in json.dumps(config["normalizer"])
        self._pieces = {
            token_id: piece for piece, token_id in config["model"]["vocab"].items()
        }
        self._pieces |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }

    def encode(self, docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
        """Tokenize documents, returning ``doc_id`` and ``ids`` for every row, including duplicates and null ids.

        The token ids match the library's output for the full text without added tokens, truncation or padding.
        Null, empty and blank texts produce no tokens. Words are hashed into one bucket per shuffle partition.
        """
        buckets = get_parallelism(docs.sparkSession)
        words = regexp_extract_all(text_or_empty("text"), lit(_WORD), 0)
        split_df = docs.select(col("doc_id").cast("long"), words.alias("words"))
        split_fn = partial(_split_into_blocks, buckets, block_words, self._lower_cases)
        split_df = materialize(
            map_batches(split_df, split_fn, from_arrow_schema(_SPLIT_SCHEMA)),
            "word-blocks",
        )

        requests_df = (
            split_df.where("bucket IS NOT NULL")
            .select("block", *_REQUEST_COLUMNS)
            .repartitionById(buckets, "bucket")
        )
        responses_df = map_batches(
            requests_df,
            partial(_tokenize_requests, self._json),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
        responses_by_block = _repartition_round_robin(responses_df, buckets).groupBy(
            "task", "block"
        )
        responses_by_block = responses_by_block.agg(
            collect_list(F.struct("bucket", "id_counts", "ids")).alias("answers")
        )
        blocks_df = _repartition_round_robin(
            split_df.where("bucket IS NULL").select("block", *_BLOCK_COLUMNS), buckets
        )
        joined_df = blocks_df.join(
            responses_by_block.hint("merge"), ["task", "block"], "left"
        )
        return map_batches(
            joined_df, _assemble_token_ids, "doc_id long, ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace each row's ``ids`` with ``text``: the space-separated tokens, including special tokens.

        The lookup table is bounded by the vocabulary size, so it is broadcast. The join then preserves the
        partitioning and order of the tokens, so documents are reassembled without a shuffle.
        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        vocab_df = create_local_df(
            encoded_df.sparkSession,
            list(self._pieces.items()),
            struct(id=INT, piece=STRING),
        )
        # Attach the document's other columns to its first token only.
        row = array(F.struct("*").dropFields("ids", "text")).alias("row")
        tokens_df = encoded_df.select(
            inline_outer(arrays_zip(row, coalesce("ids", array()))).alias("row", "id")
        )
        joined_df = tokens_df.join(broadcast(vocab_df), "id", "left").select(
            "row", col("piece").alias("text")
        )
        return joined_df.mapInArrow(_reassemble_documents, joined_df.schema).select(
            "row.*", "text"
        )


def _repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Assign blocks to ``task`` partitions round-robin. Blocks are few and large, so hashing would cause skew."""
    return df.withColumn(
        "task", (col("block") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")


def _split_into_blocks(
    buckets: int, block_words: int, fold_case: bool, batches: Batches
) -> Batches:
    blocks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(batch["words"].value_lengths(), block_words)
    )
    for block_id, docs in enumerate(
        blocks, TaskContext.get().partitionId() * _PARTITION_STRIDE
    ):
        rows = [
            row | {"block": block_id} for row in _split_block(docs, buckets, fold_case)
        ]
        yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)


def _dictionary_encode_words(words: pa.Array, fold_case: bool) -> pa.DictionaryArray:
    """Dictionary-encode words. For a lowercasing tokenizer, merge all-Latin words that differ only in ASCII case."""
    encoded = words.dictionary_encode()
    if not fold_case:
        return encoded
    is_latin = pc.match_substring_regex(encoded.dictionary, f"^{_LATIN}+$")
    lowercased = pc.if_else(
        is_latin, pc.ascii_lower(encoded.dictionary), encoded.dictionary
    )
    return lowercased.dictionary_encode().take(encoded.indices)


def _split_block(docs: pa.RecordBatch, buckets: int, fold_case: bool) -> Iterator[dict]:
    """Yield the block row, then its request rows. Frequent words get low indices so the positions compress well."""
    encoded = _dictionary_encode_words(docs["words"].flatten(), fold_case)
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    words = encoded.dictionary.take(frequency_order)
    word_buckets = (hash_strings(words) % buckets).astype(np.int32)
    yield {
        "doc_ids": docs["doc_id"].to_pylist(),
        "word_counts": _encode_varints(docs["words"].value_lengths()),
        "word_buckets": _encode_varints(word_buckets),
        "positions": _encode_varints(
            pa.array(np.argsort(frequency_order), pa.int32()).take(encoded.indices)
        ),
    }
    data, offsets = get_string_buffers(
        words.take(np.argsort(word_buckets, kind="stable"))
    )
    for bucket, (start, stop) in enumerate(
        pairwise(counts_to_offsets(np.bincount(word_buckets)).tolist())
    ):
        if stop > start:
            word_bytes = zstandard.compress(data[offsets[start] : offsets[stop]])
            yield {
                "bucket": bucket,
                "word_lengths": _encode_varints(np.diff(offsets[start : stop + 1])),
                "word_bytes": word_bytes,
            }


def _tokenize_requests(tokenizer_json: str, batches: Batches) -> Batches:
    token_cache = None
    for batch in batches:
        token_cache = token_cache or WordTokenCache(tokenizer_json)
        for chunk in chunk_by_size(
            pc.binary_length(batch["word_bytes"]).to_numpy(), _REQUEST_BYTES_PER_CHUNK
        ):
            requests = batch[chunk].to_pylist()
            word_lengths = [
                _decode_varints(request["word_lengths"]) for request in requests
            ]
            data = np.frombuffer(
                b"".join(
                    zstandard.decompress(request["word_bytes"]) for request in requests
                ),
                np.uint8,
            )
            ids = token_cache.ids(
                to_binary_array(
                    data, counts_to_offsets(np.concatenate(word_lengths))
                ).view(pa.string())
            )
            for request, (start, stop) in zip(
                requests,
                pairwise(
                    counts_to_offsets(
                        [len(lengths) for lengths in word_lengths]
                    ).tolist()
                ),
            ):
                request |= {
                    "id_counts": _encode_varints(ids[start:stop].value_lengths()),
                    "ids": _encode_varints(ids[start:stop].flatten()),
                }
            yield pa.RecordBatch.from_pylist(requests, _RESPONSE_SCHEMA)


def _assemble_token_ids(batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            block = batch.slice(row_index, 1).to_pylist()[0]
            responses = sorted(
                block["answers"] or [], key=lambda response: response["bucket"]
            )
            ids, id_counts = (
                np.concatenate(
                    [
                        np.zeros(0, np.int32),
                        *(_decode_varints(response[field]) for response in responses),
                    ]
                )
                for field in ("ids", "id_counts")
            )
            request_order = np.argsort(
                _decode_varints(block["word_buckets"]), kind="stable"
            )
            ids_by_word = to_list_array(ids, id_counts).take(np.argsort(request_order))
            word_counts = _decode_varints(block["word_counts"])
            positions = to_list_array(_decode_varints(block["positions"]), word_counts)
            for chunk in chunk_by_size(word_counts, _WORDS_PER_CHUNK):
                ids_by_position = ids_by_word.take(positions[chunk].flatten())
                token_counts = segment_sums(
                    ids_by_position.value_lengths().to_numpy(), word_counts[chunk]
                )
                doc_ids = pa.array(block["doc_ids"][chunk], pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": to_list_array(ids_by_position.flatten(), token_counts),
                    }
                )


def _reassemble_documents(batches: Batches) -> Batches:
    """Rebuild documents from token rows, buffering each batch's last document as it may continue in the next."""
    pending = []
    for batch in batches:
        if len(starts := _document_starts(batch)):
            yield _concatenate(pa.concat_batches([*pending, batch[: starts[-1]]]))
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _concatenate(pa.concat_batches(pending))


def _document_starts(tokens: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(tokens["row"].is_valid())


def _concatenate(tokens: pa.RecordBatch) -> pa.RecordBatch:
    starts = _document_starts(tokens)
    token_counts = segment_sums(
        np.asarray(tokens["text"].is_valid()), np.diff(starts, append=len(tokens))
    )
    texts = pc.binary_join(to_list_array(tokens["text"].drop_null(), token_counts), " ")
    return pa.record_batch({"row": tokens["row"].take(starts), "text": texts})


def _encode_varints(values: np.ndarray | pa.Array) -> bytes:
    """Encode non-negative integers as varints (seven bits per byte) and compress them.

    The layout is the value count followed by byte planes: all first bytes, then all second bytes, and so on.
    """
    remaining = np.asarray(values)
    planes = [len(remaining).to_bytes(4)]
    while len(remaining):
        has_more = remaining > 0x7F
        planes.append(
            (remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7).tobytes()
        )
        remaining = remaining[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def _decode_varints(compressed: bytes) -> np.ndarray:
    data = zstandard.decompress(compressed)
    count = int.from_bytes(data[:4])
    remaining = np.frombuffer(data, np.uint8)[4:]
    planes = []
    while count:
        planes.append(remaining[:count])
        count, remaining = np.count_nonzero(remaining[:count] > 0x7F), remaining[count:]
    values = np.zeros(0, np.int32)
    for plane in reversed(planes):
        values, high_bits = (plane & 0x7F).astype(np.int32), values
        values[plane > 0x7F] |= high_bits << 7
    return values
