"""Count tokens with a unigram vocabulary without materializing the tokens."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, octet_length, when

from peerlens.llm.arrays import segment_sums
from peerlens.llm.texts import map_texts, split_before_spaces
from peerlens.llm.unigram import UnigramVocabulary

TRIE_TEXT_BYTES = 8 * 2**20


def token_count(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Return the number of tokens in the most likely segmentation of the full text, or 0 if it is null or empty.

    As in SentencePiece, a space is prepended to the text, and a pre-token is a word with its leading spaces.
    Ties go to the segmentation with the fewest tokens. Each task builds one trie of distinct pre-tokens
    per ``TRIE_TEXT_BYTES`` of input text, so memory is bounded and no shuffle is needed.
    """
    prefixed_text = when(octet_length(text) > 0, concat(lit(" "), text))
    return map_texts(
        prefixed_text, partial(_count_text_tokens, vocabulary), "long", TRIE_TEXT_BYTES
    )


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace ``n_tokens`` on every row, including duplicates and rows with a null id. See ``token_count``."""
    return documents.withColumn("n_tokens", token_count("text", vocabulary))


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``n_documents`` and ``n_tokens`` by ``keys``. Null keys are grouped like any other value."""
    return token_counts.groupBy(*keys).agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def _count_text_tokens(vocabulary: UnigramVocabulary, texts: pa.Array) -> pa.Array:
    words = split_before_spaces(texts)
    return pa.array(
        segment_sums(vocabulary.count_tokens(words.distinct)[words.codes], words.counts)
    )
