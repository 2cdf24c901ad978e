"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from peerlens.frames import union_all
from peerlens.llm.arrays import segment_ids, mix64
from peerlens.llm.ftrl import Example, Ftrl, sigmoid
from peerlens.llm.texts import (
    Batches,
    hash_strings,
    map_batches,
    map_texts,
    split_words,
    text_or_empty,
    chunk_texts,
)
from peerlens.storage.scratch import materialize, scoped_scratch

THRESHOLD = 0.3
HASH_BITS = 22

# Word prefixes of these lengths are added as extra unigrams, so that inflected forms share a weight.
STEM_LENGTHS = (5, 7)
# Word distances for pair features: bigrams and 1-skip bigrams.
PAIR_DISTANCES = (1, 2)
# Above this word count, feature values scale with 1 / sqrt(length) so spurious matches don't accumulate in long texts.
LENGTH_NORM_WORDS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing only nonzero weights: at most ``2 ** HASH_BITS``, and usually a few hundred."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or wordless text is scored by the intercept only."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        feature_mask = np.zeros(2**HASH_BITS, bool)
        feature_mask[self.features] = True
        text_indices, features, values = _extract_sparse_features(texts, feature_mask)
        terms = self.weights[np.searchsorted(self.features, features)] * values
        return pa.array(
            sigmoid(np.bincount(text_indices, terms, len(texts)) + self.intercept)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents_per_class: int = 6000,
    max_text_bytes: int = 40 * 2**20,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit a model that predicts the ``toxic`` label (0 or 1; nulls are ignored) from ``text``, joined on ``doc_id``.

    Training uses a stratified sample selected by a hash of ``doc_id``: at most ``max_documents_per_class`` per label,
    limited to the whole texts that fit in ``max_text_bytes``. Importance weights restore the true class ratio.
    A document with conflicting labels is treated as toxic. With no training examples, every text scores about 0.01.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scoped_scratch(documents.sparkSession):
        valid_labels = materialize(valid_labels, "labels")
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        sample_counts = {
            label: min(count, max_documents_per_class)
            for label, count in class_counts.items()
        }
        sample_fraction = sum(sample_counts.values()) / max(
            sum(class_counts.values()), 1
        )
        class_weights = {
            label: sample_fraction * class_counts[label] / sample_counts[label]
            for label in class_counts
        }

        def fit(batches: Batches) -> Batches:
            weights, intercept = learner.fit(
                list(_iter_examples(batches, class_weights, max_text_bytes)),
                2**HASH_BITS,
            )
            features = np.flatnonzero(weights)
            yield pa.record_batch(
                {
                    "features": [features],
                    "weights": [weights[features]],
                    "intercept": [intercept],
                }
            )

        sample = _sample_labelled_texts(
            documents, valid_labels, max_documents_per_class
        )
        model_rows = map_batches(
            sample, fit, "features array<long>, weights array<float>, intercept double"
        ).collect()
    features, weights, intercept = (
        model_rows[0] if model_rows else ([], [], learner.fit([], 0)[1])
    )
    return ToxicityModel(np.array(features, np.int64), np.array(weights), intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``), keeping duplicates and null ids."""
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Duplicate rows are all kept or all dropped."""
    return documents.filter(model.score("text") < threshold)


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample labelled texts into a single partition in deterministic order.

    Only the sampled labels are broadcast, and only their texts are shuffled.
    """
    sampled_labels = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = texts.select(
        xxhash64("doc_id", "text").alias("turn"),
        text_or_empty("text").alias("text"),
        "toxic",
    )
    return sample.distinct().repartition(1).sortWithinPartitions("turn")


def _iter_examples(
    batches: Batches, class_weights: Mapping[int, float], byte_budget: int
) -> Iterator[Example]:
    """Yield one training example per text, skipping texts that exceed the remaining ``byte_budget``."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            texts = batch["text"][chunk]
            labels = batch["toxic"][chunk].to_pylist()
            text_indices, features, values = _extract_sparse_features(texts)
            feature_spans = pairwise(
                np.searchsorted(text_indices, range(len(texts) + 1))
            )
            for size, label, (start, stop) in zip(
                pc.binary_length(texts).to_pylist(), labels, feature_spans
            ):
                if size <= byte_budget:
                    byte_budget -= size
                    yield Example(
                        features[start:stop].copy(),
                        values[start:stop].copy(),
                        label,
                        class_weights[label],
                    )


def _extract_sparse_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features as COO arrays (text index, feature, value), sorted by text and feature."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    text_indices = segment_ids(words.counts)
    hashes = hash_strings(words.distinct)[words.codes]
    ngrams = [(text_indices, hashes)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        stem_hashes = mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
        has_suffix = (pc.utf8_length(words.distinct).to_numpy() > length)[words.codes]
        ngrams.append((text_indices[has_suffix], stem_hashes[words.codes[has_suffix]]))
    for distance in PAIR_DISTANCES:
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        pair_hashes = mix64(hashes[:-distance] * (2 * distance + 1) + hashes[distance:])
        ngrams.append(
            (text_indices[distance:][in_same_text], pair_hashes[in_same_text])
        )

    packed_keys = []
    for ngram_text_indices, ngram_hashes in ngrams:
        features = (ngram_hashes >> (64 - HASH_BITS)).view(np.int64)
        selected = slice(None) if feature_mask is None else feature_mask[features]
        packed_keys.append(
            ngram_text_indices[selected] << HASH_BITS | features[selected]
        )
    packed_keys, term_counts = np.unique(
        np.concatenate(packed_keys), return_counts=True
    )
    text_indices = packed_keys >> HASH_BITS
    values = np.sqrt(
        term_counts
        * LENGTH_NORM_WORDS
        / np.maximum(words.counts, LENGTH_NORM_WORDS)[text_indices]
    )
    return (
        text_indices,
        (packed_keys % 2**HASH_BITS).astype(np.int32),
        values.astype(np.float32),
    )
