"""Language identification with a byte-level convolutional network applied to every window of a text."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_like,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from peerlens.frames import collect_bounded
from peerlens.llm.arrays import get_string_buffers, segment_ids, segment_positions
from peerlens.llm.byte_network import ByteNetwork, extract_windows, train_network
from peerlens.llm.texts import SPACE, is_ascii_letter, map_texts

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 1000

_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the network that classifies them. ``network`` is None if there are no labels."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the mean probability of that language over all windows.

        Windows are weighted by their number of letter bytes, and ties are broken alphabetically. Returns
        ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        No shuffle is needed, and texts are never truncated.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        prediction = map_texts(
            text, self._predict, "struct<lang_pred: string, score: double>"
        )
        return when(_has_letter(text), prediction).otherwise(unknown)

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(pc.utf8_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        row_indices = segment_ids(window_counts)
        starts = offsets[row_indices] + WINDOW_BYTES * segment_positions(window_counts)
        windows = extract_windows(
            _mask_non_letters(data),
            starts,
            offsets[row_indices + 1] - starts,
            WINDOW_BYTES,
        )
        letter_bytes = np.count_nonzero(windows != SPACE, axis=1)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_probs,
            row_indices,
            self.network.probabilities(windows) * letter_bytes[:, None],
        )
        scores = (
            weighted_probs.max(axis=1) / np.maximum(weighted_probs.sum(axis=1), 1e-9)
        ).round(6)
        predicted_languages = pa.array(self.languages).take(
            weighted_probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    *,
    max_documents: int = 8000,
    windows_per_document: int = 8,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Samples at most ``max_documents`` by a hash of ``doc_id``, stratified with an equal quota per language.
    Each document contributes up to ``windows_per_document`` windows, evenly spaced over its full text.
    The model does not depend on the order or partitioning of the rows.
    """
    labelled = documents.filter(col("lang").isNotNull())
    counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    if not counts:
        return LanguageModel()
    sample_fractions = map_from_arrays(
        lit([lang for lang, _ in counts]),
        lit([max_documents / len(counts) / count for _, count in counts]),
    )
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    sample = (
        labelled.filter(
            (sample_key < sample_fractions[col("lang")]) & _has_letter("text")
        )
        .select(
            sample_key.alias("draw"),
            "lang",
            lower("text").cast("binary").alias("bytes"),
        )
        .select(
            "draw",
            "lang",
            _strided_windows(col("bytes"), windows_per_document).alias("windows"),
        )
        .orderBy("draw", "lang", "windows")
        .limit(max_documents)
        .collect()
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique(
        [row.lang for row in sample for _ in row.windows], return_inverse=True
    )
    data, offsets = get_string_buffers(
        pa.array([window for row in sample for window in row.windows], pa.binary())
    )
    windows = extract_windows(
        _mask_non_letters(data), offsets[:-1], np.diff(offsets), WINDOW_BYTES
    )
    network = train_network(
        windows, labels, widths=widths, filters_per_width=filters_per_width, steps=steps
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null ids; see ``identify``."""
    return documents.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null, empty or have no letters are dropped.
    Matching rows are returned unchanged, including duplicates, and empty input returns an empty DataFrame.
    """
    prediction = model.identify("text")
    allowed_languages = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _mask_non_letters(data: np.ndarray) -> np.ndarray:
    """Replace ASCII digits and symbols with spaces, since they reflect page layout more than language."""
    return np.where(is_ascii_letter(data) | (data >= 0x80), data, SPACE)


def _strided_windows(data: Column, max_windows: int) -> Column:
    stride = greatest(lit(WINDOW_BYTES), ceil(length(data) / max_windows)).cast("int")
    return transform(
        sequence(lit(1), length(data), stride),
        lambda start: substring(data, start, WINDOW_BYTES),
    )
