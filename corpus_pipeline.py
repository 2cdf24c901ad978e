"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory, whose tables are used to train
the filters. Every stage except the last preserves its input columns. See the operators' docstrings for how null,
empty and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from peerlens.llm.corpus import read_table
from peerlens.llm.language import filter_languages
from peerlens.llm.minhash import drop_near_duplicates
from peerlens.llm.packing import pack_pieces
from peerlens.llm.queries import (
    SEQUENCE_TOKENS,
    train_corpus_language_model,
    train_corpus_toxicity_model,
    build_training_pieces,
)
from peerlens.llm.secret_examples import generate_synthetic_findings
from peerlens.llm.secret_scan import fit_secret_scanner
from peerlens.llm.shingles import ShingleSimilarity
from peerlens.llm.toxicity import drop_toxic
from peerlens.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the corpus languages. No-op if the corpus has no language labels."""
    model = train_corpus_language_model(spark, sf_dir)
    return filter_languages(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, percent=80))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = fit_secret_scanner(generate_synthetic_findings(spark)).redact(
        docs, "source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", filter_by_language),
    ("minhash_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
