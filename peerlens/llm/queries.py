"""Predefined ``query(spark, data_dir)`` functions that apply each operator to a whole table, and their settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from peerlens.llm.bpe import WordBpe
from peerlens.llm.corpus import held_out, read_table, get_tokenizer_path
from peerlens.llm.embedding_duplicates import find_near_duplicate_vectors
from peerlens.llm.language import LanguageModel, fit_language_model, identify_languages
from peerlens.llm.minhash import find_near_duplicates
from peerlens.llm.packing import pack_pieces
from peerlens.llm.pieces import tokenize_into_pieces
from peerlens.llm.secret_examples import generate_synthetic_findings
from peerlens.llm.secret_scan import fit_secret_scanner
from peerlens.llm.sharding import assign_shards
from peerlens.llm.shingles import ShingleSimilarity
from peerlens.llm.token_counts import count_tokens
from peerlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from peerlens.llm.unigram import UnigramVocabulary, read_piece_scores

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(words=3, percent=85)
MIN_COSINE = 0.93
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def train_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the corpus, excluding held-out documents."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    predictions = identify_languages(
        read_table(spark, data_dir, "documents"),
        train_corpus_language_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span, score and prediction for each candidate credential, using ``source`` as the document path."""
    return fit_secret_scanner(generate_synthetic_findings(spark)).find(
        read_table(spark, data_dir, "documents"), "source"
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. ``law`` is ``bytes`` (size-balanced) and ``grown_shard`` is null."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, shards=NUM_SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component, and whether it is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with the CRC-32 of its token ids and its position in a training sequence."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and near-duplicate component within its label, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within=["label"]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count, source and language."""
    vocabulary = UnigramVocabulary.of(
        read_piece_scores(get_tokenizer_path(COUNTING_VOCABULARY))
    )
    with_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return with_counts.select("doc_id", "source", "lang", "n_tokens")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = WordBpe(get_tokenizer_path(WORD_TOKENIZER))
    digests = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
    }
    decoded = tokenizer.decode(
        tokenizer.encode(read_table(spark, data_dir, "documents")).withColumns(digests)
    )
    return decoded.select("doc_id", *digests, sha2("text", 256).alias("decoded_sha256"))
