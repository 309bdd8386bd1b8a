"""Predefined corpus queries over the ``documents`` table, each taking ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.llm import (
    block_names,
    language,
    line_chunks,
    mixing,
    passages,
    quality,
    simhash,
)
from wickcast.llm.unigram import Vocabulary, decode, tokenize
from wickcast.session import set_defaults, repartition_if_needed
from wickcast.sources.tables import read_table

# Default mix: source weights cycle through 5, 2 and 1, the total budget is 1.5 times the corpus
# size, and no source is used more than twice.
WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
PIECE_MODEL = "piece_bpe_32k.model"

# Document rows are large, so use smaller Arrow batches to limit Python worker memory.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning by its first column if it has too few partitions."""
    set_defaults(spark, TEXT_SPARK_CONF)
    df = read_table(spark, data_dir, table_name)
    return repartition_if_needed(df, df.columns[0])


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece vocabulary, defaulting to the model in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder of {PIECE_MODEL}"
        )
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE), MIX_BUDGET, MAX_REPEATS
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores its text."""
    vocabulary = load_vocabulary(model_path)
    decoded = decode(F.col("token_ids"), vocabulary)
    return tokenize(read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        "token_ids",
        "n_tokens",
        decoded.eqNullSafe(F.col("text")).alias("round_trip"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that appear earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(
        read_texts(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to its source's training mix target."""
    return plan_default_mix(read_texts(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return passages.remove_repeated_passages(
        read_texts(spark, data_dir).select("doc_id", "text")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return block_names.find_exact_duplicates(read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the thresholds for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_results = quality.evaluate_quality(read_texts(spark, data_dir))
    return quality_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate cluster."""
    components = simhash.find_near_duplicates(read_texts(spark, data_dir))
    return components.selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id AS kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_texts(spark, data_dir).withColumn("held_out", hash_bucket.eqNullSafe(1))
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")
