"""From raw documents to a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's input, so losing an executor recomputes at most one stage.

Every stage processes long texts without truncation, passes extra columns through regardless of
their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.llm import line_chunks, mixing, quality, simhash, unigram
from wickcast.llm.joins import unique_column_name
from wickcast.llm.queries import TEXT_SPARK_CONF, load_vocabulary, plan_default_mix
from wickcast.session import (
    create_session,
    output_path,
    set_defaults,
    repartition_if_needed,
)
from wickcast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds for their language and source.

    NULL and empty texts are dropped. A NULL id, language or source is allowed, thresholds are
    inclusive, and duplicate rows are kept or dropped together.
    """
    return quality.filter_passing_documents(docs, quality.evaluate_quality(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become empty as a result.

    Each chunk is kept in the document with the smallest id (NULLs last). NULL, empty and
    single-line texts are unchanged, and identical rows get the same result. ``n_chars`` is updated
    when a text is shortened.
    """
    removed_col = unique_column_name(docs, "removed_chunks")
    cleaned_df = line_chunks.remove_repeated_chunks(docs, count_as=removed_col)
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.expr(f"if({removed_col} = 0, n_chars, length(text))")
        )
    return cleaned_df.filter(f"{removed_col} = 0 OR text != ''").drop(removed_col)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates.

    Documents are linked when their SimHashes over 4-word shingles differ by at most 4 bits. The
    smallest id is kept (NULLs last), with ties broken by row hash. Duplicate rows are kept once.
    All NULL and empty texts form a single component.
    """
    set_defaults(spark, TEXT_SPARK_CONF)
    components = simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return simhash.deduplicate_by_component(docs, components)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source meets its target share of the word count.

    Upsampled documents keep their id. NULL is treated as a separate source, and texts without words
    are dropped. NULL or duplicate ids are allowed, and identical rows get the same number of copies.
    """
    return mixing.apply_mix(docs, plan_default_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids`` and their count, ``n_tokens``.

    Every row is encoded independently, including duplicates. NULL text yields NULL ids, and empty
    text yields an empty array. Existing columns with either name are overwritten.
    """
    set_defaults(spark, TEXT_SPARK_CONF)
    return unigram.tokenize(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes to a new subdirectory named after it, under ``output_dir`` if given and under
    the shared directory otherwise.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_path(spark, output_dir, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, repartition_if_needed(docs, "doc_id"), sf_dir)
        result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the results of the stages")
    options = parser.parse_args()
    run(create_session(), options.data, options.output)
