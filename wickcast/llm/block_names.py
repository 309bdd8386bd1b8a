"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks and sorted, so that two blocks get the same integer rank
(the ``name`` column) if and only if they are equal. Adjacent ranks are then paired and ranked
again, halving each sequence until one rank remains. Hashes are used only for partitioning, so a
hash collision cannot produce a false duplicate.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickcast.llm.batches import Texts, enumerate_members, split_text_batches
from wickcast.llm.joins import select_id_and_text, salted_join
from wickcast.session import broadcast_if_small, get_target_parallelism, materialize

_DOCUMENT_KEY = ("doc_id", "sha256")
_CONTENT_KEY = ("level", "name")


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space.
    The document with the smallest ``doc_id`` in each duplicate group is kept.

    NULL text is treated as empty. Each doubling of text length adds one ranking level. Rows with
    the same id and text count as one document; rows that share only an id are separate documents.
    A document with a NULL id is kept only if none of its duplicates has an id. Other columns are
    ignored, and empty input produces empty output.
    """
    keyed_df = materialize(assign_content_keys(docs_df, block_bytes))
    groups_df = keyed_df.groupBy(*_CONTENT_KEY).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    keep_id = F.coalesce("first_id", "doc_id")
    return salted_join(
        keyed_df, groups_df.filter("members > 1"), _CONTENT_KEY, "doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def assign_content_keys(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a (``level``, ``name``) key that uniquely identifies its text."""
    values_df = select_id_and_text(docs_df).mapInArrow(
        partial(_split_into_blocks, block_bytes),
        "doc_id long, sha256 binary, length long, place long, value binary",
    )
    level_dfs, max_length = [], 2
    while max_length > 1:
        counts_df = materialize(
            values_df.groupBy(F.xxhash64("value").alias("route")).agg(
                F.count("*").alias("rows"), F.max("length").alias("length")
            )
        )
        total_rows, max_length = (
            n or 0 for n in counts_df.agg(F.sum("rows"), F.max("length")).first()
        )
        ranks_df = _rank_values(values_df, counts_df, total_rows)
        level = F.lit(len(level_dfs)).alias("level")
        level_dfs.append(
            ranks_df.filter("length = 1").select(*_DOCUMENT_KEY, level, "name")
        )
        values_df = _pair_adjacent_ranks(ranks_df.filter("length > 1"))
    return reduce(DataFrame.unionByName, level_dfs).distinct()


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = Texts.of(batch["text"]).single_spaced()
        digests = [
            hashlib.sha256(text).digest() for text in texts.to_arrow().to_pylist()
        ]
        block_counts = np.maximum(1, -(-texts.lengths // block_bytes))
        row_idx, block_idx = enumerate_members(block_counts)
        block_offsets = np.append(
            texts.offsets[row_idx] + block_idx * block_bytes, len(texts.data)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "sha256": pa.array(digests).take(row_idx),
                "length": block_counts[row_idx],
                "place": block_idx,
                "value": Texts(texts.data, block_offsets).to_arrow(),
            }
        )


def _rank_values(
    values_df: DataFrame, counts_df: DataFrame, total_rows: int
) -> DataFrame:
    """Replace each ``value`` with a rank, ``name``: the id of its first row in sorted order.

    A hot value, one with more than a partition's share of the rows, is salted across partitions.
    One representative row per salted group is then shuffled to find the value's minimum rank,
    which is assigned to all of its rows.
    """
    num_partitions = get_target_parallelism(values_df.sparkSession)
    # Fewer than ``num_partitions`` values can be hot, which bounds the broadcast size.
    hot_keys_df = counts_df.filter(
        F.col("rows") > max(1, total_rows / num_partitions)
    ).selectExpr("route", "true AS is_hot")
    salt = F.when(
        F.col("is_hot"), F.pmod(F.xxhash64("doc_id", "place"), F.lit(num_partitions))
    )
    value_window = Window.partitionBy("route", "salt", "value")
    is_representative = F.col("is_hot") & (F.col("name") == F.col("row_no"))
    ranked_df = materialize(
        values_df.withColumn("route", F.xxhash64("value"))
        .join(F.broadcast(hot_keys_df), "route", "left")
        .withColumn("salt", salt)
        .repartition(num_partitions, "route", "salt")
        .sortWithinPartitions("route", "salt", "value")
        .withColumn("row_no", F.monotonically_increasing_id())
        .withColumn("name", F.min("row_no").over(value_window))
        .withColumn("value", F.when(is_representative, F.col("value")))
        .select(*_DOCUMENT_KEY, "length", "place", "name", "value")
    )
    if hot_keys_df.isEmpty():
        return ranked_df.drop("value")
    min_rank = F.min("name").over(Window.partitionBy("value")).alias("shared")
    rank_mapping_df = materialize(
        ranked_df.filter("value IS NOT NULL").select("name", min_rank)
    )
    return ranked_df.join(broadcast_if_small(rank_mapping_df), "name", "left").select(
        *_DOCUMENT_KEY, "length", "place", F.coalesce("shared", "name").alias("name")
    )


def _pair_adjacent_ranks(ranks_df: DataFrame) -> DataFrame:
    """Pair adjacent ranks within each text, padding odd-length sequences with NULL."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return ranks_df.groupBy(
        *_DOCUMENT_KEY,
        F.expr("(length + 1) div 2").alias("length"),
        F.expr("place div 2").alias("place"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))
