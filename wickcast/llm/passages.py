"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. *Seeds* are minimizers: word k-mers with the minimum hash in a window, so identical text
   produces identical seeds.
2. An *anchor* links each occurrence of a shared seed to its first occurrence. A passage in a million
   documents thus yields a million anchors per seed instead of a quadratic number.
3. A document's anchors are chained per source, and the words around each chain are aligned.
   An alignment that reaches the edge of its context is retried with a wider margin until complete.
4. The first document containing a seed may have only a fragment of what two later documents share.
   Any word n-gram that could be a duplicate but differs from its source is therefore matched by
   its own hash, so no exact duplicate is missed.
5. To find near-duplicates masked by such fragments, seeds that are one passage length apart and
   have inconsistent anchors are *paired*. No fragment contains both, so the first document
   containing the pair is chained and aligned as well.
6. Dense edits can break all those seeds, but must leave some shorter n-grams intact. *Every* n-gram
   of that length is also anchored, and aligned wherever enough are shared to form a passage.

The search does not shuffle text: alignment reads a 16-bit signature per word.
"""

import gc
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import eq, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickcast.llm.batches import (
    Texts,
    enumerate_members,
    lengths_to_offsets,
    slice_rows_by_size,
    split_text_batches,
)
from wickcast.llm.chaining import (
    AlignmentCoroutine,
    Alignment,
    Match,
    TextBounds,
    align_matches,
    run_alignments_batched,
    chain_matches,
    chain_passages,
)
from wickcast.llm.joins import select_id_and_text
from wickcast.llm.piles import (
    HASH_BASE,
    SEED_DTYPE,
    build_bucketed_anchors,
    map_anchor_buckets,
    choose_bucket_count,
)
from wickcast.session import (
    broadcast_if_small,
    get_target_parallelism,
    materialize,
    session_defaults,
)

_BLOCK_WORDS = 64
# Factor by which the margin grows on each retry of an unfinished alignment.
_MARGIN_GROWTH = 8

# Each search phase ends in a checkpoint. This setting deletes its shuffle files immediately
# instead of at a later garbage collection, so executors only need disk space for one phase.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Every word has a short seed, so they are split into this many shards, anchored one per phase.
_SHORT_SEED_SHARDS = 3
# Number of documents whose anchors a task chains per batch.
_CHAIN_BATCH_SIZE = 128
# Number of matches a task aligns per batch.
_ALIGN_BATCH_SIZE = 2**16
# Chain kinds. A _LONE row is not one chain: it groups short single-match chains that need the
# same blocks. Text that repeats a single word produces such a match at every position.
_KINDS = _DIRECT, _PAIRED, _SHORT, _LONE = range(4)

_SPAN_TYPE = pa.struct(dict.fromkeys(Alignment._fields, pa.int32()))
# Each match stores the Match fields, followed by the range of n-gram start positions to verify.
_CHAIN_TYPE = pa.struct(
    {"source_id": pa.int64(), "matches": pa.list_(pa.list_(pa.int32()))}
)
_EXTRA_SEED_FIELDS = {"seed": pa.list_(pa.int64()), "start": pa.list_(pa.int32())}
_CHAINS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "chains": pa.list_(_CHAIN_TYPE), **_EXTRA_SEED_FIELDS}
)
_SHORT_CHAINS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *_CHAIN_TYPE, ("kind", pa.int32())]
)
_PASSAGES_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("source_id", pa.int64()), *_SPAN_TYPE]
)
_ALIGNMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        **_EXTRA_SEED_FIELDS,
        "unfinished": pa.list_(_CHAIN_TYPE["matches"].type),
        "margin": pa.int64(),
    }
)


class PassageSearchConfig(NamedTuple):
    """Search settings. A passage has at least ``min_words`` words and an edit rate of at most ``1 - similarity``.

    Every passage shares an n-gram of ``short_seed_words`` with its source, and all such n-grams are seeds.
    ``seed_words`` and ``window`` configure the longer seeds, which match fewer unrelated documents.
    """

    min_words: int = 50
    similarity: float = 0.8
    seed_words: int = 8
    window: int = 18
    gap_cost: float = 0.1

    @property
    def edit_cost(self) -> float:
        """Number of passage words required per allowed edit."""
        return round(1 / (1 - self.similarity), 9)

    @property
    def short_seed_words(self) -> int:
        """Number of consecutive unedited words guaranteed in a passage, regardless of edit positions."""
        lengths = range(self.min_words, 2 * self.min_words)
        return min(
            num_words // (int(num_words / self.edit_cost) + 1) for num_words in lengths
        )


def remove_repeated_passages(
    docs_df: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return every row of ``docs_df``, removing from ``text`` the passages found in earlier documents.

    Adds ``passages``, the results of ``find_passages``, and ``removed_words``, which counts
    overlapping words once. Earlier means a smaller ``doc_id``; repeats within a document are kept.

    NULL and empty texts are unchanged, long texts are searched in full, and a complete duplicate
    becomes empty. Rows with a NULL id are not searched. Rows with the same id and text count as one
    document; if an id has different texts, only the minimum is searched and the rest are unchanged.
    Existing columns with the two output names are overwritten and all others pass through. Empty
    input produces empty output.
    """

    @F.arrow_udf("text string, removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(pc.binary_length(texts))
        return pa.concat_arrays(
            [_remove_word_spans(texts[rows], spans[rows]) for rows in slices]
        )

    with session_defaults(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_ids_df = _find_duplicate_ids(docs_df)
        spans_df = _search_passages(docs_df, duplicate_ids_df, search)
    sorted_passages = F.sort_array(
        F.collect_list(F.struct(*Alignment._fields, "source_id"))
    )
    passages_df = spans_df.groupBy("doc_id").agg(sorted_passages.alias("passages"))
    row_passages = F.when(
        F.expr("chosen IS NULL OR chosen = xxhash64(row.text)"), F.col("passages")
    )
    affected_text = F.when(F.size("passages") > 0, F.col("row.text"))
    updated_row = (
        F.col("row")
        .withField("text", F.expr("if(size(passages) > 0, cut.text, row.text)"))
        .withField("removed_words", F.col("cut.removed"))
        .withField("passages", F.col("passages"))
    )
    return (
        docs_df.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(duplicate_ids_df, "doc_id", "left")
        .join(passages_df, "doc_id", "left")
        .withColumn("passages", F.coalesce(row_passages, F.array()))
        .withColumn("cut", remove_spans_udf(affected_text, "passages"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_passages(
    docs_df: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that duplicates a passage in an earlier ``source_id``.

    Each row has zero-based, half-open word ranges for both documents and the number of ``edits``
    between them. Passages may overlap, but none is contained in another.
    """
    with session_defaults(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _search_passages(docs_df, _find_duplicate_ids(docs_df), search)


def _find_duplicate_ids(docs_df: DataFrame) -> DataFrame:
    """Return each duplicate id with the hash of its ``chosen`` (minimum) text."""
    texts_df = select_id_and_text(docs_df)
    duplicate_ids_df = materialize(
        texts_df.groupBy("doc_id").count().where("count > 1").drop("count")
    )
    chosen_df = (
        texts_df.join(broadcast_if_small(duplicate_ids_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.xxhash64(F.min("text")).alias("chosen"))
    )
    return broadcast_if_small(materialize(chosen_df))


def _search_passages(
    docs_df: DataFrame, duplicate_ids_df: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    if (
        not 0 < search.similarity < 1
        or search.seed_words + search.window - 1 > search.min_words
    ):
        raise ValueError(
            "similarity must lie between 0 and 1, and a passage must hold a window"
        )
    texts_df = (
        select_id_and_text(docs_df)
        .join(duplicate_ids_df, "doc_id", "left")
        .where("doc_id IS NOT NULL AND (chosen IS NULL OR chosen = xxhash64(text))")
        .drop("chosen")
    )
    num_buckets = choose_bucket_count(texts_df)
    aligned_df = _align_until_complete(
        materialize(_build_chains(texts_df, search, num_buckets)), texts_df, search
    )
    passages_df = aligned_df.select(
        "doc_id", "source_id", F.inline("spans")
    ).unionByName(_find_verbatim_passages(aligned_df, search.min_words, num_buckets))
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(
            "start", F.desc("end"), "edits", "source_id", "source_start", "source_end"
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        passages_df.withColumn("covered", F.max("end").over(preceding_window))
        .where("covered IS NULL OR end > covered")
        .drop("covered")
    )


def _anchor(seeds: DataFrame) -> DataFrame:
    """Join later occurrences of each seed shared across documents to its first occurrence.

    Both sides of the join are plain shuffles, so adaptive query execution can split partitions
    skewed by a very frequent seed.
    """
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
    shared_seeds_df = materialize(
        seeds.groupBy("seed")
        .agg(first_occurrence, F.max("doc_id").alias("last_id"))
        .where("first.doc_id < last_id")
        .selectExpr("seed", "first.doc_id AS source_id", "first.start AS source_start")
    )
    return seeds.join(shared_seeds_df, "seed").where(
        "doc_id != source_id OR start != source_start"
    )


def _explode_extra_seeds(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.inline(F.arrays_zip("seed", "start")))


def _build_chains(
    texts_df: DataFrame, search: PassageSearchConfig, num_buckets: int
) -> DataFrame:
    """Build chains against the first occurrences of direct, paired and short seeds.

    ``margin`` is the initial number of context words to fetch on each side. A chain with missing
    interior seeds may also be missing seeds at its ends, so it gets a wider margin.
    """
    schema = from_arrow_schema(_CHAINS_SCHEMA)
    anchors_df = build_bucketed_anchors(
        texts_df, partial(_select_seeds, search), num_buckets, within_documents=True
    )
    direct_df = materialize(
        map_anchor_buckets(
            anchors_df, partial(_chain_bucket, search), schema, num_buckets
        )
    )
    # A seed may be in several pairs. Use the latest source, which is least likely to be a fragment.
    paired_df = (
        _anchor(_explode_extra_seeds(direct_df))
        .where("doc_id != source_id")
        .repartition("doc_id")
        .groupBy("doc_id", "start")
        .agg(F.max(F.array("start", "source_id", "source_start")).alias("anchor"))
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
        .mapInArrow(partial(_chain_anchors, search), schema)
    )
    direct_df, paired_df = (
        df.select("doc_id", F.inline("chains"), F.lit(kind).alias("kind"))
        for df, kind in ((direct_df, _DIRECT), (paired_df, _PAIRED))
    )
    chains_df = direct_df.union(paired_df).union(
        _build_short_chains(texts_df, search, num_buckets)
    )
    has_missing_seeds = f"(size(matches) > 1 AND kind != {_LONE}) OR kind = {_PAIRED}"
    return chains_df.withColumns(
        {
            "chain_no": F.col("matches")[0][0].cast("long") * len(_KINDS)
            + F.col("kind"),
            "margin": F.expr(f"if({has_missing_seeds}, 3L, 1L)") * search.min_words,
            "chains": F.array("matches"),
        }
    ).drop("kind", "matches")


def _build_short_chains(
    texts_df: DataFrame, search: PassageSearchConfig, num_buckets: int | None = None
) -> DataFrame:
    def build_shard_anchors(share: int) -> DataFrame:
        extract_seeds = partial(_select_short_seeds, search.short_seed_words, share)
        return materialize(build_bucketed_anchors(texts_df, extract_seeds, num_buckets))

    num_buckets, chain_fn = num_buckets or choose_bucket_count(texts_df), partial(
        _chain_short_anchors, search
    )
    anchors_df = reduce(
        DataFrame.union, map(build_shard_anchors, range(_SHORT_SEED_SHARDS))
    )
    return map_anchor_buckets(
        anchors_df, chain_fn, from_arrow_schema(_SHORT_CHAINS_SCHEMA), num_buckets
    )


def _align_until_complete(
    chains: DataFrame, texts_df: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align all chains, retrying those that run out of context with a wider margin.

    Unfinished chains are grouped by document pair so their context is fetched only once.
    Blocks are not cached between passes: each retry rebuilds them from the few documents it needs.
    """
    align_fn = partial(_align_chains, search)
    pass_dfs = []
    active_texts_df = texts_df
    while True:
        blocks_df = active_texts_df.mapInArrow(
            _build_signature_blocks, "holder long, block_no long, signatures binary"
        )
        aligned_df = _join_word_blocks(chains, blocks_df).mapInArrow(
            align_fn, from_arrow_schema(_ALIGNMENTS_SCHEMA)
        )
        pass_dfs.append(materialize(aligned_df))
        unfinished_df = pass_dfs[-1].where("unfinished IS NOT NULL")
        # ``isEmpty`` would trigger an extra shuffle whose files are not cleaned up.
        if not unfinished_df.select("doc_id").take(1):
            return reduce(DataFrame.union, pass_dfs)
        chains = unfinished_df.groupBy("doc_id", "source_id").agg(
            F.lit(0).alias("chain_no"),
            (F.max("margin") * _MARGIN_GROWTH).alias("margin"),
            F.sort_array(F.flatten(F.collect_list("unfinished"))).alias("chains"),
        )
        active_ids_df = unfinished_df.selectExpr(
            "explode(array(doc_id, source_id)) AS doc_id"
        ).distinct()
        active_texts_df = texts_df.join(
            broadcast_if_small(materialize(active_ids_df)), "doc_id", "left_semi"
        )


def _join_word_blocks(chains: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Join each row to the word signature blocks surrounding its chains in both documents."""

    def build_block_range(id_col: str, side: int) -> Column:
        first = F.array_min(F.transform(F.flatten("chains"), lambda match: match[side]))
        last = F.array_max(
            F.transform(F.flatten("chains"), lambda match: match[side] + match[2])
        )
        start = F.greatest(first - F.col("margin"), F.lit(0))
        end = last + F.col("margin")
        block_bounds = F.array(
            *(F.floor(position / _BLOCK_WORDS) for position in (start, end))
        ).alias("ends")
        return F.struct(
            F.lit(side).alias("side"), F.col(id_col).alias("holder"), block_bounds
        )

    def concat_blocks(side: int, name: str) -> list[Column]:
        side_blocks = F.collect_set(
            F.when(F.col("side") == side, F.struct("block_no", "signatures"))
        )
        signatures = F.array_join(
            F.sort_array(side_blocks)["signatures"].cast("array<string>"), ""
        )
        word_offset = F.array_min(side_blocks["block_no"]) * _BLOCK_WORDS
        return [word_offset.alias(f"{name}_at"), signatures.cast("binary").alias(name)]

    key_cols = ("doc_id", "source_id", "chain_no")
    # A generator containing a lambda skips codegen and copies the chains into every output row.
    requests_df = (
        chains.withColumn(
            "wanted",
            F.array(build_block_range("doc_id", 0), build_block_range("source_id", 1)),
        )
        .select("*", F.inline_outer("wanted"))
        .selectExpr("*", "posexplode(sequence(ends[0], ends[1])) AS (pos, block_no)")
        .withColumn("chains", F.expr("if(side = 0 AND pos = 0, chains, NULL)"))
        .select(*key_cols, "margin", "chains", "side", "holder", "block_no")
    )
    return (
        requests_df.join(blocks_df, ["holder", "block_no"])
        .repartition(get_target_parallelism(blocks_df.sparkSession), *key_cols)
        .groupBy(*key_cols, "margin")
        .agg(
            F.max("chains").alias("chains"),
            *concat_blocks(0, "own"),
            *concat_blocks(1, "source"),
        )
    )


def _find_verbatim_passages(
    aligned_df: DataFrame, run_words: int, num_buckets: int
) -> DataFrame:
    """Find exact duplicates among the n-grams that differ from their chain's source."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            hashes, starts = (
                batch[name].flatten().to_numpy() for name in _EXTRA_SEED_FIELDS
            )
            doc_ids = (
                batch["doc_id"]
                .to_numpy()
                .repeat(batch["seed"].value_lengths().to_numpy())
            )
            yield np.rec.fromarrays(
                [hashes.view(np.uint64), starts, doc_ids], SEED_DTYPE
            )

    ngrams_df = aligned_df.where("size(seed) > 0").select("doc_id", *_EXTRA_SEED_FIELDS)
    anchors_df = build_bucketed_anchors(ngrams_df, extract_seeds, num_buckets)
    merge = partial(_merge_runs, run_words)
    return map_anchor_buckets(
        anchors_df, merge, from_arrow_schema(_PASSAGES_SCHEMA), num_buckets
    )


def _merge_runs(run_words: int, pile: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge consecutive exact n-gram matches on the same alignment diagonal into one passage."""
    pile = pile.take(np.lexsort((pile["start"], pile["doc_id"])))
    is_group_start = np.append(True, np.diff(pile["start"]) > 1)
    for key in (
        pile["doc_id"],
        pile["source_id"],
        pile["start"] - pile["source_start"],
    ):
        is_group_start[1:] |= key[1:] != key[:-1]
    first = pile.compress(is_group_start)
    last = pile.compress(np.roll(is_group_start, -1))
    columns = [first["doc_id"], first["source_id"]]
    for name in ("start", "source_start"):
        columns += first[name], last[name] + run_words
    columns.append(np.zeros(len(first), np.int32))
    yield pa.record_batch(
        [column.copy() for column in columns], schema=_PASSAGES_SCHEMA
    )


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Temporarily disable GC, which would repeatedly scan the many small, acyclic lists in chains."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per word and each text's word offset. Words are read in eight-byte chunks."""
    texts = Texts.of(column)
    words = texts.words()
    padded = np.pad(texts.data, (0, 8))
    lengths = words.ends - words.starts
    chunk_view = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))

    def hash_chunks(
        at: np.ndarray, remaining_bytes: np.ndarray, chunk_idx: np.ndarray | int
    ) -> np.ndarray:
        chunks = chunk_view[at]
        excess_bits = np.maximum(8 - remaining_bytes, 0) << 3
        chunks <<= excess_bits.view(np.uint64)
        chunks += (64 * chunk_idx + excess_bits).view(np.uint64) * HASH_BASE
        return _mix_bits(chunks)

    hashes = hash_chunks(words.starts, lengths, 0)
    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = enumerate_members((lengths[long_word_idx] - 1) // 8)
    word_idx, chunk_idx = long_word_idx[word_idx], chunk_idx + 1
    tail_hashes = hash_chunks(
        words.starts[word_idx] + 8 * chunk_idx,
        lengths[word_idx] - 8 * chunk_idx,
        chunk_idx,
    )
    np.add.at(hashes, word_idx, tail_hashes)
    return hashes, words.offsets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * HASH_BASE
    return values ^ values >> 32


def _hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each n-gram of ``length`` values."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    return np.convolve(
        values.astype(np.uint64), np.full(length, HASH_BASE).cumprod(), "valid"
    )


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum by repeatedly doubling the covered width."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _select_seeds(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in split_text_batches(batches):
        hashes, offsets = _hash_words(batch["text"])
        if len(hashes) < search.min_words:
            continue
        row_idx, positions = enumerate_members(np.diff(offsets))
        kmers = _hash_ngrams(hashes, search.seed_words)
        window_mins = _sliding_reduce(np.minimum, kmers, search.window)
        window_mins = np.where(
            row_idx[: len(window_mins)] == row_idx[-len(window_mins) :], window_mins, 0
        )
        max_window_mins = _sliding_reduce(
            np.maximum, np.pad(window_mins, search.window - 1), search.window
        )
        seed_idx = np.flatnonzero(kmers == max_window_mins)
        # Minimizer hashes are all small, so rehash them to avoid skew toward the first buckets.
        fields = [
            _mix_bits(kmers[seed_idx]),
            positions[seed_idx],
            batch["doc_id"].to_numpy().take(row_idx[seed_idx]),
        ]
        yield np.rec.fromarrays(fields, SEED_DTYPE)


def _select_short_seeds(
    length: int, share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in split_text_batches(batches):
        hashes, offsets = _hash_words(batch["text"])
        row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        kmers = _hash_ngrams(hashes, length)
        is_within_doc = row_idx[: len(kmers)] == row_idx[length - 1 :]
        # In NumPy, division by a constant is several times faster than modulo.
        is_in_shard = kmers - kmers // _SHORT_SEED_SHARDS * _SHORT_SEED_SHARDS == share
        seed_idx = np.flatnonzero(is_within_doc & is_in_shard)
        row_idx = row_idx.take(seed_idx)
        fields = [
            kmers.take(seed_idx),
            seed_idx - offsets.take(row_idx),
            batch["doc_id"].to_numpy().take(row_idx),
        ]
        yield np.rec.fromarrays(fields, SEED_DTYPE)


def _build_signature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, offsets = _hash_words(batch["text"])
        row_idx, block_idx = enumerate_members(-(-np.diff(offsets) // _BLOCK_WORDS))
        block_offsets = np.append(
            offsets[row_idx] + block_idx * _BLOCK_WORDS, len(hashes)
        )
        signatures = Texts(
            hashes.astype("<u2").view(np.uint8), 2 * block_offsets
        ).to_arrow()
        doc_ids = batch["doc_id"].take(row_idx)
        yield pa.record_batch(
            {"holder": doc_ids, "block_no": block_idx, "signatures": signatures}
        )


def _chain_anchors(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors = batch["anchors"].flatten().flatten().to_numpy().reshape(-1, 3)
        counts = batch["anchors"].value_lengths().to_numpy()
        yield _chain_documents(batch["doc_id"].to_numpy(), counts, anchors, search)


def _chain_bucket(
    search: PassageSearchConfig, pile: np.ndarray
) -> Iterator[pa.RecordBatch]:
    pile = pile.take(np.argsort(pile["doc_id"]))
    doc_offsets = np.flatnonzero(
        np.append(True, pile["doc_id"][1:] != pile["doc_id"][:-1])
    )
    for chunk in np.split(pile, doc_offsets[_CHAIN_BATCH_SIZE::_CHAIN_BATCH_SIZE]):
        anchors = np.column_stack(
            [chunk["start"], chunk["source_id"], chunk["source_start"]]
        )
        yield _chain_documents(
            *np.unique(chunk["doc_id"], return_counts=True), anchors, search
        )


def _chain_documents(
    doc_ids: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    search: PassageSearchConfig,
) -> pa.RecordBatch:
    """Build chains and paired seeds from concatenated ``anchors`` and their per-document ``counts``."""
    row_idx, _ = enumerate_members(counts)
    anchors = anchors.take(np.argsort(row_idx << 32 | anchors[:, 0]), axis=0)
    chains = [
        list(_build_document_chains(anchors[start:end].tolist(), search))
        for start, end in pairwise(lengths_to_offsets(counts))
    ]
    anchor_idx, seeds = _pair_seeds(row_idx, anchors, search)
    offsets = np.searchsorted(row_idx[anchor_idx], np.arange(len(counts) + 1))
    pair_columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (seeds, anchors[anchor_idx, 0])
    )
    return pa.record_batch([doc_ids, chains, *pair_columns], schema=_CHAINS_SCHEMA)


def _pair_seeds(
    row_idx: np.ndarray, anchors: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pair anchors sorted by position, returning the index and a new seed for each pair member.

    An anchor's partner is the first anchor ending at least one passage length ahead or, if none is
    nearby, the last one before that. Anchors with similar spacing in the same source are not
    paired, because they already form a chain.
    """
    starts, source_ids, source_starts = anchors.T
    positions = row_idx << 32 | starts
    first_distant_idx = np.searchsorted(
        positions, positions + search.min_words - search.seed_words
    )
    partner_idx = np.minimum(
        first_distant_idx,
        np.searchsorted(positions, positions + 2 * search.min_words) - 1,
    )
    gap = starts[partner_idx] - starts
    source_gap = source_starts[partner_idx] - source_starts
    is_consistent = (source_gap == 0) | (
        abs(gap - source_gap) <= (1 - search.similarity) * gap
    )
    anchor_idx = np.flatnonzero(
        (source_ids != source_ids[partner_idx]) | ~is_consistent
    )
    pairs = np.column_stack([anchor_idx, partner_idx[anchor_idx]])
    anchor_hashes = _mix_bits(source_ids[pairs].view(np.uint64)) + source_starts[
        pairs
    ].view(np.uint64)
    pair_hashes = _mix_bits(_mix_bits(anchor_hashes[:, 0]) + anchor_hashes[:, 1])
    return pairs.ravel(), np.column_stack([pair_hashes, ~pair_hashes]).ravel().view(
        np.int64
    )


def _build_document_chains(
    anchors: list[list[int]], search: PassageSearchConfig
) -> Iterator[tuple[int, list]]:
    """Yield one document's chains from its anchors, which must be sorted by position.

    Every window of an exact duplicate has an anchor, so it can only occur in a *region* whose anchors
    are at most one window apart. A match therefore only needs to verify the n-grams in its region.
    """
    window = search.window
    matches_by_source = defaultdict(list)
    regions = []
    keys = [
        None,
        *[
            (start // window, source_id, source_start)
            for start, source_id, source_start in anchors
        ],
        None,
    ]
    for prev_key, key, next_key, anchor in zip(keys, keys[1:], keys[2:], anchors):
        # Text that repeats a single word has a seed at every position; two per window are enough.
        if prev_key == key == next_key:
            continue
        start, source_id, source_start = anchor
        if regions and start - regions[-1][1] <= window:
            regions[-1][1] = start
        else:
            regions.append([start, start])
        if source_matches := matches_by_source[source_id]:
            prev_start, prev_source_start, prev_reach = source_matches[-1]
            if (
                source_start - prev_source_start
                == start - prev_start
                <= prev_reach + window
            ):
                source_matches[-1] = prev_start, prev_source_start, start - prev_start
                continue
        source_matches.append((start, source_start, 0))

    def add_ngram_range(match: Match) -> list[int]:
        region_end = regions[bisect_right(regions, match.start, key=itemgetter(0)) - 1][
            1
        ]
        max_start = region_end + window - 1 + search.seed_words - search.min_words
        return [
            *match,
            max(0, match.start - window + 1),
            min(match.start + match.reach, max_start),
        ]

    for source_id, raw_matches in matches_by_source.items():
        source_matches = list(map(Match._make, raw_matches))
        for chain in chain_matches(
            source_matches, search.seed_words, search.gap_cost, 2 * search.min_words
        ):
            yield source_id, [add_ngram_range(match) for match in chain]


def _chain_short_anchors(
    search: PassageSearchConfig, pile: np.ndarray
) -> Iterator[pa.RecordBatch]:
    pile = pile.take(np.argsort(pile["doc_id"]))
    is_doc_start = np.append(True, pile["doc_id"][1:] != pile["doc_id"][:-1])
    doc_ids = pile["doc_id"][is_doc_start].tolist()
    row_indices = np.cumsum(is_doc_start) - 1
    fields = [row_indices, pile["start"], pile["source_id"], pile["source_start"]]
    build_rows = partial(_short_chain_rows, search, search.short_seed_words)
    for start, end in pairwise(
        [*np.flatnonzero(is_doc_start)[::_CHAIN_BATCH_SIZE], len(pile)]
    ):
        anchors = np.column_stack([field[start:end] for field in fields])
        with _gc_disabled():
            matches_by_source = groupby(
                _find_short_matches(anchors, search), itemgetter(0, 1)
            )
            chains = [
                (doc_ids[row_idx], source_id, matches, kind)
                for (row_idx, source_id), source_matches in matches_by_source
                for kind, matches in build_rows(
                    [Match(*match[2:]) for match in source_matches]
                )
            ]
            chains = pa.array(chains, pa.struct(_SHORT_CHAINS_SCHEMA))
        yield pa.RecordBatch.from_struct_array(chains)


def _short_chain_rows(
    search: PassageSearchConfig, seed_words: int, matches: list[Match]
) -> Iterator[tuple[int, list]]:
    """Yield the chain kind and matches of each output row for one document-source pair."""
    margin = search.min_words
    singletons_by_blocks = defaultdict(list)
    for chain in chain_matches(matches, seed_words, search.gap_cost, 2 * margin):
        # Leave the range of n-grams to verify empty: the longer seeds already cover them.
        match_records = [[*match, match.start, match.start - 1] for match in chain]
        if len(chain) > 1:
            yield _SHORT, match_records
        else:
            *starts, reach = chain[0]
            block_bounds = [
                (start + delta) // _BLOCK_WORDS
                for start in starts
                for delta in (-margin, reach + margin)
            ]
            singletons_by_blocks[tuple(block_bounds)] += match_records
    yield from (
        (_LONE, match_records) for match_records in singletons_by_blocks.values()
    )


def _find_short_matches(
    anchors: np.ndarray, search: PassageSearchConfig
) -> list[list[int]]:
    """Return sorted ``[row_idx, source_id, *match]`` lists for sources that may share a passage with a row.

    A source can only contain seeds that first occur in it or in an earlier document. A document's
    sources are therefore excluded from latest to earliest, and the remaining ones must qualify
    without the excluded anchors.
    """
    anchors = anchors[np.lexsort(anchors.T[[1, 2, 0]])]
    # Deduplicate anchors produced by duplicate input rows.
    anchors = anchors[np.append(True, (anchors[1:] != anchors[:-1]).any(axis=1))]
    row_idx, start, source_id, source_start = anchors.T
    is_group_start = np.append(
        True, (row_idx[1:] != row_idx[:-1]) | (source_id[1:] != source_id[:-1])
    )
    pair_idx = np.cumsum(is_group_start) - 1
    num_later_sources = (
        pair_idx[np.searchsorted(row_idx, row_idx, "right") - 1] - pair_idx
    )
    positions = row_idx << 32 | start
    is_candidate = np.zeros(pair_idx[-1] + 1, bool)
    remaining_idx = np.argsort(positions)
    num_excluded = 1
    while len(remaining_idx):
        remaining_idx = remaining_idx[
            _candidate_anchor_mask(positions[remaining_idx], search)
        ]
        is_latest = num_later_sources[remaining_idx] < num_excluded
        is_candidate[pair_idx[remaining_idx[is_latest]]] = True
        remaining_idx = remaining_idx[~is_latest]
        num_excluded = 2 * num_excluded
    is_group_start[1:] |= (np.diff(start) != 1) | (np.diff(source_start) != 1)
    match_offsets = np.flatnonzero(is_group_start)
    reach = np.diff(match_offsets, append=len(row_idx)) - 1
    matches = np.column_stack(
        [*(c[match_offsets] for c in (row_idx, source_id, start, source_start)), reach]
    )
    return matches[is_candidate[pair_idx[match_offsets]]].tolist()


def _candidate_anchor_mask(
    positions: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Flag the short anchors, given by ascending position, that lie in a range within the edit budget.

    An unanchored seed contains an edit, and one edit breaks at most ``short_seed_words`` seeds.
    Checking ranges up to twice ``min_words`` is enough, since any longer passage contains a valid
    passage within that limit.
    """
    seed_length = search.short_seed_words
    max_length = 2 * search.min_words
    compact_positions = max_length + lengths_to_offsets(
        np.minimum(np.diff(positions), max_length)
    )
    starts = np.arange(compact_positions[-1] + max_length)
    unanchored = starts.copy()
    unanchored[compact_positions] = starts[-1]
    next_unanchored = np.minimum.accumulate(unanchored[::-1])[::-1]
    next_after_edit = next_unanchored.take(starts + seed_length, mode="clip")
    # More edits never shorten a range, so start from the edit budget of the shortest passage.
    edit_budgets = range(
        int(search.min_words / search.edit_cost), int(max_length / search.edit_cost) + 1
    )
    min_spans = {
        n: max(search.min_words, int(n * search.edit_cost)) - seed_length
        for n in edit_budgets
    }
    anchor_counts = lengths_to_offsets(unanchored != starts)
    anchor_counts = (
        anchor_counts.take(starts + max_length, mode="clip") - anchor_counts[:-1]
    )
    starts = np.flatnonzero(
        anchor_counts > min(span - n * seed_length for n, span in min_spans.items())
    )
    stops = next_unanchored.take(starts)
    reach = np.zeros_like(starts)
    ends = np.zeros_like(unanchored)
    for edits in range(edit_budgets.stop):
        if edits in edit_budgets:
            span_lengths = stops - starts
            reach = np.where(span_lengths > min_spans[edits], span_lengths, reach)
        stops = next_after_edit.take(stops)
    ends[starts] = starts + reach
    return np.maximum.accumulate(ends)[compact_positions] > compact_positions


def _align_chains(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_lone = batch["chain_no"].to_numpy() % len(_KINDS) == _LONE
        for subset, align_fn in (
            (batch.filter(is_lone), _align_single_matches),
            (batch.filter(~is_lone), _align),
        ):
            if not len(subset):
                continue
            for row_slice in slice_rows_by_size(
                pa.array(np.diff(_flatten_matches(subset)[1])), _ALIGN_BATCH_SIZE
            ):
                with _gc_disabled():
                    aligned = pa.RecordBatch.from_pylist(
                        align_fn(search, subset[row_slice]), _ALIGNMENTS_SCHEMA
                    )
                if len(aligned):
                    yield aligned


def _flatten_matches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches of all chains as a matrix, along with each input row's offset into it."""
    chains = batch["chains"].flatten()
    row_offsets = lengths_to_offsets(batch["chains"].value_lengths().to_numpy())
    chain_offsets = lengths_to_offsets(chains.value_lengths().to_numpy())
    return (
        chains.flatten().flatten().to_numpy().reshape(chain_offsets[-1], -1),
        chain_offsets[row_offsets],
    )


def _extract_words_and_bounds(
    batch: pa.RecordBatch, row_idx: np.ndarray, last_requested: np.ndarray
) -> tuple[np.ndarray, list[TextBounds]]:
    """Return the batch's word signatures and the document and source bounds for the given rows.

    Each bound's ``at`` points to word 0 of its document. A text may be truncated if it includes the
    ``last_requested`` word for its side and ends in a full block.
    """
    combined = Texts.of(pa.concat_arrays([batch["own"], batch["source"]]))
    bounds = []
    for side, offset_col in enumerate(("own_at", "source_at")):
        start, end = (
            combined.offsets[side * len(batch) + row_idx + delta] // 2
            for delta in (0, 1)
        )
        origin = start - batch[offset_col].to_numpy()[row_idx]
        may_be_truncated = (end > origin + last_requested[:, side]) & (
            (end - origin) % _BLOCK_WORDS == 0
        )
        bounds.append(TextBounds(origin, start, end, start > origin, may_be_truncated))
    return combined.data.view("<u2"), bounds


def _align_single_matches(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> list[dict]:
    """Align rows like ``_align``, treating each match as a separate chain."""
    matches, offsets = _flatten_matches(batch)
    row_idx, _ = enumerate_members(np.diff(offsets))
    words, bounds = _extract_words_and_bounds(
        batch, row_idx, matches[:, :2] + matches[:, 2:3] + search.min_words
    )
    origins = [side.at.tolist() for side in bounds]
    bounds = [
        side._replace(at=side.at + start) for side, start in zip(bounds, matches.T)
    ]
    alignments, unfinished = align_matches(
        words, *bounds, matches[:, 2], search.edit_cost, search.min_words
    )
    results = defaultdict(lambda: defaultdict(list))
    for idx, (start, end, source_start, source_end, edits) in alignments:
        origin = origins[0][idx]
        source_origin = origins[1][idx]
        span = (
            start - origin,
            end - origin,
            source_start - source_origin,
            source_end - source_origin,
            edits,
        )
        results[row_idx[idx]]["spans"].append(span)
    for idx, match in zip(row_idx[unfinished], matches[unfinished].tolist()):
        results[idx]["unfinished"].append([match])
    keys = {
        name: batch[name].to_numpy().tolist()
        for name in ("doc_id", "source_id", "margin")
    }
    return [
        {name: column[idx] for name, column in keys.items()} | result
        for idx, result in results.items()
    ]


def _align(search: PassageSearchConfig, batch: pa.RecordBatch) -> list[dict]:
    """Align a batch, returning only rows with ``_align_row`` results or unfinished chains."""
    matches, offsets = _flatten_matches(batch)
    max_ends = np.maximum.reduceat(matches[:, :2] + matches[:, 2:3], offsets[:-1])
    words, bounds = _extract_words_and_bounds(
        batch, np.arange(len(batch)), max_ends + batch["margin"].to_numpy()[:, None]
    )
    chains, words_view = matches.tolist(), memoryview(words)
    for list_array in (batch["chains"].flatten(), batch["chains"]):
        list_offsets = lengths_to_offsets(
            list_array.value_lengths().to_numpy()
        ).tolist()
        chains = [chains[start:end] for start, end in pairwise(list_offsets)]
    doc_ids, source_ids, margins, *word_offsets = (
        batch[name].to_numpy().tolist()
        for name in ("doc_id", "source_id", "margin", "own_at", "source_at")
    )
    texts = (
        [words_view[i:j] for i, j in zip(side.first.tolist(), side.end.tolist())]
        for side in bounds
    )
    is_self_match = map(eq, doc_ids, source_ids)
    coroutines = list(
        map(partial(_align_row, search), chains, *texts, *word_offsets, is_self_match)
    )
    results = run_alignments_batched(
        coroutines,
        words,
        *(side._replace(at=side.first) for side in bounds),
        search.edit_cost,
        search.min_words,
    )
    rows, keys = [], zip(doc_ids, source_ids, margins)
    for (doc_id, source_id, margin), row_chains, result in zip(keys, chains, results):
        result = result or {"unfinished": row_chains, "margin": margin}
        if any(result.values()):
            rows.append({"doc_id": doc_id, "source_id": source_id, **result})
    return rows


def _align_row(
    search: PassageSearchConfig,
    chains: list[list[list[int]]],
    words: memoryview,
    source: memoryview,
    at: int,
    source_at: int,
    is_own: bool,
) -> AlignmentCoroutine:
    """Align one row's chains, returning passages and hashes of checked n-grams that differ from the source."""
    min_words = search.min_words
    settings = (search.seed_words, search.edit_cost, search.min_words)
    if is_own:
        source = source[:0]
    result = {"spans": [], "seed": [], "start": []}
    is_covered = bytearray(len(words))
    for matches in chains:
        context_start = max(0, matches[0][0] - at - min_words)
        context_end = matches[-1][0] - at + matches[-1][2] + min_words
        # Skip covered chains: a repeated phrase has one per repetition, all within the same passage.
        if not is_own and is_covered.find(0, context_start, context_end) >= 0:
            chain = [(i - at, j - source_at, reach) for i, j, reach, _, _ in matches]
            passages = yield from chain_passages(chain, words, source, *settings)
            for start, end, source_start, source_end, edits in passages:
                is_covered[start:end] = b"\1" * (end - start)
                source_range = source_at + source_start, source_at + source_end
                result["spans"].append((at + start, at + end, *source_range, edits))
        for start, source_start, _, first, last in matches:
            if (
                last < first
                or len(segment := words[first - at : last - at + min_words]) < min_words
            ):
                continue
            source_offset = first - start + source_start - source_at
            if (
                source_offset < 0
                or segment.tobytes()
                != source[source_offset : source_offset + len(segment)].tobytes()
            ):
                segment = np.asarray(segment)
                if len(
                    starts := _find_mismatched_runs(
                        segment, np.asarray(source), source_offset, min_words
                    )
                ):
                    result["seed"] += (
                        _hash_ngrams(segment, min_words)[starts].view("i8").tolist()
                    )
                    result["start"] += (first + starts).tolist()
    return result


def _find_mismatched_runs(
    words: np.ndarray, source: np.ndarray, source_offset: int, length: int
) -> np.ndarray:
    """Return the starts of ``length``-word n-grams that differ from ``source`` aligned at ``source_offset``."""
    mismatches = np.ones(len(words) + 1, np.intp)
    left_padding = max(0, -source_offset)
    source_words = source[
        source_offset + left_padding : max(0, source_offset + len(words))
    ]
    overlap = slice(left_padding, left_padding + len(source_words))
    mismatches[1:][overlap] = words[overlap] != source_words
    prefix_sums = mismatches.cumsum()
    return (prefix_sums[length:] > prefix_sums[:-length]).nonzero()[0]


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in ``spans`` and their trailing whitespace, returning texts and removed word counts."""
    texts = Texts.of(column)
    flat_spans = spans.flatten()
    words = texts.words()
    word_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(
            word_offsets + flat_spans.field(name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    row_idx, _ = enumerate_members(np.diff(words.offsets))
    stops = np.minimum(
        np.append(words.starts, len(texts.data))[1:], texts.offsets[row_idx + 1]
    )
    word_idx, byte_idx = enumerate_members((stops - words.starts) * is_removed)
    cleaned_texts = (
        texts.without(words.starts[word_idx] + byte_idx).to_arrow().view(pa.string())
    )
    removed_counts = pa.array(np.bincount(row_idx[is_removed], minlength=len(column)))
    return pa.StructArray.from_arrays(
        [cleaned_texts, removed_counts], ["text", "removed"]
    )
