"""Build anchors in bulk from seeds, which at up to one per word are too many to shuffle as rows.

Seeds are hash-partitioned into buckets (the ``pile`` column), and each task packs its records for a
bucket into one binary value. Each seed is shuffled once, and the anchors are emitted in the same
format, bucketed by document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.llm.batches import Texts

SEED_DTYPE = np.dtype([("seed", "<u8"), ("start", "<i4"), ("doc_id", "<i8")])
ANCHOR_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")]
)
# Odd hash multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Target bytes of input text per bucket, so bucket size does not grow with the corpus.
_BUCKET_BYTES = 2**23
_BUCKETS_PER_CORE = 4
# Number of seeds or anchors a task buffers before partitioning them into buckets.
_DEALT_AT_ONCE = 2**19
_BUCKET_SCHEMA = "pile long, records binary"

Batches = Iterator[pa.RecordBatch]


def choose_bucket_count(texts_df: DataFrame) -> int:
    """Return the fewest buckets the text size and core count need, since each task writes to every bucket."""
    (total_bytes,) = texts_df.agg(F.sum(F.octet_length("text"))).collect()[0]
    num_cores = texts_df.sparkSession.sparkContext.defaultParallelism
    return max(_BUCKETS_PER_CORE * num_cores, (total_bytes or 0) // _BUCKET_BYTES)


def build_bucketed_anchors(
    texts_df: DataFrame,
    extract_seeds: Callable[[Batches], Iterator[np.ndarray]],
    piles: int,
    *,
    within_documents: bool = False,
) -> DataFrame:
    """Link each seed to its first occurrence, if that is in an earlier document.

    ``extract_seeds`` yields ``SEED_DTYPE`` records; the result has ``ANCHOR_DTYPE`` records in ``piles`` buckets.
    With ``within_documents``, repeats of a shared seed within its first document are anchored too.

    Each task's local first occurrences sort ahead of its other records. Only those are kept in memory
    to find the global first occurrence, so the many occurrences of a frequent seed can be streamed.
    """
    bucketed_df = texts_df.mapInArrow(
        lambda batches: _bucket_seeds(extract_seeds(batches), piles), _BUCKET_SCHEMA
    )
    partitioned_df = _repartition_by_bucket(bucketed_df, F.col("pile") % piles, piles)
    return partitioned_df.mapInArrow(
        partial(_anchor, piles, within_documents=within_documents), _BUCKET_SCHEMA
    )


def map_anchor_buckets(
    anchors_df: DataFrame, func: Callable[[np.ndarray], Batches], schema, piles: int
) -> DataFrame:
    """Apply ``func`` to each anchor bucket. All anchors of a document are in the same bucket."""

    def process_partition(batches: Batches) -> Batches:
        for _, chunks in groupby(_unpack_records(batches, ANCHOR_DTYPE), itemgetter(0)):
            yield from func(_concat_records([records for _, records in chunks]))

    return _repartition_by_bucket(anchors_df, F.col("pile"), piles).mapInArrow(
        process_partition, schema
    )


def _repartition_by_bucket(rows: DataFrame, pile: Column, piles: int) -> DataFrame:
    return rows.repartition(piles // 2, pile).sortWithinPartitions(pile, "pile")


def _bucket_seeds(seeds: Iterable[np.ndarray], piles: int) -> Batches:
    """Assign each seed's local first occurrence to bucket ``n`` and its repeats to bucket ``piles + n``."""
    for chunk in _coalesce_arrays(seeds):
        for offset, records in zip((0, piles), _split_first_occurrences(chunk)):
            yield _pack_records(
                records, offset + _hash_to_bucket(records["seed"], piles)
            )


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= _DEALT_AT_ONCE:
            yield _concat_records(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_records(buffer)


def _anchor(piles: int, batches: Batches, within_documents: bool = False) -> Batches:
    """Build anchors and rebucket them by document, coalescing first to avoid a row per pair of buckets."""
    for anchors in _coalesce_arrays(
        _iter_bucket_anchors(piles, batches, within_documents)
    ):
        bucket_ids = _hash_to_bucket(
            anchors["doc_id"].view(np.uint64) * HASH_BASE, piles
        )
        order = np.argsort(bucket_ids.astype(np.min_scalar_type(piles)), kind="stable")
        yield _pack_records(anchors.take(order), bucket_ids[order])


def _iter_bucket_anchors(
    piles: int, batches: Batches, within_documents: bool
) -> Iterator[np.ndarray]:
    for _, entries in groupby(
        _unpack_records(batches, SEED_DTYPE), lambda entry: entry[0] % piles
    ):
        # Defer same-document repeats: whether a seed is shared is only known at the end of the bucket.
        deferred = []
        for bucket_id, group in groupby(entries, itemgetter(0)):
            chunks = (records for _, records in group)
            if bucket_id < piles:
                first_seeds, *chunks = _split_first_occurrences(
                    _concat_records(list(chunks))
                )
                seed_hashes = first_seeds["seed"].copy()
                source_ids = first_seeds["doc_id"].copy()
                is_shared = np.zeros(len(first_seeds), bool)
            for seeds in chunks:
                source_idx = np.searchsorted(seed_hashes, seeds["seed"])
                is_later_doc = seeds["doc_id"] != source_ids.take(source_idx)
                yield _to_anchor_records(
                    seeds.compress(is_later_doc),
                    first_seeds.take(source_idx[is_later_doc]),
                )
                if within_documents:
                    is_shared[source_idx[is_later_doc]] = True
                    deferred.append(
                        (seeds.compress(~is_later_doc), source_idx[~is_later_doc])
                    )
        for seeds, source_idx in deferred:
            keep_mask = is_shared.take(source_idx)
            yield _to_anchor_records(
                seeds.compress(keep_mask), first_seeds.take(source_idx[keep_mask])
            )


def _to_anchor_records(seeds: np.ndarray, sources: np.ndarray) -> np.ndarray:
    fields = [
        records[name] for records in (seeds, sources) for name in ("doc_id", "start")
    ]
    return np.rec.fromarrays(fields, ANCHOR_DTYPE)


def _split_first_occurrences(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split seeds into deduplicated first occurrences and later occurrences, both sorted by hash."""
    seeds = seeds.take(_argsort_hashes(seeds["seed"].copy()))
    is_group_start = np.append(True, seeds["seed"][1:] != seeds["seed"][:-1])
    first_seeds = seeds.compress(is_group_start)
    # Most seeds occur once, so only search the repeated ones for their first occurrence.
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    repeats = seeds.compress(is_repeated)
    group_offsets = np.flatnonzero(is_group_start.compress(is_repeated))
    group_sizes = np.diff(group_offsets, append=len(repeats))
    group_idx = np.flatnonzero(is_repeated[is_group_start])
    min_doc_ids = np.minimum.reduceat(repeats["doc_id"].copy(), group_offsets)
    is_first_doc = repeats["doc_id"] == min_doc_ids.repeat(group_sizes)
    min_starts = np.minimum.reduceat(
        np.where(is_first_doc, repeats["start"], 2**31 - 1), group_offsets
    )
    first_seeds["doc_id"][group_idx], first_seeds["start"][group_idx] = (
        min_doc_ids,
        min_starts,
    )
    return first_seeds, repeats.compress(
        ~is_first_doc | (repeats["start"] != min_starts.repeat(group_sizes))
    )


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort using the faster ``sort`` by packing indices into the low bits, which rarely affect order."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order.take(np.argsort(hashes.take(approx_order), kind="stable"))


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    byte_views = [np.asarray(chunk).view(np.uint8) for chunk in chunks]
    return np.concatenate(byte_views).view(chunks[0].dtype)


def _hash_to_bucket(hashes: np.ndarray, piles: int) -> np.ndarray:
    """Map hashes to bucket ids, preserving sort order."""
    return ((hashes >> 32) * np.uint64(piles) >> 32).astype(np.int64)


def _pack_records(records: np.ndarray, pile: np.ndarray) -> pa.RecordBatch:
    bucket_starts = np.flatnonzero(np.diff(pile, prepend=-1))
    offsets = records.itemsize * np.append(bucket_starts, len(records))
    payloads = Texts(np.asarray(records).view(np.uint8), offsets).to_arrow()
    return pa.record_batch({"pile": pile[bucket_starts], "records": payloads})


def _unpack_records(
    batches: Batches, kind: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        bucket_ids = batch["pile"].to_numpy()
        payloads = Texts.of(batch["records"])
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)]
        ):
            yield bucket_ids[start], payloads.data[
                payloads.offsets[start] : payloads.offsets[end]
            ].view(kind)
