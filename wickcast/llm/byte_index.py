"""Near-duplicate edges between 64-bit fingerprints, using an inverted index of positional bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
Posting lists group fingerprints by their bytes at given positions. Within a list, pairs with too
few matching bytes are filtered out and the rest are verified by exact Hamming distance. Pairs are
never shuffled: each task emits only enough edges to connect the components it found.

Edited copies of one text can create a *hot key*, a posting list too long for all-pairs comparison.
However, two near-duplicate fingerprints share a *midpoint*, a value within half of ``d`` bits of
both, and both are then near-duplicates of the fingerprint nearest to that midpoint. Only those
pairs are compared for hot keys, so the cost is linear rather than quadratic in the list length.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.llm.batches import enumerate_members
from wickcast.llm.components import union_components
from wickcast.session import broadcast_if_small, get_target_parallelism, materialize
from wickcast.settings import SEED

FINGERPRINT_BYTES = 8

_POSTING_KEY = ["positions", "bytes"]
_EDGES_SCHEMA = "node long, parent long"
# The key width is chosen to keep posting lists of unrelated texts at about this length.
_TARGET_POSTING_LIST_LENGTH = 64
# Approximate midpoints per pass over a bucket, and the number of parity bits that select the pass.
_MIDPOINTS_PER_PASS = 2**18
_PASS_PARITY_BITS = 5


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    slice_length: int,
    key_bytes: int | None = None,
    crowd_length: int | None = None,
) -> DataFrame:
    """Return edges spanning the near-duplicate connected components of distinct ``node`` values.

    A single-byte posting list holds 1/256 of all fingerprints, so larger indexes use a composite
    key of ``key_bytes`` bytes. No pairs are missed: the first ``key_bytes`` matching bytes of a
    near-duplicate pair fall within the first ``max_distance + key_bytes`` positions. Lists longer
    than ``slice_length`` are split into slices, and each pair of slices is processed independently.
    Lists that also exceed ``crowd_length`` (by default, the number of midpoints per fingerprint)
    are treated as hot keys. None of these three settings affects the resulting components.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError("close fingerprints share a byte only up to a distance of 7")
    if key_bytes is None:
        num_lists = fingerprints_df.count() // _TARGET_POSTING_LIST_LENGTH
        key_bytes = max(1, -(-num_lists.bit_length() // 8))
    if crowd_length is None:
        crowd_length = len(_midpoint_flip_masks(max_distance))
    key_bytes = min(key_bytes, FINGERPRINT_BYTES - max_distance)
    lengths_df = (
        _build_postings(fingerprints_df, max_distance, key_bytes)
        .groupBy(_POSTING_KEY)
        .count()
    )
    long_lists_df = materialize(lengths_df.filter(F.col("count") > slice_length))
    num_long_lists, max_length = long_lists_df.selectExpr(
        "count(*)", "ifnull(max(count), 0)"
    ).first()

    def build_postings_with_counts(nodes_df: DataFrame) -> DataFrame:
        lookup_df = broadcast_if_small(long_lists_df, rows=num_long_lists)
        return _build_postings(nodes_df, max_distance, key_bytes).join(
            lookup_df, _POSTING_KEY, "left"
        )

    postings_df = build_postings_with_counts(
        fingerprints_df.selectExpr("node", "false AS in_crowd")
    )
    if max_length <= crowd_length:
        return _posting_list_edges(postings_df, max_distance, slice_length)
    is_hot_key = F.coalesce("count", F.lit(0)) > crowd_length
    hot_nodes_df = materialize(
        postings_df.filter(is_hot_key).selectExpr("node", "true AS in_crowd").distinct()
    )
    flagged_df = (
        fingerprints_df.select("node")
        .join(hot_nodes_df, "node", "left")
        .fillna({"in_crowd": False})
    )
    cold_edges_df = _posting_list_edges(
        build_postings_with_counts(flagged_df).filter(~is_hot_key),
        max_distance,
        slice_length,
    )
    return cold_edges_df.union(_hot_key_edges(hot_nodes_df, max_distance))


def _build_postings(
    fingerprints_df: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    masks = [
        int.from_bytes(
            [0xFF * (pos in positions) for pos in range(FINGERPRINT_BYTES)],
            "little",
            signed=True,
        )
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    return fingerprints_df.select(
        "*", F.explode(F.lit(masks).cast("array<long>")).alias("positions")
    ).withColumn("bytes", F.expr("node & positions"))


def _posting_list_edges(
    postings_df: DataFrame, max_distance: int, slice_length: int
) -> DataFrame:
    """Find edges within posting lists, leaving pairs of hot-key nodes to ``_hot_key_edges``."""
    num_slices = F.ceil(F.col("count") / slice_length)
    slice_id = F.pmod(F.xxhash64("node"), num_slices)
    other_slice_ids = F.array_remove(F.sequence(F.lit(0), num_slices - 1), slice_id)
    cold_nodes, hot_nodes = (
        F.collect_list(F.when(F.col("in_crowd") == is_hot, F.col("node")))
        for is_hot in (False, True)
    )
    return (
        postings_df.select(
            "*", slice_id.alias("own"), F.explode_outer(other_slice_ids).alias("other")
        )
        .groupBy(*_POSTING_KEY, F.least("own", "other"), F.greatest("own", "other"))
        .agg(
            F.concat(cold_nodes, hot_nodes).alias("members"),
            F.size(cold_nodes).alias("outsiders"),
        )
        .filter("size(members) > 1 AND outsiders > 0")
        .select("members", "outsiders")
        .mapInArrow(partial(_compare_posting_members, max_distance), _EDGES_SCHEMA)
    )


def _hot_key_edges(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges among hot-key nodes, bucketing their midpoints by random bit parities.

    A midpoint's parities can be derived from those of its fingerprint and flip mask, so only
    fingerprints are shuffled and each bucket generates just its own midpoints.
    """
    num_passes = (
        nodes_df.count()
        * len(_midpoint_flip_masks(max_distance))
        // _MIDPOINTS_PER_PASS
    )
    masks = np.random.default_rng(SEED).integers(
        2**64, size=num_passes.bit_length(), dtype=np.uint64
    )
    assign_buckets = partial(
        _assign_to_buckets, max_distance, masks[_PASS_PARITY_BITS:]
    )
    return (
        nodes_df.mapInArrow(assign_buckets, "unit long, node long")
        .repartition(get_target_parallelism(nodes_df.sparkSession), "unit")
        .groupBy("unit")
        .agg(F.collect_list("node").alias("members"))
        .mapInArrow(partial(_link_at_midpoints, max_distance, masks), _EDGES_SCHEMA)
    )


def _compare_posting_members(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each posting list, vectorized across lists one offset at a time."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        lengths = batch["members"].value_lengths().to_numpy()
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        list_idx, pos = enumerate_members(lengths)
        remaining = lengths[list_idx] - pos - 1
        left_idx = np.flatnonzero(pos < batch["outsiders"].to_numpy()[list_idx])
        for offset in range(1, lengths.max(initial=0)):
            left_idx = left_idx[remaining[left_idx] >= offset]
            match_idx = left_idx[
                _find_close_pairs(
                    members[left_idx], members[left_idx + offset], max_distance
                )
            ]
            union_components(roots, node_idx[match_idx], node_idx[match_idx + offset])
        yield _to_edge_batch(nodes, roots)


def _assign_to_buckets(
    max_distance: int, masks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    flip_parities = np.unique(_parities(_midpoint_flip_masks(max_distance), masks))
    for batch in batches:
        num_chunks = 1 + len(batch) * len(flip_parities) // _MIDPOINTS_PER_PASS
        for nodes in np.array_split(batch["node"].to_numpy(), num_chunks):
            buckets = _parities(nodes, masks)[:, None] ^ flip_parities
            yield pa.record_batch(
                {"unit": buckets.ravel(), "node": nodes.repeat(len(flip_parities))}
            )


def _link_at_midpoints(
    max_distance: int, masks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each midpoint in a bucket, compare its neighboring fingerprints with the nearest one."""
    flip_masks = _midpoint_flip_masks(max_distance)
    flip_masks = flip_masks[np.argsort(_parities(flip_masks, masks))]
    flip_parities = _parities(flip_masks, masks)
    for bucket, members in (row for batch in batches for row in zip(*batch.columns)):
        nodes = np.sort(members.values.to_numpy())
        roots = np.arange(len(nodes))
        target_parities = _parities(nodes, masks) ^ (
            bucket.as_py() << _PASS_PARITY_BITS
        )
        for pass_idx in range(2 ** min(len(masks), _PASS_PARITY_BITS)):
            start, end = (
                flip_parities.searchsorted(target_parities ^ pass_idx, side)
                for side in ("left", "right")
            )
            node_idx, offset = enumerate_members(end - start)
            flips = flip_masks[start[node_idx] + offset]
            nearest_idx = _find_nearest_owners(
                nodes[node_idx] ^ flips, _bit_counts(flips), node_idx
            )
            candidates = np.flatnonzero(roots[node_idx] != roots[nearest_idx])
            match_idx = candidates[
                _find_close_pairs(
                    nodes[node_idx[candidates]],
                    nodes[nearest_idx[candidates]],
                    max_distance,
                )
            ]
            union_components(roots, node_idx[match_idx], nearest_idx[match_idx])
        yield _to_edge_batch(nodes, roots)


def _find_nearest_owners(
    midpoints: np.ndarray, distances: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return, for each entry, the index of the nearest node among entries sharing its midpoint."""
    midpoint_idx = pa.array(midpoints).dictionary_encode().indices.to_numpy()
    packed_min = np.full(len(midpoints), np.iinfo(np.int64).max)
    np.minimum.at(packed_min, midpoint_idx, distances.astype(np.int64) << 32 | node_idx)
    return packed_min[midpoint_idx] % 2**32


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs within ``max_distance`` bits, prefiltering on matching bytes."""
    difference = left ^ right
    shared_bytes = _bit_counts(difference.view(np.uint8) == 0)
    candidates = np.flatnonzero(shared_bytes >= FINGERPRINT_BYTES - max_distance)
    return candidates[_bit_counts(difference[candidates]) <= max_distance]


@cache
def _midpoint_flip_masks(max_distance: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``ceil(max_distance / 2)`` bits set."""
    counts = range(1 + (max_distance + 1) // 2)
    bits = [1 << bit for bit in range(8 * FINGERPRINT_BYTES)]
    flip_masks = (
        sum(chosen) for count in counts for chosen in combinations(bits, count)
    )
    return np.fromiter(flip_masks, np.uint64).view(np.int64)


def _parities(values: np.ndarray, masks: np.ndarray) -> np.ndarray:
    parity_bits = _bit_counts(values.view(np.uint64)[:, None] & masks) % 2
    return parity_bits @ (1 << np.arange(len(masks)))


def _bit_counts(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _to_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
