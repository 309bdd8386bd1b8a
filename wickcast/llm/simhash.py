"""Near-duplicate detection with SimHash.

Each text is reduced to a 64-bit fingerprint map-side. ``byte_index`` finds edges between similar
distinct fingerprints, and the connected components of that graph are the near-duplicate clusters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.llm.batches import (
    Texts,
    enumerate_members,
    lengths_to_offsets,
    slice_rows_by_size,
)
from wickcast.llm.byte_index import FINGERPRINT_BYTES, find_near_duplicate_edges
from wickcast.llm.components import connected_components
from wickcast.llm.joins import (
    ROW_KEY,
    select_with_row_key,
    salted_join,
    left_join_on_row_key,
)
from wickcast.session import materialize

HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and each shingle's words are joined with spaces. A text shorter
    than ``shingle_words`` is a single shingle. NULL texts and texts with no words hash to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(pc.binary_length(texts))
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts[s], shingle_words) for s in slices]
            )
        )

    return simhash(text.cast("string"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_length: int = 512,
) -> DataFrame:
    """Return the hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. A component's id is
    its smallest ``doc_id``, or NULL if none of its documents has an id.

    NULL and empty texts have fingerprint 0 and are matched normally. Texts are never truncated.
    Duplicate rows are preserved, and sharing an id does not connect documents. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        select_with_row_key(
            docs, fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, slice_length)
    )
    labeled_nodes = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = labeled_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = salted_join(
        labeled_nodes.select("node", "root"), component_ids, ["root"], "node"
    )
    return salted_join(fingerprints, components, ["node"], "row_hash").select(
        *ROW_KEY,
        _to_hex("node").alias("fingerprint"),
        "component_id",
        _to_hex("root").alias("component_fingerprint"),
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_near_duplicates(docs)``.

    NULL ids sort last. The row is returned once and unchanged, even if it has exact duplicates.
    """
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_hash", "rows")).alias(
        "first"
    )
    representatives = (
        components.groupBy(*ROW_KEY, "component_fingerprint")
        .agg(F.count("*").alias("rows"))
        .groupBy("component_fingerprint")
        .agg(first)
        .select("first.*")
    )
    representatives = materialize(representatives.select(*ROW_KEY, "rows"))
    joined = left_join_on_row_key(docs, chosen=representatives)
    unique_docs = joined.filter("chosen.rows = 1").select("doc.*")
    if representatives.filter("rows > 1").isEmpty():
        return unique_docs
    deduplicated = (
        joined.filter("chosen.rows > 1")
        .groupBy("chosen.row_hash", "chosen.doc_id")
        .agg(F.first(F.struct("doc.*")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    texts = Texts.of(pc.ascii_lower(column)).single_spaced()
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row_idx, shingle_idx = enumerate_members(n_shingles)
    first_word = words.offsets[row_idx] + shingle_idx
    last_word = np.minimum(first_word + shingle_words, words.offsets[row_idx + 1]) - 1

    data = texts.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(words.starts[first_word]), memoryview(words.ends[last_word]))
    hashes = np.fromiter(
        (digest(data[a:b], HASH_SEED) for a, b in spans), np.uint64, len(row_idx)
    )

    fingerprints = np.zeros(len(n_words), np.uint64)
    nonempty_rows = np.flatnonzero(n_shingles)
    starts = lengths_to_offsets(n_shingles)[nonempty_rows]
    for bit in map(np.uint64, range(8 * FINGERPRINT_BYTES)):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > n_shingles[nonempty_rows]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _to_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 2 * FINGERPRINT_BYTES, "0"))
