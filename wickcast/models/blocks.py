"""Samples as matrices inside tasks."""

from collections.abc import Hashable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickcast.schema import FEATURES, LABEL

# A sample's lot in every random choice. It follows from the key, so a retried task repeats it.
SAMPLING_HASH = "shiftrightunsigned(xxhash64(symbol, interval_name, ts), 32)"
SAMPLING_HASH_RANGE = 2**32
FEATURE_VECTOR = f"array({', '.join(FEATURES)})"
PACKED_SAMPLE = f"array(ts, {LABEL}, {SAMPLING_HASH}, {', '.join(FEATURES)}) AS packed"
PACKED_WIDTH = 3 + len(FEATURES)

SumsByKey = dict[Hashable, np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix, with NaN for NULL."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Block(NamedTuple):
    """Samples in time order."""

    ts: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, packed: np.ndarray) -> "Block":
        packed = packed[np.argsort(packed[:, 0], kind="stable")]
        return cls(
            packed[:, 0], packed[:, 1].astype(np.intp), packed[:, 2], packed[:, 3:]
        )

    def rows(self, start: int, stop: int | None = None) -> "Block":
        return Block(*(column[start:stop] for column in self))

    def until(self, ts: float) -> "Block":
        return self.rows(0, np.searchsorted(self.ts, ts, side="right"))


def sum_by_key(terms: Iterable[SumsByKey]) -> SumsByKey:
    total: SumsByKey = {}
    for term in terms:
        for key, values in term.items():
            total[key] = total[key] + values if key in total else values
    return total
