"""Arrow columns of text as flat NumPy arrays, for the work done inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at once. A longer document is a slice of its own.
SLICE_BYTES = 2**20


class WordSpans(NamedTuple):
    """Word ``i`` is the bytes from ``starts[i]`` to ``ends[i]``; text ``t`` has the words from
    ``offsets[t]`` to ``offsets[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Byte strings end to end: number ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """A view of a string or binary column, in which NULL is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def first_bytes(self) -> np.ndarray:
        """Where the texts that are not empty begin."""
        return self.offsets[:-1][self.lengths > 0]

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def without(self, positions: np.ndarray) -> "Texts":
        """The texts less the bytes at these ascending positions."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return Texts(np.delete(self.data, positions), offsets)

    def single_spaced(self) -> "Texts":
        """Each run of white space as one space."""
        is_space = self.is_space()
        follows_space = np.roll(is_space, 1)
        follows_space[self.first_bytes] = False
        spaced = Texts(np.where(is_space, np.uint8(0x20), self.data), self.offsets)
        return spaced.without(np.flatnonzero(is_space & follows_space))

    def words(self) -> WordSpans:
        in_word = ~self.is_space()
        continues = in_word & np.roll(in_word, 1)
        continues[self.first_bytes] = False
        starts = np.flatnonzero(in_word & ~continues)
        ends = np.flatnonzero(in_word & ~np.roll(continues, -1)) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_rows_by_size(pc.binary_length(batch["text"]))
        )


def slice_rows_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Consecutive rows whose sizes add up to about ``limit``."""
    slice_no = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(slice_no, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: each member's group, and its place in that group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - lengths_to_offsets(counts)[group]
