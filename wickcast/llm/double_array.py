"""A double-array trie of byte strings (Aoe, 1989) with vectorized common-prefix search."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArray(NamedTuple):
    """A trie where node ``n`` transitions on byte ``b`` to ``t = base[n] + b`` if ``check[t] == n``.

    The root is node 0. ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArray":
        children = defaultdict(set)
        for key in values:
            for length, byte in enumerate(key):
                children[key[:length]].add(byte)
        bases = _assign_base_offsets(children)

        def get_node_index(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        size = max(bases.values(), default=0) + _ALPHABET_SIZE
        trie = cls(np.zeros(size, np.int32), *np.full((2, size), -1, np.int32))
        for prefix, base in bases.items():
            trie.base[get_node_index(prefix)] = base
            trie.check[[base + byte for byte in children[prefix]]] = get_node_index(
                prefix
            )
        trie.value[[get_node_index(key) for key in values]] = list(values.values())
        return trie

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys in ``data`` that begin at one of ``starts`` and end within its limit.

        The result has three rows: start offsets, end offsets and values.
        """
        results = [np.empty((3, 0), np.int32)]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(nodes):
            slots = self.base[nodes] + data[ends]
            exists = self.check[slots] == nodes
            values = self.value[slots]
            ends = ends + 1
            matched = np.flatnonzero(exists & (values >= 0))
            results.append(
                np.array([starts[matched], ends[matched], values[matched]], np.int32)
            )
            active = np.flatnonzero(exists & (ends < limits))
            nodes = slots[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
        return np.concatenate(results, axis=1)


def _assign_base_offsets(children: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each node a base offset at which all of its child slots are free.

    High fan-out nodes are placed first, and low fan-out nodes fill the remaining gaps.
    """

    def get_fan_out_bucket(prefix: bytes) -> int:
        return len(children[prefix]).bit_length()

    bases, used_slots = {}, set()
    for _, prefixes in groupby(
        sorted(children, key=get_fan_out_bucket, reverse=True), get_fan_out_bucket
    ):
        slot = _ALPHABET_SIZE
        for prefix in prefixes:
            min_byte = min(children[prefix])
            offsets = [byte - min_byte for byte in children[prefix]]
            while slot in used_slots or any(
                slot + offset in used_slots for offset in offsets
            ):
                slot += 1
            bases[prefix] = slot - min_byte
            used_slots.update(slot + offset for offset in offsets)
    return bases
