"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth."""

from __future__ import annotations

import numpy as np

from gristline.llm.hashing import load_uint64_windows
from gristline.llm.ragged import run_offsets


def _sort(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted keys. Much faster if the indices fit in the keys' spare bits."""
    index_bits = 64 - key_bits
    if len(keys) > 1 << index_bits:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


class SuffixArray:
    """The ``suffixes`` that start at the given offsets, sorted by their first ``depth`` bytes.

    A bucket is a run of suffixes that are equal up to the current depth, and ``pointers`` maps each
    offset to the start of its bucket. Suffixes are initially bucketed by their leading q-gram. A
    bucket sorted to d bytes is refined using the pointers d, 2d, ... bytes ahead, as many as fit
    into a key. These are already sorted to d bytes, so each refinement reuses the previous one's
    work and at least doubles the depth.

    After sorting, two suffixes have the same pointer if and only if their first ``depth`` bytes are
    equal, provided that ``starts`` includes the offsets of all those bytes.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int) -> None:
        self.suffixes = starts.copy()
        self.pointers = np.full(len(data) + depth, len(starts), np.int64)
        self._depth = depth
        self._bits = max(len(starts), 1).bit_length()
        q = min((64 - self._bits) // 8, depth)
        q_grams = load_uint64_windows(data)[starts].byteswap() >> 8 * (8 - q)
        self._refine(np.arange(len(starts)), starts, q_grams, 8 * q, q)

    def _refine(
        self,
        slots: np.ndarray,
        suffixes: np.ndarray,
        keys: np.ndarray,
        key_bits: int,
        depth: int,
    ) -> None:
        """Sort the suffixes in ``slots`` by keys covering ``depth`` bytes, then recurse on ties."""
        order, keys = _sort(keys, key_bits)
        suffixes = self.suffixes[slots] = suffixes.take(order)
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.pointers[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])

        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if depth < self._depth and len(tied):
            next_depth = min(self._depth, depth * max(2, 64 // self._bits - 1))
            offsets = [*range(0, next_depth - depth, depth), next_depth - depth]
            suffixes = suffixes.take(tied)
            keys = np.zeros(len(tied), np.uint64)
            for offset in offsets:
                keys = keys << self._bits | self.pointers[offset:].take(suffixes).view(
                    np.uint64
                )
            self._refine(
                slots.take(tied), suffixes, keys, len(offsets) * self._bits, next_depth
            )
