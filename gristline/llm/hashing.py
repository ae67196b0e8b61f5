"""Vectorized 64-bit fingerprints of byte ranges, words and shingles for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from gristline.llm.ragged import flatten_cells, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# Number of values per chunk, small enough to fit in the CPU cache.
_STEP_SIZE = 2**15

WHITE_SPACE = b" \t\n\v\f\r"


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    values = values.astype(np.uint64) + GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes uniformly to buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Fingerprint each byte range, given ``windows`` from ``load_uint64_windows``."""
    result = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _STEP_SIZE):
        start = starts[chunk_start : chunk_start + _STEP_SIZE]
        length = ends[chunk_start : chunk_start + _STEP_SIZE] - start
        hashes = mix_bits(windows[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)])
        long_ranges = np.flatnonzero(length > 8)
        n_tail_blocks = (length[long_ranges] - 1) >> 3
        range_idx = np.repeat(long_ranges, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            windows[start[range_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(length[range_idx] - offset, 8)]
        )
        tail_hashes = mix_bits(mix_bits(tail_blocks) + offset.view(np.uint64))
        hashes[long_ranges] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        result[chunk_start : chunk_start + _STEP_SIZE] = (
            hashes + length.astype(np.uint64) * GOLDEN
        )
    return result


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as fingerprints and byte ranges in the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize texts on the separator bytes, lowercasing ASCII letters."""
    data, offsets = flatten_cells(pc.ascii_lower(texts))
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(
        b"\0" + data.tobytes().translate(word_byte_table) + b"\0", bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = hash_ranges(load_uint64_windows(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all ``width``-word shingles, in order, and the per-text offsets.

    A text shorter than ``width`` words yields a single shingle containing all of its words.
    """
    n_words = np.diff(words.offsets)
    n_padded = np.maximum(n_words, width)
    starts = lengths_to_offsets(n_padded)
    total, starts = starts[-1], starts[:-1]
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    hashes = np.zeros(total, np.uint64)
    for i in range(width):
        hashes += padded[i : i + total]
        hashes *= GOLDEN
        hashes ^= hashes >> 32
    n_shingles = n_padded - width + 1
    return hashes[concat_ranges(starts, n_shingles)], lengths_to_offsets(n_shingles)


class FingerprintTable:
    """A linear-probing hash table from fingerprints to positive integers, in two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values

    @classmethod
    def with_room(cls, n_entries: int, dtype: DTypeLike = np.int32) -> FingerprintTable:
        """Create an empty table sized to hold ``n_entries`` at a load factor of 0.5."""
        return cls(
            np.zeros(2 * n_entries + 1, np.uint64), np.zeros(2 * n_entries + 1, dtype)
        )

    def get(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's value, or 0 if it is missing."""
        return self.values[self._slots(fingerprints)]

    def put(self, fingerprints: np.ndarray, values: np.ndarray) -> None:
        """Insert or update the values for the fingerprints, which must be distinct."""
        while len(fingerprints):
            slots = self._slots(fingerprints)
            self.keys[slots] = fingerprints
            is_stored = self.keys[slots] == fingerprints
            self.values[slots[is_stored]] = values[is_stored]
            fingerprints = fingerprints[~is_stored]
            values = values[~is_stored]

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's slot, or the empty slot where it would be inserted."""
        slots = assign_buckets(fingerprints, len(self.keys)).astype(np.intp)
        probing = np.flatnonzero(self.keys[slots] != fingerprints)
        while len(probing := probing[self.values[slots[probing]] != 0]):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            probing = probing[self.keys[slots[probing]] != fingerprints[probing]]
        return slots
