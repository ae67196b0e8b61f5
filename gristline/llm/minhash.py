"""MinHash signatures with LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math

import numpy as np

from gristline.llm.hashing import mix_bits
from gristline.llm.ragged import split_by_budget

# Number of products to compute per chunk, sized to fit in the CPU cache.
_STEP_SIZE = 2**16


def bands_needed(similarity: float, band_rows: int, false_negative_rate: float) -> int:
    """Return the number of bands needed to meet the false negative rate at the given similarity."""
    collision_prob = similarity**band_rows
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


def _value_bits(band_rows: int) -> int:
    return min(64 // band_rows, 31)


def compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, n_bands: int, band_rows: int
) -> np.ndarray:
    """Return a row of 64-bit keys, one per band, for each fingerprint set. Sets must be non-empty.

    Each key concatenates the low bits of the band's MinHash values (Li and König, 2010), so it both
    identifies the band's bucket and lets ``count_matching_minhashes`` compare individual values.
    """
    # Multiplying by an odd number permutes the odd 32-bit integers.
    hashes = hashes.astype(np.uint32) | 1
    multipliers = (
        mix_bits(np.arange(n_bands * band_rows)).astype(np.uint32)[:, None] | 1
    )
    signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    for start, end in split_by_budget(np.diff(offsets), _STEP_SIZE):
        chunk = hashes[offsets[start] : offsets[end]]
        set_starts = offsets[start:end] - offsets[start]
        step = max(1, _STEP_SIZE // len(chunk))
        for i in range(0, len(multipliers), step):
            permuted = multipliers[i : i + step] * chunk
            signatures[i : i + step, start:end] = np.minimum.reduceat(
                permuted, set_starts, axis=1
            )

    bits = _value_bits(band_rows)
    keys = np.zeros((len(offsets) - 1, n_bands), np.uint64)
    for row in range(band_rows):
        keys <<= bits
        keys |= signatures[row::band_rows].T >> 1 & 2**bits - 1
    return keys


def count_matching_minhashes(
    left: np.ndarray, right: np.ndarray, band_rows: int
) -> np.ndarray:
    """Count the matching MinHash values in each pair of keys from ``compute_band_keys``."""
    bits = _value_bits(band_rows)
    diff_bits = left ^ right
    n_equal = np.zeros(len(diff_bits), np.int32)
    for row in range(band_rows):
        n_equal += diff_bits & np.uint64(2**bits - 1 << bits * row) == 0
    return n_equal
