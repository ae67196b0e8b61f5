"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

A trie is a single array of 64-bit words that is read in place, e.g. from a memory-mapped file.
Each structure is serialized with ``encode`` and constructed by reading those words back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gristline.llm.ragged import (
    cache_sized_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    radix_argsort,
)

Levels = Sequence[np.ndarray]


class SectionReader:
    """Reads consecutive length-prefixed sections from an array of words."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words

    def section(self) -> np.ndarray:
        """Return the next section as a zero-copy view."""
        end = 1 + int(self._words[0])
        section, self._words = self._words[1:end], self._words[end:]
        return section


def _encode_section(words: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([np.array([len(words)], "<u8"), np.asarray(words, "<u8")])


class PackedIntegers:
    """A bit-packed array of fixed-width integers, at most 56 bits each."""

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the values into 64-bit words, using ``width`` bits per value."""
        # A block of 64 values fills exactly ``width`` words, so all blocks have the same layout.
        blocks = np.zeros((len(values) // 64 + 1, 64), np.uint64)
        blocks.ravel()[: len(values)] = values
        packed = np.zeros((width + 2, len(blocks)), np.uint64)
        for i, column in enumerate(blocks.T):
            (word, shift), column = divmod(i * width, 64), column.copy()
            packed[word] |= column << shift
            packed[word + 1] |= column >> 64 - shift
        words = np.pad(packed[:width].T.ravel(), (0, 2))[
            : len(values) * width // 64 + 2
        ]
        return np.concatenate([_encode_section([width]), _encode_section(words)])

    def __init__(self, reader: SectionReader) -> None:
        self.width = int(reader.section()[0])
        self._words = reader.section()

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        bit_offset = at * self.width
        word = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        values = (
            self._words.take(word) >> shift | self._words[1:].take(word) << 64 - shift
        )
        return values.view(np.int64) & 2**self.width - 1


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(last / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets
    the bit at i plus its high part. Loading a sequence indexes the set and unset bits, so each
    later search starts with a single lookup.
    """

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty sequence of values as 64-bit words."""
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        ones = (values >> width) + np.arange(len(values))
        bits = np.zeros((ones[-1] + 2) // 64 * 64 + 64, bool)
        bits[ones] = True
        unary = _encode_section(np.packbits(bits, bitorder="little").view("<u8"))
        return np.concatenate(
            [unary, PackedIntegers.encode(values & 2**width - 1, width)]
        )

    def __init__(self, reader: SectionReader) -> None:
        bits = np.unpackbits(reader.section().view(np.uint8), bitorder="little").view(
            bool
        )
        ones = np.flatnonzero(bits)
        zeros = np.flatnonzero(np.append(True, ~bits))
        ones -= np.arange(len(ones))
        zeros -= np.arange(len(zeros))
        self._high, self._first_with_high = ones, zeros
        self._low = PackedIntegers(reader)

    def __len__(self) -> int:
        return len(self._high)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = self._high.take(at)
        return high << self._low.width | self._low[at] if self._low.width else high

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        return self.search(targets)[0]

    def search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's ``successor`` index and whether it is an exact match.

        Only values that share their high bits with a target are decoded, and each only once.
        """
        high = np.minimum(targets >> self._low.width, len(self._first_with_high) - 2)
        unique_high = np.sort(high, stable=True)
        unique_high = unique_high[run_offsets(unique_high)[:-1]]
        starts = self._first_with_high[unique_high]
        candidates = concat_ranges(
            starts, self._first_with_high[1:][unique_high] - starts
        )
        values = self[candidates]
        positions = np.searchsorted(values, targets)
        successors = np.minimum(
            np.append(candidates, len(self))[positions], self._first_with_high[1:][high]
        )
        return successors, np.append(values, -1)[positions] == targets


class Trie:
    """A trie of equal-length word id paths, with a small integer payload per node below level one.

    Each level stores its nodes' ids, offset by one more than the value preceding their sibling
    group, so the whole level is increasing. Pointers, also increasing, mark where each parent's
    children start.
    """

    @staticmethod
    def encode(paths: Levels, payloads: Levels, payload_bits: int) -> np.ndarray:
        """Encode distinct, sorted paths, given as one id array per level, as 64-bit words.

        ``payloads`` holds every path's node value for each level except the first.
        """
        sections = [_encode_section([len(paths)])]
        parent_offsets = np.array([0, len(paths[0])])
        for depth, ids in enumerate(paths):
            node_offsets = run_offsets(*paths[: depth + 1])
            pointers = np.searchsorted(node_offsets, parent_offsets)
            ids = ids[node_offsets[:-1]]
            bases = lengths_to_offsets(ids[pointers[1:] - 1] + 1)[:-1]
            monotone_ids = ids + np.repeat(bases, np.diff(pointers))
            sections += [EliasFano.encode(pointers), EliasFano.encode(monotone_ids)]
            if depth:
                sections.append(
                    PackedIntegers.encode(
                        payloads[depth - 1][node_offsets[:-1]], payload_bits
                    )
                )
            parent_offsets = node_offsets
        return np.concatenate(sections)

    def __init__(self, words: np.ndarray) -> None:
        reader = SectionReader(words)
        self._levels = [
            (
                EliasFano(reader),
                EliasFano(reader),
                PackedIntegers(reader) if depth else None,
            )
            for depth in range(int(reader.section()[0]))
        ]

    def deepest(self, paths: Levels) -> np.ndarray:
        """Return the payload of each path's longest matching prefix, or -1 if it has none.

        Paths are traversed in sorted order, so each level is read sequentially and a prefix shared
        by many paths is searched only once.
        """
        result = np.empty(len(paths[0]), np.int64)
        order = radix_argsort(*paths)
        for chunk in cache_sized_slices(len(order)):
            result[order[chunk]] = self._walk([ids[order[chunk]] for ids in paths])
        return result

    def _walk(self, paths: Levels) -> np.ndarray:
        """Compute ``deepest`` for sorted paths, tracking one node and payload per unique prefix."""
        is_new = np.arange(len(paths[0])) == 0
        node, result = np.array([0]), np.array([-1])
        for ids, (pointers, monotone_ids, payloads) in zip(paths, self._levels):
            was_new = is_new
            is_new = is_new | np.append(True, ids[1:] != ids[:-1])
            run_starts = np.flatnonzero(is_new)
            parent_runs = np.cumsum(was_new[run_starts]) - 1
            node = node[parent_runs]
            result = result[parent_runs]
            active = np.flatnonzero(node >= 0)
            node[active] = _children(
                pointers, monotone_ids, node[active], ids[run_starts[active]]
            )
            if payloads is not None:
                matched = np.flatnonzero(node >= 0)
                result[matched] = payloads[node[matched]]
        return result[np.cumsum(is_new) - 1]


def _children(
    pointers: EliasFano, monotone_ids: EliasFano, parents: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the index within its level of each parent's child with the given id, or -1."""
    runs = run_offsets(parents)
    unique_parents = parents[runs[:-1]]
    run_indices = parent_indices(np.diff(runs))
    start = pointers[unique_parents]
    end = pointers[unique_parents + 1]
    base = (start > 0) * (monotone_ids[np.maximum(start - 1, 0)] + 1)
    node, is_match = monotone_ids.search(ids + base[run_indices])
    return (is_match & (node < end[run_indices])) * (node + 1) - 1
