"""Tests for the executor-side array routines, checked against pure Python references."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gristline.llm.components import find_local_roots
from gristline.llm.elias_fano import EliasFano, PackedIntegers, SectionReader, Trie
from gristline.llm.hashing import FingerprintTable, mix_bits, split_words
from gristline.llm.minhash import (
    compute_band_keys,
    bands_needed,
    count_matching_minhashes,
)
from gristline.llm.ragged import (
    flat_varints,
    lengths_to_offsets,
    split_by_budget,
    radix_argsort,
    varint_cells,
)
from gristline.llm.suffix_array import SuffixArray

examples = settings(max_examples=60, deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.lists(st.integers(0, 2**62))))
def test_varints_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets([len(sublist) for sublist in lists])
    decoded, decoded_offsets = flat_varints(varint_cells(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_varints_round_trip_across_chunk_boundaries():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 100_000) >> rng.integers(0, 64, 100_000)
    offsets = np.array([0, 0, 5, 2**15 - 1, 2**15, 2**15, 2**15 + 1, 100_000, 100_000])
    encoded = varint_cells(values, offsets)
    byte_widths = [max(1, -(-value.bit_length() // 7)) for value in values.tolist()]
    assert (
        list(map(len, encoded.to_pylist()))
        == np.diff(lengths_to_offsets(byte_widths)[offsets]).tolist()
    )
    decoded, decoded_offsets = flat_varints(encoded)
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@examples
@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3)))
def test_radix_argsort_is_stable_for_any_key_width(rows):
    rows = rows * 2
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    assert list(zip(*columns)) == rows


def test_chunks_fit_budget_or_contain_a_single_list():
    assert list(split_by_budget(np.array([2, 3, 9, 1, 0, 4, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@examples
@given(st.lists(st.none() | st.text("abAé \n\t\x00", max_size=40)))
def test_word_fingerprints_match_iff_words_match(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = split_words(pa.array(texts, pa.string()))
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_fingerprint_table_returns_inserted_values():
    keys = np.append(mix_bits(np.arange(999)), np.uint64(0))
    table = FingerprintTable.with_room(1_000)
    table.put(keys, np.arange(1, 1_001))
    assert table.get(keys).tolist() == list(range(1, 1_001))
    assert not table.get(mix_bits(np.arange(5_000, 6_000))).any()


def test_minhash_match_rate_approximates_jaccard_similarity():
    n_bands = bands_needed(0.8, 5, 1e-7)
    pair_starts = range(0, 200_000, 100)
    members = mix_bits(
        np.concatenate([np.r_[i : i + 90, i + 10 : i + 100] for i in pair_starts])
    )
    keys = compute_band_keys(
        members, 90 * np.arange(2 * len(pair_starts) + 1), n_bands, 5
    )
    n_matches = count_matching_minhashes(
        keys[::2].ravel(), keys[1::2].ravel(), 5
    ).reshape(-1, n_bands)
    assert abs(n_matches.mean() / 5 - 0.8) < 0.005
    assert abs((n_matches == 5).mean() - 0.8**5) < 0.01
    assert abs(n_matches.sum(axis=1).var() / (5 * n_bands * 0.8 * 0.2) - 1) < 0.15


@examples
@given(
    st.lists(st.sampled_from([b"a", b"ab" * 9, b"\xff", b"a" * 30])), st.integers(1, 50)
)
def test_suffixes_are_sorted_and_share_a_pointer_iff_prefixes_match(parts, depth):
    text = b"".join(parts)
    index = SuffixArray(np.frombuffer(text, np.uint8), np.arange(len(text)), depth)
    window_starts = [i for i in index.suffixes if i + depth <= len(text)]
    windows = [text[i : i + depth] for i in window_starts]
    pointers = index.pointers[window_starts]
    assert windows == sorted(windows)
    assert len(set(zip(windows, pointers))) == len(set(windows)) == len(set(pointers))


def test_packed_integers_are_contiguous_at_every_bit_width():
    for width in range(57):
        for length in (0, 1, 63, 64, 200):
            values = np.random.default_rng(length).integers(0, 2**width, length)
            words = PackedIntegers.encode(values, width)
            expected = sum(
                value << i * width for i, value in enumerate(values.tolist())
            )
            assert words[3:].tobytes() == expected.to_bytes(
                8 * (length * width // 64 + 2), "little"
            )
            assert (
                PackedIntegers(SectionReader(words))[np.arange(length)].tolist()
                == values.tolist()
            )


@examples
@given(st.lists(st.integers(0, 2**40) | st.integers(0, 300), min_size=1))
def test_elias_fano_supports_random_access_and_successor_queries(values):
    values = sorted(values)
    sequence = EliasFano(SectionReader(EliasFano.encode(np.array(values))))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, 2**50, *values, *(value + 1 for value in values)]
    actual = sequence.successor(np.array(targets))
    assert actual.tolist() == [bisect_left(values, target) for target in targets]


@examples
@given(st.sets(st.tuples(*[st.integers(0, 5)] * 3), min_size=1))
def test_trie_returns_value_of_longest_matching_prefix(paths):
    first, second, third = np.array(sorted(paths)).T
    values = [10 * first + second, 1_000 + 100 * first + 10 * second + third]
    trie = Trie(Trie.encode([first, second, third], values, 12))
    queries = [(a, b, c) for a in range(8) for b in range(8) for c in range(8)]
    prefix_values = {path[:2]: 10 * path[0] + path[1] for path in paths}
    prefix_values |= dict(zip(sorted(paths), values[1]))
    expected = [
        prefix_values.get(path, prefix_values.get(path[:2], -1)) for path in queries
    ]
    assert trie.deepest(np.array(queries).T).tolist() == expected


def test_trie_handles_many_unsorted_queries_with_large_ids():
    queries = np.random.default_rng(0).zipf(1.15, (100_000, 3)) % 2**40
    paths = np.unique(queries[:30_000], axis=0)
    values = [paths[:, :depth].sum(axis=1) % 4_096 for depth in (2, 3)]
    trie = Trie(Trie.encode(paths.T, values, 12))
    prefix_values = {
        (*path[:n],): sum(path[:n]) % 4_096 for path in paths.tolist() for n in (2, 3)
    }
    expected = [
        prefix_values.get((a, b, c), prefix_values.get((a, b), -1))
        for a, b, c in queries.tolist()
    ]
    assert trie.deepest(queries.T).tolist() == expected
    assert trie.deepest(np.zeros((3, 2), np.int64)).tolist() == [-1, -1]
    assert trie.deepest(np.zeros((3, 0), np.int64)).tolist() == []


def test_trie_uses_under_eight_bytes_per_path():
    paths = np.unique(
        np.random.default_rng(0).zipf(1.2, (50_000, 3)) % 100_000, axis=0
    ).T
    assert Trie.encode(paths, paths[1:] % 4_096, 12).nbytes < 8 * paths.shape[1]


def test_local_roots_resolve_transitively():
    left = np.array([5, 4, 3, 1])
    right = np.array([4, 3, 0, 6])
    assert find_local_roots(7, left, right).tolist() == [0, 1, 2, 0, 0, 0, 1]
