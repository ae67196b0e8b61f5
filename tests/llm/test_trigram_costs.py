"""Test the per-batch compute and memory costs of the trigram model's routines."""

import tracemalloc

import numpy as np

from gristline.llm.elias_fano import PackedIntegers, Trie
from gristline.llm.ragged import flat_varints, varint_cells


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_duplicate_queries_do_not_increase_trie_reads(monkeypatch):
    rng = np.random.default_rng(0)
    paths = np.unique(rng.zipf(1.3, (1_000, 3)) % 100_000, axis=0)
    trie = Trie(Trie.encode(paths.T, paths.T[1:] % 4_096, 12))
    original_getitem = PackedIntegers.__getitem__
    read_counts = []

    def counting_getitem(packed, indices):
        read_counts[-1] += len(indices)
        return original_getitem(packed, indices)

    monkeypatch.setattr(PackedIntegers, "__getitem__", counting_getitem)
    for n_copies in (1, 20):
        queries = rng.permutation(np.tile(paths, (n_copies, 1))).T
        read_counts.append(0)
        assert trie.deepest(queries).tolist() == (queries[2] % 4_096).tolist()
    assert read_counts[1] == read_counts[0] > 0


def test_varint_codec_has_low_memory_overhead():
    values = np.random.default_rng(0).zipf(1.1, 1_000_000) % 3_000_000
    offsets = np.arange(0, len(values) + 1, 1_000)
    assert measure_peak_memory(varint_cells, values, offsets) < values.nbytes
    assert (
        measure_peak_memory(flat_varints, varint_cells(values, offsets))
        < 1.5 * values.nbytes
    )
