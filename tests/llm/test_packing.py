"""Test sequence packing against a reference packer that places one piece at a time."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gristline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_sequences,
)
from tests.llm.conftest import EDGE_CASE_TEXTS, random_text, tokenizer_path
from tests.support import records

TOKENIZER = "word_bpe_49k.json"


def reference_packed_lengths(lengths, capacity):
    """Return the token count of each packed sequence, in ascending order."""
    large = sorted(n for n in lengths if 3 * n > capacity)
    sizes = []
    while large:
        longest = large.pop()
        paired_length = max((n for n in large if longest + n <= capacity), default=0)
        if paired_length:
            large.remove(paired_length)
        sizes.append(longest + paired_length)
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit = max((size for size in sizes if size + n <= capacity), default=0)
        if best_fit:
            sizes.remove(best_fit)
        sizes.append(best_fit + n)
    return sorted(sizes)


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_reference_packer(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 30, 64])
    lengths = [
        min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(300)
    ]
    sizes = Counter()
    for placement in plan_sequences(Counter(lengths), capacity):
        for i in range(placement.n_pieces // placement.per_sequence):
            assert sizes[placement.first_sequence + i] == placement.first_offset
            sizes[placement.first_sequence + i] += (
                placement.per_sequence * placement.length
            )
    assert sorted(sizes.values()) == reference_packed_lengths(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**11 // length + length for length in range(1, 4_097)}
    plan = plan_sequences(histogram, 4_096)
    assert sum(placement.n_pieces for placement in plan) == sum(histogram.values())
    assert len(plan) < 50_000


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="length from 1 to 8"):
        plan_sequences({9: 1}, 8)


def test_sequences_contain_every_token_exactly_once(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 9_000),
        *(random_text(n, n % 23) for n in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "another text")]
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            expected[
                doc_id, piece, start, np.array(ids[start : start + 64], "<u4").tobytes()
            ] += 1

    pieces = tokenize_and_split(corpus(rows), TOKENIZER, capacity=64, end_id=1)
    conflicting_columns = {
        name: lit(name) for name in ("rank", "row", "nth", "tie", "offset")
    }
    packed = pack(pieces.withColumns(conflicting_columns), 64)
    actual = sorted(records(packed), key=lambda row: row["offset"])
    assert (
        Counter((r["doc_id"], r["piece"], r["start"], r["token_ids"]) for r in actual)
        == expected
    )
    assert {(row["rank"], row["row"], row["tie"]) for row in actual} == {
        ("rank", "row", "tie")
    }

    sequences = defaultdict(bytes)
    for row in actual:
        assert 4 * row["offset"] == len(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]] += row["token_ids"]
    assembled = records(assemble_sequences(packed))
    assert {row["sequence_id"]: row["token_ids"] for row in assembled} == sequences
    expected_sizes = reference_packed_lengths([row["length"] for row in actual], 64)
    assert sorted(row["n_tokens"] for row in assembled) == expected_sizes


def test_empty_input_returns_no_rows(corpus):
    assert pack(tokenize_and_split(corpus([]), TOKENIZER, 64, 1), 64).collect() == []
