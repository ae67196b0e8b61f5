"""Test substring deduplication against a brute-force index of all byte windows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gristline.llm import repeats
from gristline.llm.ragged import to_binary_cells, compress_cells, flatten_cells
from gristline.llm.repeats import WindowConfig, find_repeats, remove_repeats
from tests.llm.conftest import EDGE_CASE_TEXTS, preserves_extra_columns, random_text
from tests.support import records, settings, values


def make_rows_with_repeats():
    rng = random.Random(0)
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            random_text(10 + n, n % 7) + passage[n:] + random_text(200 + n, 9)
            for n in range(90)
        ),
        *(f"<{n}>{random_text(3, 20)[:n]}<{n}>" for n in (52, 51, 50, 49)),
        random_text(4, 20) * 3,
        "x" + random_text(4, 20) * 2,
        random_text(5, 20)[:30],
        random_text(5, 20)[30:60],
        random_text(5, 20),
        *(
            "".join(rng.choices(["ab" * 10, "a" * 17, "é", "è"], k=30))
            for _ in range(60)
        ),
        "a" * 70_000,
        "a" * 200,
        "\0" * 60,
        "\0" * 55,
        long_text,
        long_text[5_000:90_000] + "|" + long_text[90_001:150_000],
        "é" + random_text(6, 20) + "é",
        "ũ" + random_text(6, 20) + "è!",
    ]
    same_id_rows = [
        (500, random_text(7, 20)),
        (500, random_text(7, 20)),
        (500, "So " + random_text(7, 20)),
    ]
    rows = [
        *enumerate(texts),
        *same_id_rows,
        (None, passage),
        *[(None, random_text(8, 20))] * 2,
        (-1, "a" * 50),
    ]
    return rng.sample(rows, len(rows))


def reference_removal_masks(rows, length):
    """Yield (doc_id, text, UTF-8 bytes, mask) per row, where the mask flags the bytes to remove."""
    ranked = [(math.inf if i is None else i, (text or "").encode()) for i, text in rows]
    min_rank_by_window = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for row, (rank, data) in zip(rows, ranked):
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                mask[start : start + length] = b"\1" * length
        yield *row, data, bytes(mask)


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(),
        WindowConfig(bucket_bytes=8_000, hot_stretches=3),
        WindowConfig(8),
        WindowConfig(77),
    ],
    ids=["plain", "hot", "short", "long"],
)
def test_repeats_match_reference(spark, corpus, windows):
    rows = make_rows_with_repeats()
    expected = Counter()
    for doc_id, text, data, mask in reference_removal_masks(rows, windows.length):
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        expected[
            doc_id,
            text,
            spans,
            bytes(b for b, removed in zip(data, mask) if not removed),
        ] += 1

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        results = records(find_repeats(corpus(rows), windows))
    spans = [
        tuple(tuple(span.values()) for span in row["removed_spans"]) for row in results
    ]
    actual = Counter(
        (r["doc_id"], r["text"], s, r["kept_bytes"]) for r, s in zip(results, spans)
    )
    assert actual == expected
    assert preserves_extra_columns(results)


def test_common_passage_is_kept_only_in_first_document(spark, corpus):
    texts = [f"{random_text(1, 12)}{chr(33 + i % 90)}{i}" for i in range(90)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        cleaned = remove_repeats(
            corpus(texts), WindowConfig(bucket_bytes=100, hot_stretches=5)
        )
        assert values(cleaned, "text", "doc_id") == [
            text.removeprefix(random_text(1, 12)) if i else text
            for i, text in enumerate(texts)
        ]


@pytest.mark.parametrize("varies", [False, True])
def test_hot_anchor_detection_counts_only_distinct_segments(
    corpus, monkeypatch, varies
):
    original, captured = repeats._shared_anchors, []
    monkeypatch.setattr(
        repeats,
        "_shared_anchors",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    rows = [
        (i, random_text(1, 30) + random_text(2 + i * varies, 12)) for i in range(400)
    ]
    cleaned = remove_repeats(corpus(rows), WindowConfig(hot_stretches=20))
    assert any(row.hot for row in captured[0].collect()) == varies
    assert [len(text.encode()) for text in values(cleaned, "text", "doc_id")] == [
        mask.count(0) for *_, mask in reference_removal_masks(rows, 50)
    ]


def test_large_bucket_search_emits_one_row_per_block_with_repeats():
    windows = WindowConfig()
    n_blocks = 6
    n_passages = 2_000
    passages = np.random.default_rng(0).integers(256, size=(n_passages, windows.length))
    segments = np.zeros((n_blocks, n_passages), windows.stretch)
    segments["content"]["bytes"][..., : windows.length] = passages
    segments["content"]["n_windows"], segments["rank"] = 1, np.arange(n_blocks)[:, None]
    segments["anchor"] = segments["start"] = np.arange(n_passages)
    payloads = compress_cells(
        to_binary_cells(segments.ravel(), n_passages * np.arange(n_blocks + 1))
    )
    columns = {
        "block": np.arange(n_blocks),
        "stretches": payloads,
        "findings": [b""] * n_blocks,
    }

    results = pa.Table.from_batches(
        repeats._search_bucket([pa.record_batch(columns)], windows)
    )
    assert results["block"].to_pylist() == [1, 2, 3, 4, 5]
    matches, offsets = flatten_cells(results["findings"], repeats._FINDING)
    for block_matches in np.split(matches, offsets[1:-1]):
        assert sorted(block_matches.tolist()) == [
            (i, 0, 0, windows.length) for i in range(n_passages)
        ]


def test_partially_matched_utf8_character_is_fully_removed(corpus):
    rows = make_rows_with_repeats()
    expected = Counter()
    for doc_id, text, data, mask in reference_removal_masks(rows, 50):
        characters = re.finditer(rb"(?s).[\x80-\xbf]*", data)
        kept_bytes = b"".join(
            char[0] for char in characters if not any(mask[slice(*char.span())])
        )
        expected[doc_id, text and kept_bytes.decode()] += 1

    cleaned = remove_repeats(corpus(rows))
    assert cleaned.schema == corpus(rows).schema
    assert Counter((row["doc_id"], row["text"]) for row in records(cleaned)) == expected
    assert any(text == "!" for _, text in expected)


@pytest.mark.parametrize("texts", [[], [None], [random_text(0, 50)]])
def test_empty_or_single_document_input_is_unchanged(corpus, texts):
    assert [row.text for row in remove_repeats(corpus(texts)).collect()] == texts
