"""Tests that tokenization tasks process text in bounded chunks, regardless of input batch size."""

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from tokenizers import Tokenizer

from gristline.operators import tokenizing


def make_single_batch(texts):
    return iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])


def test_subwords_are_encoded_in_chunks_without_truncation():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    texts = ["", "long é " * 50_000, *(f"text {i} " * 2_000 for i in range(40)), ""]
    chunks = list(
        tokenizing._apply_tokenizer(
            SimpleNamespace(value=tokenizer_json), make_single_batch(texts)
        )
    )
    assert max(map(len, chunks)) < 20
    result = pa.Table.from_batches(chunks).to_pydict()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    assert result["doc_id"] == list(range(len(texts)))
    assert result["input_ids"] == [tokenizer.encode(text).ids for text in texts]


def test_tokens_are_counted_in_chunks():
    texts = [f"common only{i} " * 50_000 for i in range(20)]
    chunks = list(tokenizing._count_tokens(make_single_batch(texts)))
    totals = Counter()
    for chunk in chunks:
        totals.update(dict(zip(*chunk.to_pydict().values())))
    assert len(chunks) >= 3
    assert totals == {"common": 1_000_000, **{f"only{i}": 50_000 for i in range(20)}}


def test_common_tokens_are_encoded_in_chunks():
    broadcast_vocab = SimpleNamespace(
        value=[pa.array(["common"]), pa.array([1], pa.int32())]
    )
    texts = ["common " * 100_000 + f"only{i}" for i in range(20)]
    chunks = list(
        tokenizing._encode_common_tokens(
            broadcast_vocab, None, make_single_batch(texts)
        )
    )
    assert max(map(len, chunks)) <= 6
    result = pa.Table.from_batches(chunks).to_pydict()
    assert result["input_ids"] == [[1] * 100_000 + [-1]] * 20
    assert result["rare_tokens"] == [[f"only{i}"] for i in range(20)]
