"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gristline.llm import bpe
from gristline.llm.chunks import ChunkCache, library_cache, sentencepiece_cache
from gristline.llm.token_counts import count_tokens
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    random_text,
    tokenizer_path,
)
from tests.support import physical_plan, records

TIKTOKEN_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 120_000),
    "a" * 20_001,
    " " * 3_000 + "x",
    "ab" * 5_000,
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, "a"), (3, "another text")]


def tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_fuzz_texts(n):
    rng = random.Random(0)
    parts = [
        *"aAsz'.,:;!?1 \n\r\t\x0b\x1f\x85\xa0\u1680\u2003\u2028\u3000é\u0301中Σ😀<|"
    ]
    parts += ["  ", "'ll", "the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(n)]


def as_lists(ids, offsets):
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def ranks():
    return bpe.parse_ranks(Path(tokenizer_path(TIKTOKEN_FILE)).read_bytes())


def test_backtracking_encoder_matches_tiktoken(ranks):
    texts = make_fuzz_texts(3_000)
    reference = tiktoken_encoding(ranks)
    small_cache = ChunkCache(bpe.BacktrackingEncoder(ranks), capacity=500)
    assert as_lists(
        *small_cache.encode(pa.array(texts))
    ) == reference.encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_encoder_handles_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, sorted(tokens))]
    ranks = dict(zip(vocab, rng.sample(range(len(vocab)), len(vocab))))
    texts = ["".join(rng.choices("ab", k=n)) for n in range(200)]
    assert bpe.BacktrackingEncoder(ranks)(texts) == tiktoken_encoding(
        ranks
    ).encode_batch(texts)


def test_pretokenization_matches_tiktoken_across_unicode_versions(ranks):
    code_points = [
        *range(0x80, 0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 16),
    ]
    texts = [f"{chr(code)}'s" for code in code_points]
    reference = tiktoken_encoding(ranks)
    assert bpe.BacktrackingEncoder(ranks)(texts) == list(
        map(reference.encode_ordinary, texts)
    )


def in_two_steps(documents, ranks_file):
    return bpe.decode(bpe.encode(documents, ranks_file), tokenizer_path(ranks_file))


@pytest.mark.parametrize("round_trip", [in_two_steps, bpe.round_trip])
def test_encode_decode_round_trip(corpus, ranks, round_trip):
    reference = tiktoken_encoding(ranks)
    rows = records(round_trip(corpus(ROWS), TIKTOKEN_FILE))
    assert len(rows) == len(ROWS) and preserves_extra_columns(rows)
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist() == reference.encode_ordinary(text)
        assert row["decoded"] == text.encode()


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(table):
    assert (
        bpe.decode(table("token_ids binary", [(None,)]), TIKTOKEN_FILE).first().decoded
        == b""
    )
    with pytest.raises(PythonException, match="lacks 1 of the ids"):
        bpe.decode(
            table("token_ids binary", [(b"\xff\xff\xff\x00",)]), TIKTOKEN_FILE
        ).collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = make_fuzz_texts(3_000)
    path = tokenizer_path(name)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    cache = library_cache(Path(path).read_bytes(), capacity=500)
    assert as_lists(*cache.encode(pa.array(texts))) == [
        encoding.ids for encoding in expected
    ]


def test_chunked_sentencepiece_encoding_matches_full_text_encoding():
    texts = [
        *TEXTS,
        " ",
        "a ",
        "x;\r\n",
        *(text.replace("z", "\u2581") for text in make_fuzz_texts(3_000)),
    ]
    processor = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_FILE))
    cache = sentencepiece_cache(
        Path(tokenizer_path(SENTENCEPIECE_FILE)).read_bytes(), capacity=500
    )
    expected = processor.encode([text or "" for text in texts])
    assert as_lists(*cache.encode(pa.array(texts))) == expected


def test_token_counts_match_sentencepiece(corpus):
    processor = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_FILE))
    rows = records(count_tokens(corpus(ROWS), SENTENCEPIECE_FILE))
    assert len(rows) == len(ROWS)
    assert all(
        row["n_tokens"] == len(processor.encode(row["text"] or "")) for row in rows
    )


def test_rejects_tokenizer_incompatible_with_chunking():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="doesn't split"):
        library_cache(json.dumps(config).encode())


@pytest.mark.parametrize("sampled_batches", [0, 2])
def test_token_counts_match_library_with_and_without_sampling(corpus, sampled_batches):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    repeated_long_chunk_row = (99, (" " + "中" * 200) * 4)
    documents = corpus([*ROWS, repeated_long_chunk_row]).coalesce(1)
    rows = records(count_tokens(documents, "byte_bpe_50k.json", sampled_batches))
    assert len(rows) == len(ROWS) + 1 and preserves_extra_columns(rows)
    for row in rows:
        assert row["n_tokens"] == len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )


def test_count_tokens_avoids_shuffle_on_multi_file_table(spark, out):
    n_files = spark.sparkContext.defaultParallelism
    spark.range(0, n_files, 1, n_files).selectExpr("'some text' AS text").write.parquet(
        out
    )
    counts = count_tokens(spark.read.parquet(out), "byte_bpe_50k.json")
    assert "Exchange" not in physical_plan(counts)


def test_empty_input_returns_no_rows(corpus):
    assert count_tokens(corpus([]), "byte_bpe_50k.json").collect() == []
    assert (
        bpe.decode(bpe.encode(corpus([]), TIKTOKEN_FILE), TIKTOKEN_FILE).collect() == []
    )
    assert bpe.round_trip(corpus([]), TIKTOKEN_FILE).collect() == []
