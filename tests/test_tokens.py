"""Tests that tokenization and sequence packing preserve tokens and their order."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from gristline.operators import packing, tokenizing
from gristline.plans.corpus.tokens import (
    pack_token_batches,
    subword_tokenize,
    tokenize_pad_shards,
)
from tests.support import NO_BROADCASTS, physical_plan, settings, values, write_table

TEXTS = {5: "c c b", 1: "a b\nc", 3: None, 4: " ", 9: "é <|end|> " + "long " * 300}


@pytest.fixture
def corpus(tmp_path):
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in TEXTS.items()]
    write_table(tmp_path / "documents.parquet", documents, "doc_id bigint, text string")
    labels = [{"doc_id": 5, "quality": 1}]
    write_table(tmp_path / "labels.parquet", labels, "doc_id bigint, quality int")
    return str(tmp_path)


def read_column_in_file_order(folder, column):
    files = sorted(Path(folder).glob("*.parquet"))
    return [
        value
        for path in files
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


@pytest.fixture
def tokenizer_file(tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.enable_truncation(8)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    return f"{tmp_path}/tokenizer.json"


@pytest.mark.parametrize("length", [None, 3])
def test_word_encoder_encodes_common_rare_and_long_tokens(
    spark, table, monkeypatch, length
):
    all_separators_text = "x".join(map(chr, range(0x3100)))
    texts = [
        all_separators_text,
        None,
        "",
        f"a {'long' * 9} b a\xa0c {'long' * 9}",
        " \t",
        "b c c d",
    ]
    doc_tokens = [regex.findall(r"\P{White_Space}+", text or "") for text in texts]
    counts = Counter(sum(doc_tokens, []))
    vocabulary = sorted(counts, key=lambda token: (counts[token], token), reverse=True)
    expected = [
        [vocabulary.index(token) + 1 for token in tokens[:length]]
        for tokens in doc_tokens
    ]

    monkeypatch.setattr(tokenizing, "COMMON_TOKENS", 4)
    documents_df = table("id int, text string", list(enumerate(texts))).coalesce(1)
    with settings(
        spark, {**NO_BROADCASTS, "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        encoder = tokenizing.WordEncoder(
            tokenizing.build_token_vocabulary(documents_df)
        )
        encoded_df = encoder.encode(documents_df, "id", length)
        assert values(encoded_df, "input_ids", "id") == expected
    assert values(encoded_df, "n_tokens", "id") == list(map(len, expected))
    assert "Join" not in physical_plan(encoded_df.select("id", "n_tokens"))


def test_word_encoder_raises_on_out_of_vocabulary_token(table):
    encoder = tokenizing.WordEncoder(table("token string, token_id int", []))
    with pytest.raises(PySparkException, match="lacks the token unheard"):
        encoder.encode(table("id int, text string", [(1, "unheard")]), "id").collect()


def test_packing_preserves_token_order_and_drops_partial_block(spark, corpus, out):
    blocks_df = pack_token_batches(spark, corpus, out, block_size=5, batch_size=2)
    token_ids = [5, 3, 2, 2, 2, 3, 4, 6] + [1] * 300
    assert sum(values(blocks_df, "input_ids", "block_no"), []) == token_ids[:305]
    assert values(blocks_df, "first_doc_id", "block_no")[:3] == [1, 5, 9]
    batches = read_column_in_file_order(f"{out}/batches", "input_ids")
    assert [len(batch) for batch in batches] == [2] * 30 + [1]
    assert sum(sum(batches, []), []) == token_ids[:305]


def test_packing_shuffles_each_table_once(spark, table):
    rows = [(key, 3, [key, -1, key]) for key in range(1, 200)]
    documents_df = table("id int, n_tokens int, input_ids array<int>", rows)
    rare_ids_df = table(
        "id int, rare_ids array<int>", [(key, [1_000 + key]) for key, *_ in rows]
    )
    with settings(spark, NO_BROADCASTS):
        batches_df = packing.pack_batches(
            documents_df, "id", 4, 2, rare_ids=rare_ids_df
        )
        assert physical_plan(batches_df).count("Exchange") == 3
        token_ids = sum(sum(values(batches_df, "input_ids", "batch_no"), []), [])
    assert (
        token_ids
        == [token_id for key, *_ in rows for token_id in (key, 1_000 + key, key)][:596]
    )


def test_packed_subwords_with_padded_tail_decode_to_corpus(
    spark, corpus, tokenizer_file, out
):
    pack_token_batches(spark, corpus, out, 8, 3, tokenizer_file, pad_tail=True)
    ids, mask = (
        sum(sum(read_column_in_file_order(f"{out}/batches", column), []), [])
        for column in ("input_ids", "attention_mask")
    )
    assert (
        len(ids) % 8 == 0
        and 0 < mask.count(0) < 8
        and mask == sorted(mask, reverse=True)
    )
    corpus_text = "".join(TEXTS[doc_id] or "" for doc_id in sorted(TEXTS))
    assert Tokenizer.from_file(tokenizer_file).decode(ids[: sum(mask)]) == corpus_text


def test_documents_are_assigned_round_robin_to_sorted_shards(spark, corpus, out):
    examples_df = tokenize_pad_shards(
        spark, corpus, out, n_shards=2, batch_size=2, length=4
    )
    assert values(examples_df, "input_ids", "doc_id")[:2] == [
        [5, 3, 2, 0],
        [0, 0, 0, 0],
    ]
    assert list(map(sum, values(examples_df, "attention_mask", "doc_id"))) == [
        3,
        0,
        0,
        3,
        4,
    ]
    assert values(examples_df, "batch_no", "doc_id") == [0, 0, 0, 0, 1]
    assert values(examples_df, "label", "doc_id") == [None, None, None, 1, None]
    assert read_column_in_file_order(f"{out}/shards/shard=0", "doc_id") == [1, 4, 9]


@pytest.mark.parametrize("length", [None, 16])
def test_subword_ids_decode_to_original_text(spark, corpus, tokenizer_file, length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    result = subword_tokenize(spark, corpus, tokenizer_file, length).toPandas()
    for doc_id, text in TEXTS.items():
        chunks = result[result.doc_id == doc_id].sort_values(
            "chunk_no" if length else "doc_id"
        )
        ids = [
            i
            for row in chunks.itertuples()
            for i in row.input_ids[row.attention_mask == 1]
        ]
        assert tokenizer.decode(ids) == (text or "")
        assert set(chunks.n_tokens) == {len(ids)}
