"""Encode text as token ids using a word vocabulary of any size or a subword tokenizer.

Spark can't join on array elements, so native expressions would have to explode the corpus into one
row per token, join those rows, then regroup and sort them. This module keeps one row per document
and uses Arrow kernels to split, count and look up tokens one batch at a time.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    octet_length,
    posexplode,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from gristline.functions.text import null_to_empty
from gristline.operators.joins import skew_aware_join
from gristline.operators.vocabulary import assign_ids_by_frequency
from gristline.sources.storage import materialize, read_bytes

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAD_ID = 0

# These two limits cap the broadcast part of the vocabulary at about 12 MB.
COMMON_TOKENS = 300_000
_MAX_COMMON_TOKEN_BYTES = 32

# Bytes of text a task processes at a time, regardless of Spark's batch size. Word tokens need
# about ten times the memory of the input text, and subword encodings need far more.
_WORD_STEP_BYTES = 4 * 2**20
_SUBWORD_STEP_BYTES = 2**18

# Non-ASCII Unicode whitespace characters.
_WIDE_SPACE = (
    r"[\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

Batches = Iterator[pa.RecordBatch]


def _rebatch_by_bytes(batches: Batches, n_bytes: int) -> Batches:
    """Yield batches with at most ``n_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + n_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _filter_elements(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(mask)])[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), lists.values.filter(mask))


def _split(texts: pa.Array) -> pa.ListArray:
    """Split each text on Unicode whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, _WIDE_SPACE, " ")
    )
    return _filter_elements(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def _count_tokens(batches: Batches) -> Batches:
    for batch in _rebatch_by_bytes(batches, _WORD_STEP_BYTES):
        counts = pc.value_counts(_split(batch["text"]).values)
        yield pa.record_batch(counts.flatten(), ["token", "count"])


def _encode_common_tokens(
    common: Broadcast, length: int | None, batches: Batches
) -> Batches:
    """Encode common tokens using the broadcast vocabulary.

    A document's n-th unmatched token gets the placeholder id -n and is added to ``rare_tokens``.
    """
    common_tokens, common_ids = common.value
    for batch in _rebatch_by_bytes(batches, _WORD_STEP_BYTES):
        tokens = _split(batch["text"])
        if length is not None:
            tokens = pc.list_slice(tokens, 0, length)
        n_tokens = tokens.value_lengths()
        matched_ids = common_ids.take(pc.index_in(tokens.values, common_tokens))
        is_rare = matched_ids.is_null().to_numpy(zero_copy_only=False)
        rare = _filter_elements(tokens, is_rare)
        placeholders = np.repeat(
            rare.offsets.to_numpy()[:-1], n_tokens.to_numpy()
        ) - np.cumsum(is_rare)
        ids = pa.ListArray.from_arrays(
            tokens.offsets, pc.coalesce(matched_ids, placeholders.astype(np.int32))
        )
        yield pa.record_batch(
            [batch[0], n_tokens, ids, rare],
            [batch.schema.names[0], "n_tokens", "input_ids", "rare_tokens"],
        )


def _apply_tokenizer(definition: Broadcast, batches: Batches) -> Batches:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode special tokens in the input as plain text to prevent special-token injection.
    tokenizer.encode_special_tokens = True
    for batch in _rebatch_by_bytes(batches, _SUBWORD_STEP_BYTES):
        encodings = tokenizer.encode_batch_fast(batch["text"].to_pylist())
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        yield pa.record_batch(
            [batch[0], ids.value_lengths(), ids],
            [batch.schema.names[0], "n_tokens", "input_ids"],
        )


def _select_text(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    return documents.select(*passthrough_cols, null_to_empty(col("text")).alias("text"))


def _encoded_schema(documents: DataFrame, key: str) -> str:
    return f"{documents.select(key).schema.toDDL()}, n_tokens int, input_ids array<int>"


def build_token_vocabulary(documents: DataFrame) -> DataFrame:
    """Assign each ``token`` in ``text`` a ``token_id`` by descending frequency.

    Ids start at 1, since 0 is reserved for padding.
    """
    batch_counts = _select_text(documents).mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = batch_counts.groupBy("token").agg(F.sum("count").alias("count"))
    return assign_ids_by_frequency(counts, "token", first_id=PAD_ID + 1).toDF(
        "token", "token_id"
    )


def fill_rare_ids(df: DataFrame) -> DataFrame:
    """Replace the negative placeholders in ``input_ids`` with the row's ``rare_ids``, if any."""

    def resolve_id(token_id: Column) -> Column:
        return when(token_id < 0, element_at("rare_ids", -token_id)).otherwise(token_id)

    ids = when(col("rare_ids").isNotNull(), transform("input_ids", resolve_id))
    return df.withColumn("input_ids", ids.otherwise(col("input_ids"))).drop("rare_ids")


class WordEncoder:
    """Encodes text using a stored vocabulary from ``build_token_vocabulary``.

    Ids are ordered by frequency, so the first few hundred thousand cover nearly all of the text.
    These are broadcast, and only the remaining tokens are shuffled to join the rest of the
    vocabulary. An out-of-vocabulary token raises an error unless ``unknown_id`` is set.
    """

    def __init__(self, vocabulary: DataFrame, unknown_id: int | None = None) -> None:
        is_short = octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
        is_common = (col("token_id") <= COMMON_TOKENS) & is_short
        common = vocabulary.filter(is_common).select("token", "token_id").toArrow()
        sc = vocabulary.sparkSession.sparkContext
        self._common = sc.broadcast(
            [values.combine_chunks() for values in common.columns]
        )
        self._rare = vocabulary.filter(~is_common)
        self._unknown_id = unknown_id

    def encode(
        self, documents: DataFrame, key: str, length: int | None = None
    ) -> DataFrame:
        """Return each document's ``input_ids`` and ``n_tokens``, truncated to ``length`` if set.

        The text is scanned once. Selecting only the key and ``n_tokens`` afterwards is cheap.
        """
        partially_encoded, rare_ids = self.encode_apart(documents, key, length)
        return fill_rare_ids(partially_encoded.join(rare_ids, key, "left"))

    def encode_apart(
        self, documents: DataFrame, key: str, length: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the partially encoded documents and the rare token ids that ``encode`` joins.

        Useful for callers that shuffle the documents anyway.
        """
        encode_batches = partial(_encode_common_tokens, self._common, length)
        schema = f"{_encoded_schema(documents, key)}, rare_tokens array<string>"
        partially_encoded = materialize(
            _select_text(documents, key).mapInArrow(encode_batches, schema)
        )
        return partially_encoded.drop("rare_tokens"), self._rare_ids(
            partially_encoded, key
        )

    def _rare_ids(self, partially_encoded: DataFrame, key: str) -> DataFrame:
        fallback = lit(self._unknown_id)
        if self._unknown_id is None:
            fallback = raise_error(
                concat(lit("The vocabulary lacks the token "), "token")
            )
        tokens = partially_encoded.select(
            key, posexplode("rare_tokens").alias("at", "token")
        )
        indexed_id = struct("at", coalesce("token_id", fallback).alias("id"))
        joined = skew_aware_join(tokens, self._rare, ["token"], "left")
        return joined.groupBy(key).agg(
            sort_array(collect_list(indexed_id))["id"].alias("rare_ids")
        )


def encode_subwords(documents: DataFrame, key: str, tokenizer_file: str) -> DataFrame:
    """Encode documents like ``WordEncoder.encode``, using a Hugging Face ``tokenizers`` file."""
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_file))
    schema = _encoded_schema(documents, key)
    return _select_text(documents, key).mapInArrow(
        partial(_apply_tokenizer, definition), schema
    )
