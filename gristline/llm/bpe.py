"""Byte-level byte-pair encoding (BPE) and decoding of a corpus using a token rank file.

Merging pairs by rank takes superlinear time. A local rule yields the same tokens: a token sequence
is the encoding of its bytes if and only if every adjacent pair is compatible, meaning that the pair
is the encoding of its own bytes. The encoder therefore takes the longest Aho-Corasick match at the
current position and backtracks to shorter tokens until adjacent tokens are compatible. Each
position is reached at most once, because its prefix has a unique encoding.
"""

from __future__ import annotations

import base64
import math
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gristline.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, read_vocabulary
from gristline.llm.ragged import to_binary_cells, flatten_cells
from gristline.llm.tasks import (
    WorkerLocal,
    prepare_for_python_tasks,
    use_small_batches,
    with_fields,
)

# Pre-tokenization pattern of the public byte-level vocabularies. Merges never span two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PAIR_CACHE_SIZE = 200_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BacktrackingEncoder:
    """BPE encoder for short texts. Bytes are decoded as Latin-1, as the automaton takes strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        self._ascii_pattern = regex.compile(SPLIT_PATTERN)
        self._unicode_pattern = Split(Regex(SPLIT_PATTERN), "isolated")

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [
            [
                self._ranks[token]
                for pre_token in self._split(text)
                for token in self._tokens(pre_token.encode().decode("latin-1"))
            ]
            for text in texts
        ]

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii_pattern.findall(text)
        # ``regex`` is faster, but defines letters by a newer Unicode version than ``tokenizers``.
        return [match for match, _ in self._unicode_pattern.pre_tokenize_str(text)]

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether merging the pair's bytes (lowest rank, leftmost first) reproduces it."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]

    def _tokens(self, pre_token: str) -> list[str]:
        if pre_token in self._ranks:
            return [pre_token]
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_matches = [""] * (len(pre_token) + 1)
        for end, (offset, token) in self._automaton.iter(pre_token):
            longest_matches[end - offset] = token

        tokens = []
        position = 0
        candidate = longest_matches[0]
        while position < len(pre_token):
            if not candidate:
                rejected_token = tokens.pop()
                position -= len(rejected_token)
                candidate = self._shorter[rejected_token]
            elif not tokens or self._compatible(tokens[-1], candidate):
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_matches[position]
            else:
                candidate = self._shorter[candidate]
        return tokens


def _build_cached_encoder(content: bytes) -> ChunkCache:
    return ChunkCache(BacktrackingEncoder(parse_ranks(content)))


def _tokens_by_id(content: bytes) -> pa.Array:
    """Build an id-to-bytes lookup array with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def _decode_cells(vocabulary: pa.Array, cells: pa.Array) -> pa.Array:
    ids, offsets = flatten_cells(cells, TOKEN_ID_DTYPE)
    tokens = vocabulary.take(np.minimum(ids, len(vocabulary) - 1))
    if tokens.null_count:
        raise ValueError(f"The vocabulary lacks {tokens.null_count} of the ids")
    data, byte_offsets = flatten_cells(tokens)
    return to_binary_cells(data, byte_offsets[offsets])


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Add a binary ``token_ids`` column with each text's ids as little-endian uint32 values.

    No special tokens are used, and null or empty text produces no ids. There is no shuffle: all
    rows, including duplicates and those without an id, keep their other columns.
    """
    spark = documents.sparkSession
    cache = WorkerLocal(
        spark, _build_cached_encoder, read_vocabulary(spark, ranks_file)
    )

    @arrow_udf("binary")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_binary_cells(*cache.get().encode(texts))

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each use of the column.
    encode_udf = encode_batch.asNondeterministic()
    return prepare_for_python_tasks(documents).withColumn(
        "token_ids", encode_udf("text")
    )


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes, and out-of-vocabulary ids raise an error.
    """
    spark = encoded_df.sparkSession
    use_small_batches(spark)
    vocabulary = WorkerLocal(spark, _tokens_by_id, read_vocabulary(spark, ranks_file))

    @arrow_udf("binary")
    def decode_batch(cells: pa.Array) -> pa.Array:
        return _decode_cells(vocabulary.get(), cells)

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))


def round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF, so a task needs one Python worker, not two."""
    spark = documents.sparkSession
    content = read_vocabulary(spark, ranks_file)
    cache = WorkerLocal(spark, _build_cached_encoder, content)
    vocabulary = WorkerLocal(spark, _tokens_by_id, content)

    @arrow_udf("token_ids binary, decoded binary")
    def encode_decode(texts: pa.Array) -> pa.Array:
        cells = to_binary_cells(*cache.get().encode(texts))
        decoded = _decode_cells(vocabulary.get(), cells)
        return pa.StructArray.from_arrays([cells, decoded], ["token_ids", "decoded"])

    return with_fields(
        prepare_for_python_tasks(documents), encode_decode.asNondeterministic()("text")
    )
