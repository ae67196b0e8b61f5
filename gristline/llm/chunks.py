"""Corpus tokenization with a chunk-level cache to avoid re-encoding repeated words.

Subword tokenizers first split text into pre-tokens and never merge across them. A chunk is the
text between two boundaries shared by all common pre-tokenization patterns: before a run of
whitespace, and between a letter and sentence punctuation. Nearly every chunk is one pre-token.
Finding these boundaries takes a few vectorized operations, and the tokenizer's own pattern only
runs on chunks missing from the worker's cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from gristline.llm.hashing import FingerprintTable, load_uint64_windows, hash_ranges
from gristline.llm.ragged import flatten_cells, lengths_to_offsets, concat_ranges
from gristline.llm.tasks import WorkerLocal
from gristline.sources.storage import read_bytes

EncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]

# Token ids are stored in binary cells as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# A full cache takes about 100 MB.
MAX_CACHED_CHUNKS = 1_500_000

_IDS_PER_CHUNK = 8
_CHUNKS_PER_STEP = 2**16
_PUNCTUATION = b".,;:!?"
_SPACE_MARK = "\u2581"
# Edge cases that detect tokenizers whose output depends on context across chunk boundaries.
_PROBE_TEXT = "Don't stop.\n\n  Café,  no:42 1234567 \u3000 x?!\r\n\t$5 (of the) a.b  e\u0301 中 \n"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against ``$TOKENIZER_DIR``."""
    if "/" in path:
        return read_bytes(spark, path)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], path), "rb") as file:
        return file.read()


@dataclass(frozen=True)
class Chunks:
    """Byte ranges in a buffer of concatenated texts, with their fingerprints."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: slice | np.ndarray) -> Chunks:
        return Chunks(
            self.data, self.starts[index], self.ends[index], self.hashes[index]
        )

    def texts(self) -> list[str]:
        """Decode each chunk to a string."""
        bounds = zip(self.starts.tolist(), self.ends.tolist())
        return [self.data[start:end].decode(errors="replace") for start, end in bounds]


def _split_chunks(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[Chunks, np.ndarray]:
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    hashes = hash_ranges(load_uint64_windows(data), bounds[:-1], bounds[1:])
    return Chunks(data.tobytes(), bounds[:-1], bounds[1:], hashes), np.searchsorted(
        bounds, offsets
    )


def cut_chunks(texts: pa.Array) -> tuple[Chunks, np.ndarray]:
    """Split texts into chunks, returning the chunks and per-text chunk offsets."""
    data, offsets = flatten_cells(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    byte = padded[3:]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    after_visible = (prev1 > 32) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    after_letter = (prev1 | 32 >= ord("a")) & (prev1 | 32 <= ord("z"))
    is_punctuation = np.logical_or.reduce([byte == mark for mark in _PUNCTUATION])
    return _split_chunks(
        data, offsets, (after_visible & is_space) | (after_letter & is_punctuation)
    )


def cut_spaced_words(texts: pa.Array) -> tuple[Chunks, np.ndarray]:
    """Split texts into chunks for SentencePiece, which prepends a space and splits before spaces."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    data, offsets = flatten_cells(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev1 = padded[2:-1]
    byte = padded[3:]
    # The input may contain SentencePiece's whitespace marker, whose first byte is E2.
    return _split_chunks(data, offsets, (byte == 32) & (prev1 != 32) & (prev3 != 0xE2))


class ChunkCache:
    """Per-worker cache of token ids by chunk. The whole cache is cleared when full."""

    def __init__(
        self,
        encode_fn: EncodeFn,
        capacity: int = MAX_CACHED_CHUNKS,
        split_fn: Callable[[pa.Array], tuple[Chunks, np.ndarray]] = cut_chunks,
    ) -> None:
        self._encode = encode_fn
        self._capacity = capacity
        self.cut = split_fn
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        chunks, offsets = self.cut(texts)
        ids, lengths = [], []
        for batch_starts, batch_lengths in self._look_up(chunks):
            ids.append(self._ids[concat_ranges(batch_starts, batch_lengths)])
            lengths.append(batch_lengths)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))[offsets]

    def lengths(self, chunks: Chunks) -> np.ndarray:
        """Return the token count of each chunk."""
        return np.concatenate(
            [batch_lengths for _, batch_lengths in self._look_up(chunks)]
        )

    def _clear(self) -> None:
        self._entries = FingerprintTable.with_room(self._capacity)
        self._ids = np.empty(self._capacity, TOKEN_ID_DTYPE)
        self._ends = np.zeros(self._capacity + 1, np.int64)
        self._size = 0

    def _look_up(self, chunks: Chunks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the chunks' id offsets and token counts in batches, each valid until the next."""
        batch_size = min(_CHUNKS_PER_STEP, self._capacity)
        for offset in range(0, len(chunks) or 1, batch_size):
            batch = chunks[offset : offset + batch_size]
            too_many_ids = self._ends[self._size] > _IDS_PER_CHUNK * self._capacity
            if too_many_ids or self._size + len(batch) > self._capacity:
                self._clear()
            entries = self._entries.get(batch.hashes).astype(np.intp)
            misses = np.flatnonzero(entries == 0)
            _, unique_indices, inverse = np.unique(batch.hashes[misses], True, True)
            entries[misses] = self._add(batch[misses[unique_indices]])[inverse]
            starts = self._ends[entries - 1]
            yield starts, self._ends[entries] - starts

    def _add(self, chunks: Chunks) -> np.ndarray:
        encoded = self._encode(chunks.texts())
        bounds = self._ends[self._size] + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1] * 3 // 2)
        self._ids[bounds[0] : bounds[-1]] = np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        )
        entries = self._size + 1 + np.arange(len(chunks))
        self._ends[entries] = bounds[1:]
        self._entries.put(chunks.hashes, entries)
        self._size += len(chunks)
        return entries


def _validate_cache(cache: ChunkCache, encode_fn: EncodeFn, probe: str) -> ChunkCache:
    if cache.encode(pa.array([probe]))[0].tolist() != encode_fn([probe])[0]:
        raise ValueError(
            "This tokenizer doesn't split texts into words that it encodes apart"
        )
    return cache


def library_cache(definition: bytes, capacity: int = MAX_CACHED_CHUNKS) -> ChunkCache:
    """Build a chunk cache from a Hugging Face ``tokenizers`` definition.

    Truncation, padding and special token insertion are disabled. Special tokens that appear in the
    text are still recognized, matching the library default. Tokenizers whose pre-tokens span chunk
    boundaries are rejected.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, 1024)
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT + "".join(f"a  {token}  b{token}." for token in added_tokens)
    return _validate_cache(ChunkCache(encode, capacity), encode, probe)


def sentencepiece_cache(model: bytes, capacity: int = MAX_CACHED_CHUNKS) -> ChunkCache:
    """Build a chunk cache from a SentencePiece model, without adding BOS or EOS tokens.

    Models that collapse whitespace or don't prepend a space to the text are rejected.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model, num_threads=1)
    space_ids = [processor.piece_to_id(_SPACE_MARK)]

    def encode(words: list[str]) -> list[list[int]]:
        # SentencePiece restores the leading space unless the rest of the chunk is empty.
        return [
            ids or space_ids for ids in processor.encode([word[1:] for word in words])
        ]

    return _validate_cache(
        ChunkCache(encode, capacity, cut_spaced_words), processor.encode, _PROBE_TEXT
    )


def create_worker_caches(spark: SparkSession, tokenizer_file: str) -> WorkerLocal:
    """Create per-worker caches from a SentencePiece ``.model`` or else a ``tokenizers`` file."""
    cache_factory = (
        sentencepiece_cache if tokenizer_file.endswith(".model") else library_cache
    )
    return WorkerLocal(spark, cache_factory, read_vocabulary(spark, tokenizer_file))
