"""Map-side token counting per document, using a two-tier lookup of token counts by pre-token.

The first tier is a broadcast hash table of frequent pre-tokens, at 18 bytes per entry. Misses fall
through to a per-worker cache, and only cache misses are tokenized. Neither documents nor
pre-tokens are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gristline.llm.chunks import create_worker_caches
from gristline.llm.hashing import FingerprintTable
from gristline.llm.ragged import to_binary_cells, lengths_to_offsets
from gristline.llm.tasks import (
    Batches,
    WorkerLocal,
    prepare_for_python_tasks,
    use_small_batches,
)

# Maximum number of entries that each sampled batch adds to the broadcast table.
ENTRIES_PER_BATCH = 50_000

_ENTRY_DTYPE = np.dtype([("hash", "u8"), ("n_tokens", "u1")])
_MIN_OCCURRENCES = 3


def _build_length_lookup(
    documents: DataFrame, cache: WorkerLocal, n_batches: int
) -> FingerprintTable:
    """Map each pre-token frequent in any of the first ``n_batches`` to its token count plus one."""

    def extract_frequent(batches: Batches) -> Batches:
        for _, batch in zip(range(n_batches), batches):
            chunks, _ = cache.get().cut(batch["text"])
            _, first_indices, counts = np.unique(
                chunks.hashes, return_index=True, return_counts=True
            )
            top_indices = np.argsort(-counts)[:ENTRIES_PER_BATCH]
            frequent = chunks[
                first_indices[top_indices[counts[top_indices] >= _MIN_OCCURRENCES]]
            ]
            n_tokens = cache.get().lengths(frequent)
            entries = np.rec.fromarrays([frequent.hashes, n_tokens], _ENTRY_DTYPE)[
                n_tokens < 255
            ]
            yield pa.record_batch(
                {"entries": to_binary_cells(entries, [0, len(entries)])}
            )

    rows = (
        documents.select("text")
        .mapInArrow(extract_frequent, "entries binary")
        .take(n_batches)
    )
    entries = np.frombuffer(b"".join(row.entries for row in rows), _ENTRY_DTYPE)
    hashes, first_indices = np.unique(entries["hash"], return_index=True)
    table = FingerprintTable.with_room(len(hashes), np.uint8)
    table.put(hashes, entries["n_tokens"][first_indices] + 1)
    return table


def count_tokens(
    documents: DataFrame, tokenizer_file: str, sampled_batches: int = 2
) -> DataFrame:
    """Add ``n_tokens``, each text's token count using a ``tokenizers`` or SentencePiece file.

    No special tokens are added, and a null or empty text has zero tokens. All rows and other
    columns are preserved, including duplicates and rows with a null id. The broadcast table is
    built from the first ``sampled_batches`` batches of 4 MB each; this only affects performance.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    cache = create_worker_caches(spark, tokenizer_file)
    table = _build_length_lookup(documents, cache, sampled_batches)
    length_lookup = WorkerLocal(spark, FingerprintTable, table.keys, table.values)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        chunks, offsets = cache.get().cut(texts)
        lengths = length_lookup.get().get(chunks.hashes).astype(np.int64) - 1
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = cache.get().lengths(chunks[misses])
        return pa.array(np.diff(lengths_to_offsets(lengths)[offsets]))

    return prepare_for_python_tasks(documents).withColumn(
        "n_tokens", n_tokens.asNondeterministic()("text")
    )
