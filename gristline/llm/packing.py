"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Segments longer than a third of the capacity are paired greedily, since at most two fit in a
sequence. The shorter segments are then placed using best-fit decreasing.

Segments of equal length are interchangeable, so both steps operate on the length histogram, which
has at most ``capacity`` entries. This produces one global plan, as good as packing on a single
machine. Each segment looks up its placement by its rank among segments of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gristline.llm.chunks import TOKEN_ID_DTYPE, create_worker_caches
from gristline.llm.ragged import (
    to_binary_cells,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from gristline.llm.tasks import Batches, choose_bucket_count, prepare_for_python_tasks
from gristline.operators.ordering import with_row_index
from gristline.sources.storage import materialize
from gristline.sources.tables import estimated_bytes, create_local_table

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_STORED_BYTES_PER_TASK = 32 * 2**20


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into segments of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, a 0-based segment index (``piece``), the segment's ``start``
    and ``length`` in the document's tokens, and its ``token_ids`` as little-endian uint32. A null or
    empty text yields only ``end_id``. Duplicate rows and rows with a null id are processed normally.
    """
    cache = create_worker_caches(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, offsets = cache.get().encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_segments = -(-n_tokens // capacity)
            doc_idx = parent_indices(n_segments)
            segment_idx = concat_ranges(0, n_segments)
            lengths = np.minimum(n_tokens[doc_idx] - segment_idx * capacity, capacity)
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": segment_idx.astype(np.int32),
                    "start": segment_idx * capacity,
                    "length": lengths,
                    "token_ids": to_binary_cells(
                        terminated_ids, lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return prepare_for_python_tasks(texts).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


@dataclass(frozen=True)
class Placement:
    """A run of equal-length segments distributed evenly across consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Planner:
    """Bin-packing planner that tracks open sequences as id ranges, grouped by free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._waiting = Counter(histogram)
        self._n_sequences = 0
        self._open: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def match_large(self, lengths: list[int]) -> None:
        """Pair the longest unplaced segment with the longest one that fits, until all are placed."""
        while lengths:
            length = lengths[-1]
            n_candidates = len(lengths) - (self._waiting[length] == 1)
            n_fitting = bisect_right(lengths, self._capacity - length, hi=n_candidates)
            length_counts = Counter(
                [length, lengths[n_fitting - 1]] if n_fitting else [length]
            )
            sequences = self._new(
                min(self._waiting[size] // n for size, n in length_counts.items())
            )
            free_space = self._capacity
            for size, n in length_counts.items():
                free_space = self._place(size, n, sequences, free_space)
                if not self._waiting[size]:
                    del lengths[bisect_left(lengths, size)]
            self._leave_open(sequences, free_space)

    def best_fit(self, length: int) -> None:
        """Place each segment of this length in the best-fitting sequence, or a new one if none fits."""
        while n_unplaced := self._waiting[length]:
            idx = bisect_left(self._gaps, length)
            free_space = (
                self._gaps.pop(idx) if idx < len(self._gaps) else self._capacity
            )
            # The chosen sequence remains the best fit while it has room, so fill it first.
            per_sequence = min(free_space // length, n_unplaced)
            n_needed = n_unplaced // per_sequence
            sequences = (
                self._open[free_space].pop()
                if free_space < self._capacity
                else self._new(n_needed)
            )
            used = sequences[:n_needed]
            unused = sequences[n_needed:]
            self._leave_open(unused, free_space)
            self._leave_open(used, self._place(length, per_sequence, used, free_space))

    def _new(self, n: int) -> range:
        self._n_sequences += n
        return range(self._n_sequences - n, self._n_sequences)

    def _leave_open(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            self._open[free_space].append(sequences)
            insort(self._gaps, free_space)

    def _place(
        self, length: int, per_sequence: int, sequences: range, free_space: int
    ) -> int:
        rank = self._histogram[length] - self._waiting[length]
        n = per_sequence * len(sequences)
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, rank, n, sequences.start, per_sequence, offset)
        )
        self._waiting[length] -= n
        return free_space - per_sequence * length


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of segment lengths.

    Each length adds at most three sequence ranges, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the capacity alone bounds the plan's size.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    planner = _Planner(histogram, capacity)
    planner.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length)
    return planner.placements


def pack(segments: DataFrame, capacity: int) -> DataFrame:
    """Assign each segment from ``tokenize_and_split`` a 0-based ``sequence_id`` and an ``offset``.

    Sequences are filled contiguously from offset 0. Segments of equal length are assigned in order
    of ``doc_id`` (nulls first) and ``piece``. All other columns are preserved.
    """
    spark = segments.sparkSession
    segments = segments.drop("sequence_id", "offset")
    tiebreaker = monotonically_increasing_id().alias("tie")
    staged_df = materialize(
        segments.select(
            "length", "doc_id", "piece", tiebreaker, struct("*").alias("row")
        )
    )
    histogram = dict(staged_df.groupBy("length").count().take(capacity + 1))
    schema = ", ".join(f"{field.name} long" for field in fields(Placement))
    plan_df = create_local_table(
        spark, map(astuple, plan_sequences(histogram, capacity)), schema
    )

    sort_keys = ["doc_id", "piece", "tie"]
    n_rows = sum(histogram.values())
    n_tasks = choose_bucket_count(
        spark, estimated_bytes(staged_df), _STORED_BYTES_PER_TASK
    )
    packed_df = (
        with_row_index(
            staged_df,
            sort_keys,
            "rank",
            by=["length"],
            n_rows=n_rows,
            min_ranges=n_tasks,
        )
        .join(broadcast(plan_df), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
    )
    return packed_df.select(
        *[col("row")[name].alias(name) for name in segments.columns],
        expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``doc_ids``, ``offsets`` and ``n_tokens``."""
    segments = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(segments.alias("parts"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ).withColumn(
        "n_tokens", expr(f"octet_length(token_ids) div {TOKEN_ID_DTYPE.itemsize}")
    )
