"""Exact substring deduplication across documents, using suffix arrays.

A window is any ``length`` consecutive bytes of one document. It is a repeat if a document with a
smaller id has an identical window (following Lee et al., 2022). A suffix array of the whole corpus
would be many times its size, so windows are partitioned into independently sortable buckets:

1. Each window selects one of its q-grams as its anchor (a minimizer). This depends only on content,
   so identical windows have identical anchors. Adjacent windows usually share an anchor, and such
   a run of windows is called a stretch.
2. Anchor fingerprints are counted. An anchor that occurs once can't be part of a repeat, which
   filters out most of the text.
3. The remaining stretches are bucketed by anchor, and a suffix array finds the identical windows.
   To limit skew, each block deduplicates its stretches before the shuffle, and the windows of a hot
   anchor (one with many distinct stretches) are partitioned by a hash of the full window instead.
4. The findings (matched byte ranges) are joined back to their documents.

Input rows are packed into compressed blocks of a few megabytes. Each shuffled row is a payload that
batches one block's data for one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristline.functions.columns import column
from gristline.llm.hashing import (
    GOLDEN,
    assign_buckets,
    load_uint64_windows,
    hash_ranges,
    mix_bits,
)
from gristline.llm.ragged import (
    to_binary_cells,
    compress_cells,
    decompress_cells,
    flatten_cells,
    min_by_group,
    lengths_to_offsets,
    parent_indices,
    split_by_budget,
    find_sorted_indices,
    concat_ranges,
    run_offsets,
)
from gristline.llm.suffix_array import SuffixArray
from gristline.llm.tasks import (
    LAST_RANK,
    Batches,
    make_record_batch,
    group_by_bucket,
    choose_bucket_count,
    prepare_for_python_tasks,
    document_rank,
    releasing_shuffles,
)
from gristline.sources.storage import checkpoint

# Marks ``n_bytes`` repeated bytes at offset ``skip`` of the stretch at block offset ``start``. If
# ``n_bytes`` is 0, the stretch duplicates the same-rank stretch at ``twin`` and inherits its result.
_FINDING = np.dtype(
    [("start", "u4"), ("twin", "u4"), ("skip", "u2"), ("n_bytes", "u2")]
)
_MAX_LENGTH = 10_000
_STRETCH_BYTES_PER_STEP = 8 * 2**20
# With at most this many suffixes, three pointers fit into one sort key.
_SUFFIXES_PER_STEP = 2**16 - 1
# Stretches overlap, so they can exceed the size of their text by roughly this factor.
_MAX_GROWTH = 7
_ADDED = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


@dataclass(frozen=True)
class WindowConfig:
    """The minimum repeat ``length`` in bytes, and two settings that only affect task size.

    Each bucket holds the anchors of about ``bucket_bytes`` of text. An anchor is hot, and spread
    across all buckets, if the blocks would emit more than ``hot_stretches`` stretches for it,
    excluding one per block. Duplicates aren't counted, so a passage doesn't become hot just
    because the corpus grows.
    """

    length: int = 50
    bucket_bytes: int = 8 * 2**20
    hot_stretches: int = 10_000

    def __post_init__(self) -> None:
        if not 8 <= self.length <= _MAX_LENGTH:
            raise ValueError(f"A repeat's length must be from 8 to {_MAX_LENGTH} bytes")

    @property
    def anchor_bytes(self) -> int:
        """The anchor size: long enough to be mostly unique, short enough for many windows to share."""
        return max(8, self.length // 16 * 8)

    @property
    def per_stretch(self) -> int:
        """The maximum number of windows that can share an anchor."""
        return self.length - self.anchor_bytes + 1

    @property
    def stretch(self) -> np.dtype:
        """The record dtype of a shuffled stretch. Its ``content`` is zero-padded."""
        content = [
            ("bytes", "u1", self.length + self.per_stretch - 1),
            ("n_windows", "u2"),
        ]
        return np.dtype(
            [("content", content), ("anchor", "u4"), ("start", "u4"), ("rank", "i8")]
        )


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash fixed-length ranges of at least 8 bytes. Faster than the general ``hash_ranges``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix_bits(hashes ^ words[offset:][starts])
    return hashes


class _Block:
    """A few megabytes of rows, each with its ``rank`` and ``text``."""

    def __init__(self, serialized: pa.Table | pa.RecordBatch) -> None:
        self.number = serialized["block"][0].as_py()
        self.rows = pa.ipc.open_stream(
            serialized["rows"][0].as_buffer()
        ).read_next_batch()
        self.data, self.offsets = flatten_cells(self.rows["text"])

    @staticmethod
    def pack(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield make_record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "size": batch["text"].nbytes}
            )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def stretches(
        self, windows: WindowConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each stretch's start offset, window count and anchor fingerprint, in chunks."""
        words = load_uint64_windows(self.data)
        sizes = np.diff(self.offsets)
        tail_sizes = np.minimum(sizes, windows.length - 1)
        run_lengths = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
        is_tail = np.repeat(np.tile([False, True], len(sizes)), run_lengths)
        # A key's high half is the q-gram's hash, and its low half is the position, to break ties.
        positions = np.arange(2**16 - 1, dtype=np.uint32)
        no_anchor = 2**16 - 1
        chunk_size = len(positions) - windows.per_stretch
        n_starts = len(self.data) - windows.length + 1
        for chunk_start in range(0, n_starts, chunk_size):
            n_grams = min(chunk_size, n_starts - chunk_start) + windows.per_stretch - 1
            gram_hashes = words[chunk_start : chunk_start + n_grams] * GOLDEN >> 48
            keys = gram_hashes.astype(np.uint32) << 16 | positions[:n_grams]
            covered = 1
            while covered < windows.per_stretch:
                shift = min(covered, windows.per_stretch - covered)
                keys = np.minimum(keys[:-shift], keys[shift:])
                covered = covered + shift
            minimizers = keys.astype(np.uint16)
            minimizers[is_tail[chunk_start : chunk_start + len(minimizers)]] = no_anchor
            bounds = run_offsets(minimizers)
            valid_runs = np.flatnonzero(minimizers[bounds[:-1]] != no_anchor)
            starts = bounds[valid_runs]
            anchor_starts = chunk_start + minimizers[starts].astype(np.int64)
            hashes = _hash_windows(words, anchor_starts, windows.anchor_bytes)
            yield chunk_start + starts, bounds[valid_runs + 1] - starts, hashes

    def anchor_counts(self, windows: WindowConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted anchors and their distinct stretch counts (0 for anchors seen once)."""
        chunks = list(self.stretches(windows))
        if not chunks:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        starts, n_windows, anchors = map(np.concatenate, zip(*chunks))
        order = np.argsort(anchors)
        runs = run_offsets(anchors[order])
        sizes = np.diff(runs)
        repeated = np.flatnonzero(sizes > 1)
        indices = order[concat_ranges(runs[repeated], sizes[repeated])]
        ends = starts[indices] + n_windows[indices] + windows.length - 1
        content_hashes = hash_ranges(
            load_uint64_windows(self.data), starts[indices], ends
        )
        # A 32-bit fingerprint is enough, since this count only affects partitioning.
        pairs = np.sort(
            np.repeat(repeated, sizes[repeated]) << 32
            | content_hashes.astype(np.uint32)
        )
        counts = np.bincount(pairs[run_offsets(pairs)[:-1]] >> 32, minlength=len(sizes))
        return anchors[order[runs[:-1]]], counts.astype(np.uint32)


def _build_replies(
    anchors: np.ndarray, blocks: np.ndarray, is_hot: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(blocks)
    # Truncating shared anchors to 32 bits only risks extra candidates. Hot anchors keep all 64 bits,
    # because every block must agree on which are hot.
    shared = to_binary_cells(anchors.astype(np.uint32), offsets)
    hot = to_binary_cells(anchors[is_hot], lengths_to_offsets(is_hot)[offsets])
    return pa.record_batch(
        {"block": blocks[offsets[:-1]], "shared": shared, "hot": hot}
    )


def _count_anchors(payloads: Batches, windows: WindowConfig) -> Batches:
    """Count one bucket's anchors and yield the replies, flushing hot anchors early to save memory."""
    buffer, hot_anchors, n_pending = [], np.zeros(0, np.uint64), 0

    def flush(is_last: bool) -> pa.RecordBatch:
        nonlocal hot_anchors, n_pending
        anchors, counts, blocks = map(np.concatenate, zip(*buffer))
        group_ids = pc.dictionary_encode(anchors).indices.to_numpy()
        is_hot = (
            np.bincount(group_ids, np.maximum(counts, 1) - 1) > windows.hot_stretches
        )[group_ids]
        is_hot |= find_sorted_indices(hot_anchors, anchors) >= 0
        should_emit = (
            is_hot | (counts > 0) | (np.bincount(group_ids) > 1)[group_ids]
            if is_last
            else is_hot
        )
        buffer[:] = [
            (anchors[~should_emit], counts[~should_emit], blocks[~should_emit])
        ]
        hot_anchors, n_pending = np.union1d(hot_anchors, anchors[is_hot]), len(
            buffer[0][0]
        )
        return _build_replies(
            anchors[should_emit], blocks[should_emit], is_hot[should_emit]
        )

    for batch in payloads:
        anchors, offsets = flatten_cells(batch["anchors"], np.uint64)
        counts, _ = flatten_cells(batch["counts"], np.uint32)
        buffer.append((anchors, counts, np.repeat(batch["block"], np.diff(offsets))))
        if (
            sum(len(chunk[0]) for chunk in buffer)
            > 2 * n_pending + windows.bucket_bytes // 8
        ):
            yield flush(is_last=False)
    yield flush(is_last=True)


def _shared_anchors(
    blocks: DataFrame, windows: WindowConfig, n_buckets: int
) -> DataFrame:
    """Return payloads of each ``block``'s ``shared`` anchors and the subset that is ``hot``."""

    def count_in_blocks(batches: Batches) -> Batches:
        for block in (
            _Block(batch.slice(i)) for batch in batches for i in range(len(batch))
        ):
            anchors, counts = block.anchor_counts(windows)
            buckets = assign_buckets(anchors, n_buckets)
            offsets = run_offsets(buckets)
            yield make_record_batch(
                {
                    "bucket": buckets[offsets[:-1]],
                    "block": block.number,
                    "anchors": to_binary_cells(anchors, offsets),
                    "counts": to_binary_cells(counts, offsets),
                }
            )

    def count_in_bucket(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_anchors(payloads, windows)

    schema = "bucket int, block long, anchors binary, counts binary"
    grouped_counts = group_by_bucket(
        blocks.mapInArrow(count_in_blocks, schema), n_buckets
    )
    return grouped_counts.applyInArrow(
        count_in_bucket, "block long, shared binary, hot binary"
    )


def _is_in_payloads(anchors: np.ndarray, payloads: pa.ChunkedArray) -> np.ndarray:
    value_set, _ = flatten_cells(payloads, anchors.dtype)
    return pc.is_in(anchors, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _find_candidates(
    block: _Block, replies: pa.Table, windows: WindowConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the stretches that have a shared anchor and their partitioning hashes, in chunks."""
    starts, n_windows, anchors = map(np.concatenate, zip(*block.stretches(windows)))
    is_shared = _is_in_payloads(anchors.astype(np.uint32), replies["shared"])
    starts = starts[is_shared]
    n_windows = n_windows[is_shared]
    anchors = anchors[is_shared]
    is_hot = _is_in_payloads(anchors, replies["hot"])
    n_parts = np.where(is_hot, n_windows, 1)
    n_windows = np.where(is_hot, 1, n_windows)

    width = windows.length + windows.per_stretch - 1
    byte_windows = sliding_window_view(
        np.append(block.data, np.zeros(width, np.uint8)), width
    )
    content_masks = np.arange(width) < np.arange(windows.length - 1, width + 1)[:, None]
    words = load_uint64_windows(block.data)
    ranks = block.rows["rank"].to_numpy()
    for lo, hi in split_by_budget(n_parts, _STRETCH_BYTES_PER_STEP // width):
        parents = lo + parent_indices(n_parts[lo:hi])
        positions = concat_ranges(starts[lo:hi], n_parts[lo:hi])
        hashes = anchors[parents]
        hot_positions = positions[is_hot[parents]]
        hashes[is_hot[parents]] = _hash_windows(words, hot_positions, windows.length)
        stretches = np.empty(len(positions), windows.stretch)
        stretches["content"]["bytes"] = (
            byte_windows[positions] * content_masks[n_windows[parents]]
        )
        stretches["content"]["n_windows"] = n_windows[parents]
        stretches["anchor"], stretches["start"] = hashes.astype(np.uint32), positions
        stretches["rank"] = ranks[block.document_at(positions)]
        yield stretches, hashes


def _find_duplicate_spans(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each stretch's content group id, and whether it has a duplicate with a smaller rank."""
    width = stretches.dtype["content"].itemsize
    contents = (
        stretches.view(np.uint8).reshape(-1, stretches.itemsize)[:, :width].ravel()
    )
    cells = to_binary_cells(contents, width * np.arange(len(stretches) + 1))
    group_ids = pc.dictionary_encode(cells).indices.to_numpy()
    return group_ids, stretches["rank"] > min_by_group(group_ids, stretches["rank"])


def _build_findings(stretches: np.ndarray, **fields: np.ndarray) -> np.ndarray:
    findings = np.zeros(len(stretches), _FINDING)
    for name, values in {"start": stretches["start"], **fields}.items():
        findings[name] = values
    return findings


def _span_byte_lengths(stretches: np.ndarray, windows: WindowConfig) -> np.ndarray:
    return stretches["content"]["n_windows"].astype(np.int64) + windows.length - 1


def _emit_candidates(
    block: _Block, replies: pa.Table, windows: WindowConfig, n_buckets: int
) -> Batches:
    """Yield per-bucket payloads of the block's deduplicated candidates.

    One payload in each batch also carries the findings from this map-side deduplication.
    """
    for stretches, hashes in _find_candidates(block, replies, windows):
        group_ids, is_repeat = _find_duplicate_spans(stretches)
        indices = np.arange(len(stretches))
        canonical_indices = min_by_group(
            group_ids, np.where(is_repeat, len(indices), indices)
        )
        n_bytes = np.where(is_repeat, _span_byte_lengths(stretches, windows), 0)
        findings = _build_findings(
            stretches, twin=stretches["start"][canonical_indices], n_bytes=n_bytes
        )
        findings = findings[canonical_indices != indices]

        distinct_indices = np.flatnonzero(canonical_indices == indices)
        distinct_indices = distinct_indices[np.argsort(hashes[distinct_indices])]
        buckets = assign_buckets(hashes[distinct_indices], n_buckets)
        offsets = run_offsets(buckets)
        findings_row = len(findings) % (len(offsets) - 1)
        yield make_record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "block": block.number,
                "stretches": compress_cells(
                    to_binary_cells(stretches.take(distinct_indices), offsets)
                ),
                "findings": to_binary_cells(
                    findings, (np.arange(len(offsets)) > findings_row) * len(findings)
                ),
            }
        )


def _sort_suffixes(stretches: np.ndarray, windows: WindowConfig) -> np.ndarray:
    """Return one finding per stretch, using a suffix array over the distinct stretches."""
    group_ids, _ = _find_duplicate_spans(stretches)
    distinct = stretches.take(np.unique(group_ids, return_index=True)[1])
    texts = distinct["content"]["bytes"]
    n_windows = distinct["content"]["n_windows"]
    starts = texts.shape[1] * np.arange(len(texts))
    index = SuffixArray(
        texts.ravel(),
        concat_ranges(starts, _span_byte_lengths(distinct, windows)),
        windows.length,
    )
    distinct["rank"][group_ids] = min_by_group(group_ids, stretches["rank"])
    min_ranks = np.full((len(texts), windows.per_stretch), LAST_RANK)
    min_ranks[np.arange(windows.per_stretch) < n_windows[:, None]] = min_by_group(
        index.pointers[concat_ranges(starts, n_windows)],
        np.repeat(distinct["rank"], n_windows),
    )
    is_repeat = stretches["rank"][:, None] > min_ranks.take(group_ids, axis=0)

    # All windows of a stretch overlap, so its first and last repeats cover everything in between.
    n_leading = is_repeat.argmax(axis=1)
    n_trailing = is_repeat[:, ::-1].argmax(axis=1)
    n_bytes = (texts.shape[1] - n_leading - n_trailing) * is_repeat.any(axis=1)
    return _build_findings(stretches, skip=n_leading, n_bytes=n_bytes)


def _route_to_blocks(findings: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    matched = np.flatnonzero(findings["n_bytes"])
    matched = matched[np.argsort(blocks[matched])]
    offsets = run_offsets(blocks[matched])
    return pa.record_batch(
        {
            "block": blocks[matched[offsets[:-1]]],
            "findings": to_binary_cells(findings[matched], offsets),
        }
    )


def _search_bucket(payloads: Batches, windows: WindowConfig) -> Batches:
    """Yield one bucket's findings, deduplicating the buffer whenever it grows too large."""
    buffer, compacted_bytes = [], 0

    def concat_buffer() -> tuple[np.ndarray, np.ndarray]:
        data, blocks = map(np.concatenate, zip(*buffer))
        return data.view(windows.stretch), blocks

    def deduplicate_buffer() -> pa.RecordBatch:
        stretches, blocks = concat_buffer()
        _, is_repeat = _find_duplicate_spans(stretches)
        buffer[:] = [
            (stretches.compress(~is_repeat).view(np.uint8), blocks[~is_repeat])
        ]
        n_bytes = np.where(is_repeat, _span_byte_lengths(stretches, windows), 0)
        return _route_to_blocks(_build_findings(stretches, n_bytes=n_bytes), blocks)

    for batch in payloads:
        map_side_findings = pa.record_batch(
            {name: batch[name] for name in ("block", "findings")}
        )
        yield map_side_findings.filter(
            pc.binary_length(batch["findings"]).to_numpy() > 0
        )
        stretches, offsets = flatten_cells(
            decompress_cells(batch["stretches"]), windows.stretch
        )
        buffer.append(
            (stretches.view(np.uint8), np.repeat(batch["block"], np.diff(offsets)))
        )
        if (
            sum(len(data) for data, _ in buffer)
            > 2 * compacted_bytes + _MAX_GROWTH * windows.bucket_bytes
        ):
            yield deduplicate_buffer()
            compacted_bytes = len(buffer[0][0])

    stretches, blocks = concat_buffer()
    order = np.argsort(stretches["anchor"])
    sizes = np.diff(run_offsets(stretches["anchor"][order]))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bounds = lengths_to_offsets(sizes)
    width = windows.length + windows.per_stretch - 1
    # Each chunk has only a few findings per block, so emit those of all chunks together.
    findings = np.zeros(len(stretches), _FINDING)
    for lo, hi in split_by_budget(sizes, _SUFFIXES_PER_STEP // width):
        indices = order[bounds[lo] : bounds[hi]]
        findings[indices] = _sort_suffixes(stretches.take(indices), windows)
    yield _route_to_blocks(findings, blocks)


def _compute_removed_spans(
    block: _Block, findings: np.ndarray, whole_characters: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the byte ranges to remove from the block, merged and sorted."""
    direct = findings[findings["n_bytes"] > 0]
    references = findings[findings["n_bytes"] == 0]
    direct = direct[np.argsort(direct["start"])]
    source_indices = find_sorted_indices(direct["start"], references["twin"])
    inherited = direct[source_indices[source_indices >= 0]]
    inherited["start"] = references["start"][source_indices >= 0]
    resolved = np.concatenate([direct, inherited])
    resolved = resolved[np.argsort(resolved["start"], stable=True)]
    starts = resolved["start"].astype(np.int64) + resolved["skip"]
    ends = starts + resolved["n_bytes"]

    doc_indices = block.document_at(starts)
    if whole_characters:
        is_continuation = np.append(block.data & 0xC0 == 0x80, False)
        is_continuation[block.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    runs = run_offsets(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    return starts[runs[:-1]], ends[runs[1:] - 1]


def _append_kept_bytes(
    block: _Block, findings: np.ndarray, whole_characters: bool
) -> pa.Table:
    starts, ends = _compute_removed_spans(block, findings, whole_characters)
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    is_kept = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(starts, block.offsets)
    kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    rows = block.rows.append_column(
        "removed_spans", pa.ListArray.from_arrays(span_offsets, spans)
    )
    kept_bytes = to_binary_cells(block.data[is_kept], kept_offsets)
    return pa.table(rows.append_column("kept_bytes", kept_bytes))


def _search_blocks(blocks: DataFrame, windows: WindowConfig) -> DataFrame:
    """Search all blocks for repeats and return payloads of ``findings`` keyed by ``block``."""
    n_bytes = blocks.agg(zeroifnull(F.sum("size"))).first()[0]
    n_buckets = choose_bucket_count(blocks.sparkSession, n_bytes, windows.bucket_bytes)
    shared_anchors = checkpoint(_shared_anchors(blocks, windows, n_buckets))
    payload_schema = pa.schema(
        {
            "bucket": "int32",
            "block": "int64",
            "stretches": "binary",
            "findings": "binary",
        }
    )

    def emit_candidates(serialized: pa.Table, replies: pa.Table) -> pa.Table:
        if not replies.num_rows:
            return payload_schema.empty_table()
        return pa.Table.from_batches(
            _emit_candidates(_Block(serialized), replies, windows, n_buckets)
        )

    def search(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_bucket(payloads, windows)

    cogrouped = blocks.groupBy("block").cogroup(shared_anchors.groupBy("block"))
    candidates = cogrouped.applyInArrow(
        emit_candidates, "bucket int, block long, stretches binary, findings binary"
    )
    return group_by_bucket(candidates, n_buckets).applyInArrow(
        search, "block long, findings binary"
    )


def _strip_repeated_spans(
    documents: DataFrame, windows: WindowConfig, whole_characters: bool
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, nesting input columns except ``text`` in ``others``."""
    other_columns = struct(*map(column, documents.drop("text").columns))
    ranked = documents.select(
        other_columns.alias("others"), document_rank(documents).alias("rank"), "text"
    )
    with releasing_shuffles(documents.sparkSession):
        packed = prepare_for_python_tasks(ranked).mapInArrow(
            _Block.pack, "rows binary, size long"
        )
        blocks = checkpoint(packed.withColumn("block", monotonically_increasing_id()))
        findings_df = checkpoint(_search_blocks(blocks, windows))

    schema = StructType(
        ranked.schema.fields + StructType.fromDDL(_ADDED).fields
    ).toNullable()
    # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
    utc_schema = to_arrow_schema(schema)

    def apply_findings(serialized: pa.Table, payloads: pa.Table) -> pa.Table:
        findings, _ = flatten_cells(payloads["findings"], _FINDING)
        return _append_kept_bytes(_Block(serialized), findings, whole_characters).cast(
            utc_schema
        )

    return (
        blocks.groupBy("block")
        .cogroup(findings_df.groupBy("block"))
        .applyInArrow(apply_findings, schema)
    )


def _original_columns(documents: DataFrame) -> list[Column]:
    """Return expressions that restore the input columns after ``_strip_repeated_spans``."""
    other_columns = {
        name: col("others")[name] for name in documents.drop("text").columns
    }
    return [
        other_columns.get(name, col("text")).alias(name) for name in documents.columns
    ]


def find_repeats(
    documents: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Add each text's repeated UTF-8 byte ranges as ``removed_spans``, and the rest as ``kept_bytes``.

    A byte is removed if a window covering it also occurs in a document with a smaller ``doc_id``,
    so the first document to contain a passage keeps every occurrence of it. Rows with equal ids are
    not deduplicated against each other, and null ids sort last. A null or short text has no
    windows. Spans are merged, sorted and half-open: ``[start, end)``.
    """
    documents = documents.drop("removed_spans", "kept_bytes")
    deduplicated = _strip_repeated_spans(documents, windows, whole_characters=False)
    return deduplicated.select(
        *_original_columns(documents), "removed_spans", "kept_bytes"
    )


def remove_repeats(
    documents: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, extended to character boundaries.

    No rows are dropped, and a null text stays null.
    """
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    deduplicated = _strip_repeated_spans(documents, windows, whole_characters=True)
    return deduplicated.withColumn("text", text).select(*_original_columns(documents))
