"""Pack encoded documents into fixed-length examples and batches for language models.

Input documents have the ``tokenizing`` output schema: a key, ``input_ids`` and ``n_tokens``.
Token IDs are always processed as arrays, never exploded to one row per token.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gristline.functions.arrays import attention_mask, count_leading, pad_or_truncate
from gristline.functions.columns import array_literal
from gristline.operators.ordering import MAX_RANGES, with_row_index, with_running_totals
from gristline.operators.tokenizing import PAD_ID, fill_rare_ids
from gristline.sources.storage import materialize

TOKENS_PER_PARTITION = 2**25


def pad_sequences(examples: DataFrame, length: int) -> DataFrame:
    """Pad or truncate ``input_ids`` to ``length`` and mark real tokens in ``attention_mask``."""
    ids = col("input_ids")
    return examples.withColumns(
        {
            "input_ids": pad_or_truncate(ids, length, PAD_ID),
            "attention_mask": attention_mask(size(ids), length),
        }
    )


def split_into_chunks(examples: DataFrame, length: int) -> DataFrame:
    """Split ``input_ids`` into padded chunks indexed by ``chunk_no``, without dropping tokens."""
    last_chunk = expr(f"int(greatest(size(input_ids) - 1, 0) DIV {length})")
    exploded = examples.withColumn("chunk_no", explode(sequence(lit(0), last_chunk)))
    chunk = F.slice("input_ids", col("chunk_no") * length + 1, length)
    return pad_sequences(exploded.withColumn("input_ids", chunk), length)


def split_into_segments(
    documents: DataFrame, keep: Sequence[str], block_size: int
) -> DataFrame:
    """Split each document into one row per ``block_no`` it overlaps, given its token ``offset``."""
    first = f"offset DIV {block_size}"
    last = f"(offset + size(input_ids) - 1) DIV {block_size}"
    blocks = when(size("input_ids") > 0, expr(f"sequence({first}, {last})"))

    def slice_segment(block_no: Column) -> Column:
        block_start = (block_no * block_size - col("offset")).cast("int")
        start = greatest(block_start, lit(0))
        ids = F.slice("input_ids", start + 1, block_start + block_size - start)
        return struct(block_no.alias("block_no"), ids.alias("input_ids"))

    return documents.select(*keep, "offset", inline(transform(blocks, slice_segment)))


def assemble_blocks(segments: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``split_into_segments`` output into blocks. ``first_key`` is a block's lowest key."""
    sorted_segments = sort_array(collect_list(struct("offset", "input_ids")))
    return segments.groupBy(*by, "block_no").agg(
        F.min(key).alias("first_key"),
        flatten(sorted_segments["input_ids"]).alias("input_ids"),
    )


def collate(
    examples: DataFrame, batch_keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Collect ``order`` and ``columns`` into arrays sorted by ``order``, one row per batch."""
    sorted_examples = sort_array(collect_list(struct(order, *columns)))
    batches = examples.groupBy(*batch_keys).agg(sorted_examples.alias("members"))
    array_cols = [col("members")[name].alias(name) for name in (order, *columns)]
    return batches.select(*batch_keys, *array_cols)


def _get_boundary_keys(offsets: DataFrame, key: str, tokens_per_part: int) -> list:
    """Return the key of the document in which each partition after the first starts."""
    first = expr(f"greatest((offset + {tokens_per_part - 1}) DIV {tokens_per_part}, 1)")
    last = expr(f"(offset + n_tokens - 1) DIV {tokens_per_part}")
    boundary_docs = offsets.filter(first <= last).select(
        explode(sequence(first, last)), key
    )
    return [key for _, key in sorted(boundary_docs.collect())]


def _partition_by_boundaries(
    df: DataFrame, key: str, bounds: list, n_parts: int
) -> DataFrame:
    """Range-partition by key into ``_part``, replicating boundary documents across partitions."""
    boundary_keys = array_literal(
        bounds, f"array<{df.schema[key].dataType.simpleString()}>"
    )
    first = count_leading(boundary_keys, len(bounds), lambda bound: bound < col(key))
    last = count_leading(boundary_keys, len(bounds), lambda bound: bound <= col(key))
    exploded = df.withColumn("_part", explode(sequence(first, last)))
    return exploded.repartitionById(n_parts, "_part")


def pack_batches(
    documents: DataFrame,
    key: str,
    block_size: int,
    batch_size: int,
    pad_tail: bool = False,
    rare_ids: DataFrame | None = None,
) -> DataFrame:
    """Concatenate documents in key order into one token stream and split it into batches of blocks.

    Each row is one ``batch_no``, with per-block arrays ``block_no``, ``first_key``, ``input_ids``
    and ``attention_mask``. The final partial block is dropped unless ``pad_tail`` is set.
    Each partition holds a contiguous range of tokens, so written files are ordered by file name.

    Documents are shuffled once, by key, directly to their target partition. Their token offsets
    and the ``rare_ids`` from ``WordEncoder.encode_apart`` are co-partitioned and joined there.
    """
    lengths = documents.select(key, "n_tokens")
    n_documents, n_tokens = lengths.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    amounts = {"offset": col("n_tokens")}
    offsets = materialize(
        with_running_totals(lengths, [key], amounts, n_rows=n_documents)
    )

    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_parts = min(max(cores, math.ceil(n_tokens / TOKENS_PER_PARTITION)), MAX_RANGES)
    batches_per_part = n_tokens // (block_size * batch_size * n_parts) + 1
    bounds = _get_boundary_keys(
        offsets, key, batches_per_part * batch_size * block_size
    )
    partitioned = _partition_by_boundaries(documents, key, bounds, n_parts)
    partitioned = partitioned.join(
        _partition_by_boundaries(offsets.drop("n_tokens"), key, bounds, n_parts),
        ["_part", key],
    )
    if rare_ids is not None:
        partitioned_rare_ids = _partition_by_boundaries(rare_ids, key, bounds, n_parts)
        partitioned = fill_rare_ids(
            partitioned.join(partitioned_rare_ids, ["_part", key], "left")
        )
    segments = (
        split_into_segments(partitioned, ["_part", key], block_size)
        .withColumn("batch_no", expr(f"block_no DIV {batch_size}"))
        .filter(f"batch_no DIV {batches_per_part} = _part")
    )
    if not pad_tail:
        segments = segments.filter(col("block_no") < n_tokens // block_size)

    # Both aggregations below group by the partition ID, so neither needs another shuffle.
    batch_keys = ["_part", "batch_no"]
    blocks = pad_sequences(assemble_blocks(segments, key, batch_keys), block_size)
    batches = collate(
        blocks, batch_keys, "block_no", ["first_key", "input_ids", "attention_mask"]
    )
    return batches.sortWithinPartitions("batch_no").drop("_part")


def shard_round_robin(
    df: DataFrame, key: str, n_shards: int, batch_size: int = 1, first_index: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` round-robin in key order, and a ``batch_no`` within its shard."""
    index = f"(_index + {first_index}L)"
    shard_cols = {
        "shard": expr(f"int({index} % {n_shards})"),
        "batch_no": expr(f"{index} DIV {n_shards * batch_size}"),
    }
    return with_row_index(df, [key], "_index").withColumns(shard_cols).drop("_index")
