"""Exact k-nearest-neighbour search by inner product, implemented as a block join.

Queries and candidates are hash-partitioned into blocks, and each vector is quantised to int8 with
a per-vector scale. A tile is the integer matrix product of two blocks. The norms of the
quantisation residuals bound each product's error, so a candidate whose upper bound is below the
k-th best lower bound can be pruned. The few remaining candidates are rescored in double precision
and merged into one heap per query. Quantisation is only an optimisation: the result is identical
to an exact search.

Each task processes a group of query blocks (keyed by ``team``) and a group of candidate blocks
(keyed by ``lane``), so that every shuffled block is reused for several tiles.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gristline.functions.columns import is_finite
from gristline.llm.ragged import concat_ranges, run_offsets
from gristline.llm.tasks import use_small_batches

BLOCKS_PER_TASK = 8

_QUERIES_PER_STEP = 64
_COMPONENTS_PER_STEP = 2**20
# Up to this dimension, float32 represents every int8 dot product exactly.
_MAX_EXACT_FLOAT32_DIM = 2**24 // 127**2
# Tolerance for float64 rounding error, relative to a vector's norm.
_EPSILON = 1e-9
_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})


@dataclass(frozen=True)
class _QuantisedBlock:
    """A block of vectors and their int8 codes. ``scale * code`` is within ``error`` of the vector."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> _QuantisedBlock:
        vectors_f64 = vectors.astype(np.float64)
        scale = np.abs(vectors_f64).max(axis=1) / 127
        scaled = vectors_f64 / scale[:, None]
        codes = np.rint(scaled)
        norm = scale * np.linalg.norm(scaled, axis=1)
        error = scale * np.linalg.norm(scaled - codes, axis=1) + _EPSILON * norm
        return cls(ids, vectors, codes.astype(np.int8), scale, error, norm)

    @classmethod
    def from_bytes(cls, content: pa.Buffer) -> _QuantisedBlock:
        reader = io.BytesIO(content)
        return cls(*[np.load(reader) for _ in fields(cls)])

    def to_bytes(self) -> bytes:
        writer = io.BytesIO()
        for field in fields(self):
            np.save(writer, getattr(self, field.name))
        return writer.getvalue()

    def __getitem__(self, row_slice: slice) -> _QuantisedBlock:
        return _QuantisedBlock(
            *[getattr(self, field.name)[row_slice] for field in fields(self)]
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    all_finite = forall(
        vector, lambda x: coalesce(is_finite(x.cast("double")), lit(False))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & all_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"), vector, size(vector).alias("dimension")
    )


def _build_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    """Return the serialised blocks, one row per ``dimension`` and ``block``, and the block count."""

    def serialise_block(vectors: pa.Table) -> pa.Table:
        matrix = vectors["embedding"].combine_chunks().flatten().to_numpy()
        block = _QuantisedBlock.quantise(
            vectors["vec_id"].to_numpy(), matrix.reshape(len(vectors), -1)
        )
        keys = {name: vectors[name][:1] for name in ("dimension", "block")}
        return pa.table({**keys, "content": [block.to_bytes()]})

    n_components = df.agg(F.sum(array_size("embedding"))).first()[0] or 1
    n_blocks = math.ceil(n_components / block_components)
    block_id = pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)).cast("int")
    grouped = (
        _filter_valid_vectors(df)
        .distinct()
        .withColumn("block", block_id)
        .groupBy("dimension", "block")
    )
    return (
        grouped.applyInArrow(
            serialise_block, "dimension int, block int, content binary"
        ),
        n_blocks,
    )


def _prune_candidates(
    queries: _QuantisedBlock,
    candidates: _QuantisedBlock,
    products: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the pairs that could be in the tile's top k and meet the query's threshold."""
    estimate = products * candidates.scale
    estimate *= queries.scale[:, None]
    # Bound the quantisation error from both sides using the Cauchy-Schwarz inequality.
    factors = np.vstack([candidates.error, candidates.norm + candidates.error])
    error_bound = np.column_stack([queries.norm, queries.error]) @ factors
    is_not_self = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) > k and np.isinf(thresholds).any():
        lower_bound = np.where(is_not_self, estimate - error_bound, -np.inf)
        thresholds = np.maximum(
            thresholds, np.partition(lower_bound, -k, axis=1)[:, -k]
        )
    estimate += error_bound
    return np.nonzero((estimate >= thresholds[:, None]) & is_not_self)


def _exact_top_k(
    queries: _QuantisedBlock,
    candidates: _QuantisedBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    k: int,
) -> Iterator[tuple[int, float, int]]:
    """Rescore the pairs and return each query's top k as (query index, exact score, candidate id)."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, _COMPONENTS_PER_STEP // queries.vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch_slice = slice(start, start + batch_size)
        terms = queries.vectors[query_idx[batch_slice]].astype(np.float64)
        terms *= candidates.vectors[candidate_idx[batch_slice]]
        # Sum from left to right so that identical vectors get identical scores in every tile.
        scores[batch_slice] = np.cumsum(terms, axis=1)[:, -1]
    ids = candidates.ids[candidate_idx]
    order = np.lexsort([ids, -scores, query_idx])
    query_offsets = run_offsets(query_idx)
    top_k = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return zip(query_idx[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist())


def _search(
    queries: _QuantisedBlock, blocks: Iterator[_QuantisedBlock], k: int
) -> pa.RecordBatch:
    """Return each query's k nearest neighbours across the given candidate blocks."""
    heaps = [[] for _ in queries.ids]
    # Multiply the integer codes as floats, because float matrix multiplication is faster.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIM else np.float64
    )
    for candidates in blocks:
        codes = candidates.codes.astype(exact_dtype).T
        for start in range(0, len(heaps), _QUERIES_PER_STEP):
            batch_slice = slice(start, start + _QUERIES_PER_STEP)
            batch, batch_heaps = queries[batch_slice], heaps[batch_slice]
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in batch_heaps]
            )
            pairs = _prune_candidates(
                batch,
                candidates,
                batch.codes.astype(exact_dtype) @ codes,
                thresholds,
                k,
            )
            for query_idx, score, vec_id in _exact_top_k(batch, candidates, *pairs, k):
                heap = batch_heaps[query_idx]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
    results = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for score, negated_id in heap
    ]
    return pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def plan_task_grid(
    n_query_blocks: int, n_candidate_blocks: int, n_cores: int
) -> tuple[int, int]:
    """Return the number of query groups and candidate groups.

    Uses the fewest groups allowed by ``BLOCKS_PER_TASK``, adding more only to occupy idle cores.
    """
    n_query_groups, n_candidate_groups = (
        -(-n // BLOCKS_PER_TASK) for n in (n_query_blocks, n_candidate_blocks)
    )
    n_query_groups = max(
        n_query_groups, min(n_query_blocks, n_cores // n_candidate_groups)
    )
    return n_query_groups, max(
        n_candidate_groups, min(n_candidate_blocks, n_cores // n_query_groups)
    )


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_components: int = 2**19
) -> DataFrame:
    """Return each query's top k candidates by inner product, or all of them if there are fewer.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The output columns are ``query_id``,
    a 1-based ``rank``, the candidate's ``vec_id`` and ``score``. Ties are broken by ascending id.

    A candidate must have the same dimension as the query and a different id. Rows with a null id
    are ignored, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Rows are deduplicated, and distinct queries with the same id share one result list.
    ``block_components`` is the approximate number of vector components per block and only affects
    task size.
    """
    spark = queries.sparkSession
    use_small_batches(spark)
    query_blocks, n_query_blocks = _build_blocks(queries, block_components)
    candidate_blocks, n_candidate_blocks = _build_blocks(candidates, block_components)
    n_query_groups, n_candidate_groups = plan_task_grid(
        n_query_blocks, n_candidate_blocks, spark.sparkContext.defaultParallelism
    )

    def group_by_task(
        blocks: DataFrame, query_group: Column, candidate_group: Column
    ) -> GroupedData:
        keyed_df = blocks.select(
            "dimension",
            query_group.alias("team"),
            candidate_group.alias("lane"),
            "content",
        )
        return keyed_df.groupBy("dimension", "team", "lane")

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = []
        for content in query_table["content"]:
            blocks = (
                _QuantisedBlock.from_bytes(cell.as_buffer())
                for cell in candidate_table["content"]
            )
            results.append(
                _search(_QuantisedBlock.from_bytes(content.as_buffer()), blocks, k)
            )
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    cogrouped = group_by_task(
        query_blocks, col("block") % n_query_groups, explode_range(n_candidate_groups)
    ).cogroup(
        group_by_task(
            candidate_blocks,
            explode_range(n_query_groups),
            col("block") % n_candidate_groups,
        )
    )
    scored_df = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
