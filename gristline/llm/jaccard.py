"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are counted and deduplicated to one representative.
2. Sets that collide in a band of their MinHash signatures are candidates. Each LSH bucket is a
   tile, the unit of work for a task. A hot bucket is first filtered (see ``crowds``) and split into
   parts of bounded size, and each pair of parts with unresolved candidates forms a tile.
3. Within a tile, MinHash values are compared band by band, and a pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance (BayesLSH-Lite,
   Satuluri and Parthasarathy, 2012). This needs only the signatures.
4. Shingles are fetched only for sets in the remaining pairs, and those pairs are verified exactly.

Pairs are never shuffled out of their tile. Each tile emits every member's edge count and one edge
that preserves connectivity. The clusters are the connected components of those edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gristline.llm.components import find_component_roots, find_local_roots
from gristline.llm.crowds import OUTLIER_GROUP, classify_by_bounds
from gristline.llm.hashing import mix_bits, shingles, split_words
from gristline.llm.minhash import (
    compute_band_keys,
    bands_needed,
    count_matching_minhashes,
)
from gristline.llm.ragged import (
    to_binary_cells,
    lengths_to_offsets,
    parent_indices,
    split_by_budget,
    concat_ranges,
    run_offsets,
)
from gristline.llm.tasks import (
    LAST_RANK,
    Batches,
    prepare_for_python_tasks,
    document_rank,
    releasing_shuffles,
)
from gristline.operators.joins import skew_aware_join
from gristline.sources.storage import checkpoint, materialize, scratch_scope
from gristline.sources.tables import create_local_table

_NODE_SCHEMA = "struct<rank: long, text_hash: long>"
_TILE_KEYS = ["band", "key", "first_part", "second_part"]
_PAIRS_PER_STEP = 2**18
_SHINGLES_PER_STEP = 2048
# At this many pairs per member or more, a matrix product is faster than pairwise intersections.
_DENSE_PAIRS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for the similarity join.

    ``tolerance`` bounds both the probability that a pair at the threshold collides in no band, and
    the posterior probability at which a pair is pruned. There are no false positives. ``part_sets``
    and ``part_shingles`` roughly cap the sets and shingles per bucket part, and only affect task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    band_rows: int = 5
    part_sets: int = 1024
    part_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("The threshold and the tolerance must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        """The number of LSH bands, which is the length of a signature."""
        return bands_needed(self.threshold, self.band_rows, self.tolerance)

    def matches_needed(self, n_compared: int) -> int:
        """Return the minimum number of MinHash matches out of ``n_compared`` to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. The probability that it reaches t equals P(Binomial(n + 1, t) <= m).
        """
        if self.threshold == 1:
            return n_compared
        n, posterior = n_compared + 1, 0.0
        for m in range(n):
            log_prob = m * math.log(self.threshold) + (n - m) * math.log1p(
                -self.threshold
            )
            posterior += math.exp(math.log(math.comb(n, m)) + log_prob)
            if posterior >= self.tolerance:
                return m
        return n_compared


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    hashes, offsets = shingles(split_words(texts), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1]] = True
    return hashes[is_new], lengths_to_offsets(is_new)[offsets]


def _node_key(documents: DataFrame) -> Column:
    """Build a sortable document key, shared only by rows with the same id and text."""
    text_hash = xxhash64(documents["text"])
    return struct(document_rank(documents).alias("rank"), text_hash.alias("text_hash"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the 128-bit ``digest``, ``size`` and ``signature`` of each row's shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            hashes, offsets = _build_shingle_sets(batch["text"], config.shingle_words)
            sums = [
                np.add.reduceat(terms, offsets[:-1])
                for terms in (hashes, mix_bits(hashes))
            ]
            keys = compute_band_keys(hashes, offsets, config.n_bands, config.band_rows)
            rows = np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "digest": to_binary_cells(np.column_stack(sums).ravel(), 2 * rows),
                    "size": np.diff(offsets),
                    "signature": pa.ListArray.from_arrays(
                        rows * config.n_bands, keys.ravel().view(np.int64)
                    ),
                }
            )

    schema = f"node {_NODE_SCHEMA}, digest binary, size long, signature array<long>"
    return prepare_for_python_tasks(texts).mapInArrow(sketch_batches, schema)


def _n_parts(config: SimilarityConfig) -> Column:
    """Return an aggregate for the number of parts needed, based on set count and total ``size``."""
    load = greatest(count("*") / config.part_sets, F.sum("size") / config.part_shingles)
    return ceil(load).cast("int")


def _get_bucket_members(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per set per non-singleton bucket, with a ``crowd`` id for hot buckets."""
    entries = sets.select("node", "size", posexplode("signature").alias("band", "key"))
    hot_bucket_id = when(
        _n_parts(config) > 1, F.min(shiftrightunsigned(xxhash64("node"), 1))
    )
    buckets = entries.groupBy("band", "key").agg(
        count("*").alias("n"), hot_bucket_id.alias("crowd")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    return materialize(skew_aware_join(entries, shared_buckets, ["band", "key"]))


def _assign_tiles(members: DataFrame, part: Column, other_part: Column) -> DataFrame:
    paired = members.select(
        "band", "key", "node", part.alias("part"), other_part.alias("other")
    )
    first = least("part", "other")
    second = greatest("part", "other")
    return paired.select("band", "key", first, second, "part", "node").toDF(
        *_TILE_KEYS, "part", "node"
    )


def _build_hot_bucket_tiles(
    hot_members: DataFrame, classified: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split hot buckets into tiles, skipping isolated sets and pairs within the largest group."""
    remaining = hot_members.join(classified, "node", "left").filter(
        "is_lonely IS NOT TRUE"
    )
    groups = remaining.groupBy("band", "key", "camp").agg(_n_parts(config).alias("n"))
    largest = F.max(when(col("camp").isNotNull(), struct("n", "camp"))).alias("largest")
    layouts = groups.groupBy("band", "key").agg(
        largest, F.sum("n").cast("int").alias("n_parts")
    )
    members = skew_aware_join(remaining, materialize(layouts), ["band", "key"])

    # The largest group occupies the last parts, which are paired only with parts outside the group.
    n_group_parts = zeroifnull("largest.n")
    n_parts = col("n_parts")
    node_hash = xxhash64("node")
    in_group = col("camp") == col("largest.camp")
    group_start = n_parts - n_group_parts
    part = when(in_group, group_start + pmod(node_hash, n_group_parts)).otherwise(
        pmod(node_hash, group_start)
    )
    n_paired_parts = when(in_group, group_start).otherwise(n_parts)
    paired_parts = when(n_paired_parts > 0, sequence(lit(0), n_paired_parts - 1))
    return _assign_tiles(members, part.cast("int"), explode(paired_parts))


def _build_tiles(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments (one row per set per tile) and group (``camp``) assignments."""
    members = _get_bucket_members(sets, config)
    tiles = _assign_tiles(members.filter("crowd IS NULL"), lit(0), lit(0))
    hot_members = members.filter("crowd IS NOT NULL")
    if hot_members.isEmpty():
        return tiles, create_local_table(
            sets.sparkSession, [], f"node {_NODE_SCHEMA}, camp long"
        )
    # Near-duplicates almost always share a bucket with their lowest-hash member, so they get the
    # same ``crowd`` id.
    hot_nodes = materialize(
        hot_members.groupBy("node").agg(F.min("crowd").alias("crowd"))
    )
    hot_sets = _with_shingles(hot_nodes, texts, config.shingle_words)
    classified = classify_by_bounds(hot_sets, config.threshold, count_links)
    groups = classified.filter("camp IS NOT NULL").drop("is_lonely")
    return tiles.union(_build_hot_bucket_tiles(hot_members, classified, config)), groups


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "part", "node"
    )


def _group_offsets(members: pa.RecordBatch, *columns: str) -> np.ndarray:
    return run_offsets(*[members[column].to_numpy() for column in columns])


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch sorted rows on tile boundaries, so small tiles can be processed together."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        if batch.num_rows:
            last_tile_start = _group_offsets(batch, *_TILE_KEYS)[-2]
            remainder = batch.slice(last_tile_start)
            if last_tile_start:
                yield batch.slice(0, last_tile_start)
    if remainder is not None:
        yield remainder


class _Pruner:
    """Prunes the candidate pairs of complete tiles using their MinHash signatures."""

    def __init__(self, config: SimilarityConfig) -> None:
        self._band_rows = config.band_rows
        band_counts = range(1, config.n_bands + 1)
        self._needed = [config.matches_needed(n * self._band_rows) for n in band_counts]

    def survivors(
        self, members: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted row indices of unpruned pairs, per large tile or chunk of small tiles."""
        tiles = _group_offsets(members, *_TILE_KEYS)
        parts = _group_offsets(members, *_TILE_KEYS, "part")
        rows = np.arange(members.num_rows)
        is_diagonal = (
            members["first_part"].to_numpy() == members["second_part"].to_numpy()
        )
        first_candidate = np.where(
            is_diagonal, rows + 1, np.repeat(parts[1:], np.diff(parts))
        )
        n_candidates = np.repeat(tiles[1:], np.diff(tiles)) - first_candidate
        keys = members["signature"].flatten().to_numpy().view(np.uint64)
        keys = keys.reshape(len(rows), -1).T.copy()
        bands = members["band"].to_numpy()
        group_ids = pc.coalesce(
            members["camp"].dictionary_encode().indices, -1 - rows
        ).to_numpy()

        for start, end in split_by_budget(
            np.add.reduceat(n_candidates, tiles[:-1]), _PAIRS_PER_STEP
        ):
            chunk = slice(tiles[start], tiles[end])
            left = np.repeat(rows[chunk], n_candidates[chunk])
            right = concat_ranges(first_candidate[chunk], n_candidates[chunk])
            is_unresolved = group_ids[left] != group_ids[right]
            yield self._prune(keys, bands, left[is_unresolved], right[is_unresolved])

    def _prune(
        self,
        keys: np.ndarray,
        tile_bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int32)
        for band, min_matches in enumerate(self._needed):
            band_matches = count_matching_minhashes(
                keys[band][left], keys[band][right], self._band_rows
            )
            matches += band_matches
            # Keep a pair only in the first band where it collides, so it is counted once.
            is_duplicate = (band_matches == self._band_rows) & (tile_bands[left] > band)
            keep = (matches >= min_matches) & ~is_duplicate
            if not keep.all():
                left = left[keep]
                right = right[keep]
                matches = matches[keep]
        return left, right


def _compute_overlaps(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair in one tile, whose sets are delimited by ``offsets``."""
    n_sets = len(offsets) - 1
    if len(left) < _DENSE_PAIRS * n_sets:
        sets = [hashes[start:end] for start, end in pairwise(offsets.tolist())]
        pairs = zip(left.tolist(), right.tolist())
        return np.array([len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs])

    tile_hashes = hashes[offsets[0] : offsets[-1]]
    order = np.argsort(tile_hashes)
    freqs = np.diff(run_offsets(tile_hashes[order]))
    set_indices = parent_indices(np.diff(offsets))[order[np.repeat(freqs > 1, freqs)]]
    freqs = freqs[freqs > 1]
    bounds = lengths_to_offsets(freqs)
    overlaps = np.zeros(len(left), np.int64)
    for chunk_start in range(0, len(freqs), _SHINGLES_PER_STEP):
        chunk = freqs[chunk_start : chunk_start + _SHINGLES_PER_STEP]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_indices[bounds[chunk_start] : bounds[chunk_start + len(chunk)]],
            parent_indices(chunk),
        ] = 1
        overlaps += (incidence @ incidence.T)[left, right].astype(np.int64)
    return overlaps


def _prune_members(members: DataFrame, pruner: _Pruner) -> DataFrame:
    """Keep the tile members that appear in at least one unpruned pair."""

    def prune_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            is_paired = np.zeros(batch.num_rows, bool)
            for left, right in pruner.survivors(batch):
                is_paired[left] = is_paired[right] = True
            yield batch.filter(is_paired)

    return _partition_by_tile(members).mapInArrow(prune_batches, members.schema)


def _verify_candidates(
    members: DataFrame, pruner: _Pruner, threshold: float
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    For each tile, return every matched ``node`` with its ``n_links`` and its component's ``root``.
    """

    def find_edges(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = batch["shingles"].flatten()
        size = batch["shingles"].value_lengths().to_numpy()
        hashes = hashes.to_numpy()
        offsets = lengths_to_offsets(size)
        tiles = _group_offsets(batch, *_TILE_KEYS)
        for left, right in pruner.survivors(batch):
            overlaps = np.empty(len(left), np.int64)
            bounds = np.searchsorted(left, tiles)
            for tile in np.flatnonzero(np.diff(bounds)):
                pair_slice, (start, end) = (
                    slice(*bounds[tile : tile + 2]),
                    tiles[tile : tile + 2],
                )
                tile_args = (
                    offsets[start : end + 1],
                    left[pair_slice] - start,
                    right[pair_slice] - start,
                )
                overlaps[pair_slice] = _compute_overlaps(hashes, *tile_args)
            is_match = overlaps / (size[left] + size[right] - overlaps) >= threshold
            yield left[is_match], right[is_match]

    def verify_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            nodes = batch["node"]
            n_copies = batch["n_copies"].to_numpy()
            for left, right in find_edges(batch):
                degrees = np.zeros(len(nodes), np.int64)
                np.add.at(degrees, left, n_copies[right])
                np.add.at(degrees, right, n_copies[left])
                matched = np.flatnonzero(degrees)
                roots = nodes.take(find_local_roots(len(nodes), left, right)[matched])
                yield pa.record_batch(
                    {
                        "node": nodes.take(matched),
                        "root": roots,
                        "n_links": degrees[matched],
                    }
                )

    return _partition_by_tile(members).mapInArrow(
        verify_batches, f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, n_links long"
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add a ``shingles`` column to a DataFrame of distinct nodes."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            hashes, offsets = _build_shingle_sets(batch["text"], width)
            sets = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", sets)

    node_texts = nodes.join(texts, "node").distinct()
    return node_texts.mapInArrow(
        shingle_batches, f"{nodes.schema.toDDL()}, shingles array<long>"
    )


def _build_core_edges(members: DataFrame) -> DataFrame:
    """Build the ``_verify_candidates`` output for pairs within cores, without comparing them."""
    totals = members.groupBy("camp").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("n")
    )
    joined = skew_aware_join(members, materialize(totals), ["camp"])
    return joined.selectExpr("node", "root", "n - n_copies AS n_links")


def _compute_clusters(
    documents: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``node``, ``root`` (the smallest node in its cluster) and ``n_links``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any match.
    """
    texts = documents.select(_node_key(documents).alias("node"), "text")
    pruner = _Pruner(config)
    with scratch_scope(), releasing_shuffles(documents.sparkSession):
        sketches = materialize(_compute_sketches(texts, config))
        representative = F.min(struct("node", "size", "signature")).alias("first")
        sets = sketches.groupBy("digest").agg(
            representative, count("*").alias("n_copies")
        )
        sets = materialize(sets.select("digest", "n_copies", "first.*"))

        tiles, groups = _build_tiles(sets, texts, config, count_links)
        node_attrs = sets.select("node", "n_copies", "signature").join(
            groups, "node", "left"
        )
        candidates = materialize(_prune_members(tiles.join(node_attrs, "node"), pruner))
        candidate_nodes = candidates.select("node").distinct()
        candidate_sets = candidates.join(
            _with_shingles(candidate_nodes, texts, config.shingle_words), "node"
        )
        cores = groups.filter(col("camp") != OUTLIER_GROUP)
        core_edges = _build_core_edges(
            cores.join(sets.select("node", "n_copies"), "node")
        )
        edges = materialize(
            _verify_candidates(candidate_sets, pruner, config.threshold).union(
                core_edges
            )
        )

        roots = find_component_roots(edges.select("node", "root"))
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clusters = sets.join(
            degrees.join(roots, "node", "left"), "node", "left"
        ).select(
            "digest",
            coalesce("root", "node").alias("root"),
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        )
        matched = materialize(clusters.filter("n_links > 0"))
        assignments = skew_aware_join(
            sketches.select("node", "digest"), matched, ["digest"], "left"
        )
        root, degrees = coalesce("root", "node"), zeroifnull("n_links")
        return checkpoint(
            assignments.select("node", root.alias("root"), degrees.alias("n_links"))
        )


def find_similarity_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, cluster id (``class_id``) and match count (``n_links``).

    Two rows match if their similarity reaches the threshold, so identical texts and duplicate rows
    always match. A cluster is a connected component of matches, identified by its smallest
    ``doc_id``, which is null only if none of its rows has an id. Texts are split on ASCII
    whitespace, and ASCII letters are lowercased. A text shorter than one shingle matches only texts
    with exactly the same words, so null, empty and blank texts form one cluster.
    """
    return _compute_clusters(documents, config, count_links=True).select(
        nullif("node.rank", lit(LAST_RANK)).alias("doc_id"),
        nullif("root.rank", lit(LAST_RANK)).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per cluster (see ``find_similarity_clusters``)."""
    matched = _compute_clusters(documents, config, count_links=False).filter(
        "n_links > 0"
    )
    duplicates = (
        matched.groupBy("node", "root").count().filter("node != root OR count > 1")
    )
    duplicates = materialize(
        duplicates.select("node", (col("node") == col("root")).alias("stays"))
    )

    def join_documents(nodes: DataFrame, how: str) -> DataFrame:
        return documents.join(nodes, _node_key(documents) == nodes["node"], how)

    unique_docs = join_documents(duplicates, "left_anti")
    duplicated_roots = duplicates.filter("stays")
    if duplicated_roots.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(duplicated_roots, "left_semi").dropDuplicates(["doc_id", "text"])
    )
