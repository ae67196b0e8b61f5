"""K-means for multiple values of k, sharing each data pass across all unconverged models.

One MLlib fit per k would scan the data thousands of times for an elbow curve of 49 values. Instead,
a few passes sample candidate centres, weighted by distance from earlier candidates (k-means||,
Bahmani et al., 2012). Each k is initialised from these candidates in parallel on the executors.
Lloyd's algorithm then runs on the full dataset, so a few dozen passes cover every k.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p, rand

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.models.training import FEATURES, TrainingSet

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 300
# Multiplied by the largest k to give the number of candidates sampled per initialisation pass.
CANDIDATES_PER_CLUSTER = 20
INIT_PASSES = 4
_TRIALS_PER_K = 5
_POINTS_PER_CHUNK = 1_024
# A fit has converged once an iteration reduces its SSE by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4

Batches = Iterator[pa.RecordBatch]


class Clustering(NamedTuple):
    """Cluster centres and the sum of squared distances from each point to its nearest centre."""

    centres: np.ndarray
    sse: float


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    chunks = np.split(points, range(_POINTS_PER_CHUNK, len(points), _POINTS_PER_CHUNK))
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _compute_cluster_sums(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute each cluster's weighted point count, squared distance sum and offset sums."""
    assignments = _assign_clusters(points, centres)
    offsets = [
        coords - centre_coords[assignments]
        for coords, centre_coords in zip(points.T, centres.T)
    ]
    terms = [np.ones(len(points)), sum(offset**2 for offset in offsets), *offsets]
    return np.column_stack(
        [np.bincount(assignments, weights * term, len(centres)) for term in terms]
    )


def _advance(fit: Clustering, sums: np.ndarray) -> tuple[Clustering, Clustering | None]:
    """Return the current centres with their SSE, and the next Lloyd update (None if converged)."""
    current = Clustering(fit.centres, float(sums[:, 1].sum()))
    if current.sse >= fit.sse * (1 - _CONVERGENCE_TOLERANCE):
        return current, None
    means = fit.centres + sums[:, 2:] / np.maximum(sums[:, :1], 1)
    return current, Clustering(means, current.sse)


def _init_k_means_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    costs = math.inf
    while len(centres) < k:
        costs = np.minimum(costs, weights * ((points - centres[-1]) ** 2).sum(axis=1))
        centres.append(
            rng.choice(points, p=costs / costs.sum() if costs.any() else None)
        )
    return np.array(centres)


def _fit_candidates(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> Clustering:
    next_fit = Clustering(centres, math.inf)
    for _ in range(MAX_ITERATIONS):
        fit, next_fit = _advance(
            next_fit, _compute_cluster_sums(points, next_fit.centres, weights)
        )
        if next_fit is None:
            break
    return fit


def _to_record_batch(matrices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "k": pa.array(list(matrices), pa.int64()),
            "cells": pa.array(
                [matrix.ravel() for matrix in matrices.values()], pa.list_(pa.float64())
            ),
        }
    )


def _with_distances(centres: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        points = _to_matrix(batch[0])
        distances = ((points - centres[_assign_clusters(points, centres)]) ** 2).sum(
            axis=1
        )
        yield batch.append_column("distance", pa.array(distances))


def _sample_candidates(
    points: DataFrame, samples_per_pass: int, seed: int
) -> np.ndarray:
    """Sample candidate centres, first uniformly and then weighted by squared distance."""
    candidates = []
    distances = points.withColumn("distance", lit(1.0))
    for pass_index in range(INIT_PASSES):
        # Spark adds the partition index to the seed, so per-pass seeds must be far apart.
        sampling_key = -log1p(-rand(seed + (pass_index << 32))) / col("distance")
        keyed = distances.filter("distance > 0").select(
            "point", sampling_key.alias("wait")
        )
        candidates += [
            row.point for row in keyed.orderBy("wait").take(samples_per_pass)
        ]
        distances = points.mapInArrow(
            partial(_with_distances, np.array(candidates)), distances.schema
        )
    return np.array(candidates)


def _init_centres(
    points: np.ndarray, weights: np.ndarray, seed: int, batches: Batches
) -> Batches:
    for batch in batches:
        for k in batch[0].to_pylist():
            rng = np.random.default_rng([abs(seed), k])
            initial_centres = [
                _init_k_means_plus_plus(points, weights, k, rng)
                for _ in range(_TRIALS_PER_K)
            ]
            fits = [
                _fit_candidates(points, weights, centres) for centres in initial_centres
            ]
            yield _to_record_batch({k: min(fits, key=lambda fit: fit.sse).centres})


def _compute_partition_sums(
    fits: Mapping[int, Clustering], batches: Batches
) -> Batches:
    sums = {}
    for batch in batches:
        points = _to_matrix(batch[0])
        sums = {
            k: sums.get(k, 0) + _compute_cluster_sums(points, fit.centres)
            for k, fit in fits.items()
        }
    yield _to_record_batch(sums)


def _map_and_sum_matrices(df: DataFrame, map_fn: partial) -> dict[int, np.ndarray]:
    """Apply ``map_fn`` to each partition and sum the resulting k-row matrices for each k."""
    cells = df.mapInArrow(map_fn, "k bigint, cells array<double>")
    totals = cells.selectExpr("k", "posexplode(cells)").groupBy("k", "pos").sum("col")
    totals_by_k = {}
    for k, _, total in sorted(totals.collect()):
        totals_by_k.setdefault(k, []).append(total)
    return {k: np.reshape(values, (k, -1)) for k, values in totals_by_k.items()}


def fit_k_means_up_to(
    train: TrainingSet, max_k: int, seed: int = DEFAULT_SEED
) -> dict[int, Clustering]:
    """Fit k-means on all training vectors for every k from 1 to ``max_k``."""
    spark = train.rows.sparkSession
    points = train.rows.select(vector_to_array(FEATURES).alias("point"))
    candidates = Clustering(
        _sample_candidates(points, CANDIDATES_PER_CLUSTER * max_k, seed), math.inf
    )
    (sums,) = _map_and_sum_matrices(
        points, partial(_compute_partition_sums, {len(candidates.centres): candidates})
    ).values()
    # Move each candidate to the mean of its assigned points and weight it by their count.
    init_fn = partial(
        _init_centres, _advance(candidates, sums)[1].centres, sums[:, 0], seed
    )
    parallelism = spark.sparkContext.defaultParallelism
    initial_centres = _map_and_sum_matrices(
        spark.range(1, max_k + 1, 1, 1).repartition(parallelism), init_fn
    )

    fits, unconverged = {}, {
        k: Clustering(centres, math.inf) for k, centres in initial_centres.items()
    }
    for _ in range(MAX_ITERATIONS):
        for k, sums in _map_and_sum_matrices(
            points, partial(_compute_partition_sums, unconverged)
        ).items():
            fits[k], unconverged[k] = _advance(unconverged[k], sums)
        unconverged = {k: fit for k, fit in unconverged.items() if fit is not None}
        if not unconverged:
            break
    return fits
