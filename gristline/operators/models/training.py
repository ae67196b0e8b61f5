"""Feature vector assembly and cached training sets for iterative learners."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, lit
from pyspark.sql.types import ArrayType

from gristline.functions.columns import column
from gristline.sources.storage import checkpoint

FEATURES = "_features"
LABEL = "_label"

ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8
_MAX_PARTITIONS = 100_000
_SMALL_TABLE_ROWS = 5_000


@dataclass(frozen=True)
class TrainingSet:
    """Cached feature vectors with their labels.

    For a feature subset, ``positions`` holds its indices in the full vector. All subsets share
    ``edges``, a cache of the bin edges computed by learners, keyed by feature index and bin count.
    """

    rows: DataFrame
    n_rows: int
    positions: tuple[int, ...] | None = None
    edges: dict[tuple[int, int], Sequence[float]] = field(
        default_factory=dict, compare=False
    )

    def only(self, indices: Sequence[int]) -> TrainingSet:
        """Return the training set restricted to the features at ``indices``."""
        original_indices = tuple(
            self.positions[i] if self.positions else i for i in indices
        )
        return replace(
            self, rows=select_features(self.rows, indices), positions=original_indices
        )

    def for_cheap_passes(self) -> TrainingSet:
        """Coalesce a small training set to two partitions to reduce task scheduling overhead."""
        is_small = self.n_rows <= 2 * ROWS_PER_PARTITION
        return replace(self, rows=self.rows.coalesce(2)) if is_small else self


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble numeric and numeric array columns into one vector. Null scalars become 0.

    A single feature that is already a vector (e.g. vectorised text) or a word array is used as is.
    """
    if len(features) == 1:
        dtype = rows.schema[features[0]].dataType
        if isinstance(dtype, VectorUDT) or dtype.simpleString() == "array<string>":
            return rows.withColumn(FEATURES, column(features[0]))

    def as_array(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, ArrayType):
            return column(name).cast("array<double>")
        return array(coalesce(column(name).cast("double"), lit(0.0)))

    return rows.withColumn(FEATURES, array_to_vector(concat(*map(as_array, features))))


def select_features(rows: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Slice the feature vector to the given indices."""
    slicer = VectorSlicer(
        inputCol="_all_features", outputCol=FEATURES, indices=list(indices)
    )
    return slicer.transform(rows.withColumnRenamed(FEATURES, "_all_features")).drop(
        "_all_features"
    )


@contextmanager
def training_set(
    rows: DataFrame, key: str | None, label: str | None, keep: Sequence[str] = ()
) -> Iterator[TrainingSet]:
    """Cache the feature vectors and labels for the duration of the ``with`` block.

    MLlib's random numbers depend on partitioning and row order. Rows are therefore repartitioned
    and sorted by their unique key alone, so a seed gives the same model for any input layout. They
    are checkpointed, so a lost partition is restored unchanged. Deterministic learners, such as
    linear models, need none of this: without a key, rows are cached in their existing partitions.
    """
    target = lit(None) if label is None else column(label)
    columns = [FEATURES, target.cast("double").alias(LABEL), *keep]
    if key is None:
        cached = rows.select(*columns).persist()
        n_rows = cached.count()
    else:
        n_rows = rows.count()
        min_parts = 2 if n_rows <= _SMALL_TABLE_ROWS else _MIN_PARTITIONS
        n_parts = min(
            max(min_parts, math.ceil(n_rows / ROWS_PER_PARTITION)), _MAX_PARTITIONS
        )
        partitioned = (
            rows.select(key, *columns)
            .repartition(n_parts, key)
            .sortWithinPartitions(key)
        )
        cached = checkpoint(partitioned.drop(key)).persist()
    try:
        if n_rows == 0:
            raise ValueError("There are no rows to train on")
        yield TrainingSet(cached, n_rows)
    finally:
        cached.unpersist()
