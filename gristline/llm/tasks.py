"""Batching, partitioning and broadcast utilities shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gristline.sources.tables import repartition_small_scan

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20
BUCKETS_PER_TASK = 32
LAST_RANK = 2**63 - 1

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches the session sends to Python to ``BATCH_BYTES``.

    Tasks need about ten times the batch size in memory, so this bounds their usage. It doesn't
    affect results.
    """
    spark.conf.set(_BATCH_CONFIG_KEY, str(BATCH_BYTES))


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Enable small batches and repartition small scans so expensive Python UDFs use all cores."""
    use_small_batches(df.sparkSession)
    return repartition_small_scan(df)


def document_rank(documents: DataFrame) -> Column:
    """Return the sort key for document precedence: ``doc_id`` ascending, nulls last."""
    return coalesce(documents["doc_id"].cast("long"), lit(LAST_RANK))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once, and add or replace a column for each of its fields."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed to stay within ``bucket_size`` and use all cores."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / bucket_size)
    )


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin for less skew than hashing.

    The partition count scales with the bucket count, so task retries stay cheap at any data size.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = choose_bucket_count(spark, n_buckets, BUCKETS_PER_TASK)
    n_partitions = min(n_buckets, max(shuffle_partitions, required_partitions))
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action finishes instead of waiting for garbage collection.

    Use this for a sequence of steps that each materialise their result, so no shuffle is reread.
    """
    previous_value = spark.conf.get(_CLEANUP_CONFIG_KEY)
    spark.conf.set(_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_CONFIG_KEY, previous_value)


def make_record_batch(columns: Mapping[str, Any]) -> pa.RecordBatch:
    """Build a record batch from arrays, expanding integer scalars into constant columns."""
    n_rows = next(
        len(values) for values in columns.values() if not isinstance(values, int)
    )
    return pa.record_batch(
        {
            name: pa.repeat(values, n_rows) if isinstance(values, int) else values
            for name, values in columns.items()
        }
    )


class WorkerLocal:
    """An object built from broadcast data once per Python worker and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
            del state["data"]
        return state["built"]
