"""Helpers for loading input tables and working with small, bounded DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristline.sources.storage import exists

_BLOCK_BYTES = 128 * 2**20


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is only reliable for file scans."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Inputs with at least one file or full block per core are already parallel and aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) < parallelism * _BLOCK_BYTES
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, *keys)
    return df


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    schema = as_schema(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path doesn't exist."""
    schema = as_schema(schema)
    if not exists(spark, path):
        return create_local_table(spark, [], schema)
    return spark.read.load(path, file_format, schema, **options).select(*schema.names)


def materialize_bounded(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on the driver for broadcasting. The caller must ensure it is small."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows
