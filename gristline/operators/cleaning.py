"""DataFrame cleaning and reshaping operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode

from gristline.functions.columns import (
    MISSING_TOKENS,
    column,
    array_literal,
    normalize_headers,
    null_if_missing,
)


def normalize_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize column names to lowercase identifiers. Raises an error on name collisions."""
    return df.toDF(*normalize_headers(df.columns, renames))


def nullify_missing(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace NaN, infinities and placeholder strings with null so aggregations ignore them."""
    schema = df.schema
    return df.withColumns(
        {
            name: null_if_missing(column(name), schema[name].dataType, tokens)
            for name in columns
        }
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    schema = df.schema
    conditions = [
        null_if_missing(column(name), schema[name].dataType).isNotNull()
        for name in columns
    ]
    return df.filter(reduce(Column.__and__, conditions))


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``, with one row per input row and column."""
    cast_cols = [column(name).cast(value_type) for name in columns]
    values = array(*cast_cols).cast(f"array<{value_type}>")
    exploded_df = df.select(*id_cols, posexplode(values).alias("_at", "value"))
    names = array_literal(columns, "array<string>")
    return exploded_df.select(*id_cols, names[col("_at")].alias("feature"), "value")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``n_copies``. Counts are partially aggregated before the shuffle."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias("n_copies"))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(sources: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source key in ``tag_col``."""
    return union_by_name(
        [df.select(lit(tag).alias(tag_col), "*") for tag, df in sources.items()]
    )
