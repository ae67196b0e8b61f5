"""Vocabulary tables that map distinct values to integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from gristline.functions.columns import column
from gristline.operators.ordering import get_top_k, with_row_index
from gristline.sources.storage import materialize
from gristline.sources.tables import materialize_bounded

# Vocabularies up to this size are indexed in one step and inlined in the query plan.
SMALL_VOCABULARY = 10_000


def assign_ids_by_frequency(
    counts: DataFrame, name: str, first_id: int = 0
) -> DataFrame:
    """Assign each distinct value an ``id`` by descending ``count``, then by descending value."""
    counts = materialize(counts)
    size = counts.count()
    if size <= SMALL_VOCABULARY:
        return _assign_top_k_ids(counts, name, size, first_id)
    ranked = with_row_index(counts, ["count", name], n_rows=size)
    value_id = first_id + size - 1 - col("position")
    return ranked.select(column(name), value_id.cast("int").alias("id"))


def _assign_top_k_ids(
    counts: DataFrame, name: str, size: int, first_id: int = 0
) -> DataFrame:
    ranked = get_top_k(counts, [desc("count"), column(name).desc()], size)
    value_id = first_id + col("place") - 1
    return materialize_bounded(
        ranked.select(column(name), value_id.cast("int").alias("id"))
    )


def build_frequency_vocabulary(
    rows: DataFrame, name: str, top_k: int | None = None
) -> DataFrame:
    """Apply ``assign_ids_by_frequency`` to a column's non-null values, up to ``top_k`` if set."""
    counts = rows.filter(column(name).isNotNull()).groupBy(column(name)).count()
    if top_k is not None and top_k <= SMALL_VOCABULARY:
        return _assign_top_k_ids(counts, name, top_k)
    vocabulary = assign_ids_by_frequency(counts, name)
    if vocabulary.isLocal():
        return vocabulary
    return materialize(
        vocabulary if top_k is None else vocabulary.filter(col("id") < top_k)
    )


def build_sorted_vocabulary(rows: DataFrame, name: str) -> DataFrame:
    """Assign a zero-based ``id`` to a column's distinct non-null values in ascending order."""
    value = column(name)
    distinct_values = materialize(
        rows.select(value).filter(value.isNotNull()).distinct()
    )
    size = distinct_values.count()
    if size <= SMALL_VOCABULARY:
        ranked = get_top_k(distinct_values, [value], size)
        return materialize_bounded(ranked.select(value, expr("place - 1L").alias("id")))
    return materialize(with_row_index(distinct_values, [value], "id", n_rows=size))
