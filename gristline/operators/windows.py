"""Fixed-length sliding windows for sequence models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from gristline.functions.arrays import count_prefix_matches
from gristline.operators.ordering import Order, with_row_index

# Chunk size in window lengths, excluding overlap. Overlap duplicates about a quarter of the rows.
_CHUNK_LENGTHS = 4


def build_sequence_windows(
    df: DataFrame,
    series: Sequence[str],
    order: Order,
    columns: Sequence[str],
    size: int,
    shift: int = 1,
    stride: int = 1,
) -> DataFrame:
    """Build complete sliding windows per series, with an array of ``size`` values per column.

    Window ``window_no`` contains the rows at positions ``window_no * shift + j * stride``. Each
    series is processed in bounded chunks that overlap by one window, so a very long series is
    distributed across all tasks. The shuffle happens before rows are duplicated into windows.
    """
    chunk_span = _CHUNK_LENGTHS * size * stride
    overlap = (size - 1) * stride
    indexed = with_row_index(df, order, "_at", by=series)

    last_chunk = expr(f"_at DIV {chunk_span}")
    first_chunk = expr(f"greatest(_at - {overlap}, 0) DIV {chunk_span}")
    replicated = indexed.select(
        *series,
        explode(sequence(first_chunk, last_chunk)).alias("_chunk"),
        # All row positions in a window have the same remainder modulo the stride.
        (col("_at") % stride).alias("_phase"),
        struct("_at", *columns).alias("_row"),
    )
    keys = [*series, "_chunk", "_phase"]
    # An explicit count stops AQE from coalescing partitions that will grow sharply when exploded.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        replicated.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_row")).alias("_rows"))
        .filter(F.size("_rows") >= size)
        .select(
            *series, "_rows._at", *[col("_rows")[name].alias(name) for name in columns]
        )
    )

    starts = F.slice("_at", 1, F.size("_at") - (size - 1))
    exploded = chunks.select(
        *series, *columns, posexplode(starts).alias("_offset", "_start")
    )
    return exploded.filter(col("_start") % shift == 0).select(
        *series,
        expr(f"_start DIV {shift}").alias("window_no"),
        *[F.slice(name, col("_offset") + 1, size).alias(name) for name in columns],
    )


def build_forecast_windows(
    df: DataFrame,
    series: Sequence[str],
    time: str,
    tie_breaker: str,
    features: Sequence[str],
    target: str,
    history: int,
    horizon: int,
    shift: int = 1,
    stride: int = 1,
) -> DataFrame:
    """Build examples with ``history`` steps per feature and the target ``horizon`` steps ahead."""
    columns = list(dict.fromkeys([time, *features, target]))
    windows = build_sequence_windows(
        df, series, [time, tie_breaker], columns, history + horizon, shift, stride
    )
    return windows.select(
        *series,
        "window_no",
        element_at(time, 1).alias("start_ts"),
        *[F.slice(name, 1, history).alias(name) for name in features],
        element_at(time, -1).alias("target_ts"),
        element_at(target, -1).alias("target"),
    )


def most_frequent(labels: Column) -> Column:
    """Return the most frequent label in a window, choosing the lowest on ties."""

    def build_sort_key(label: Column) -> Column:
        negated_count = -count_prefix_matches(labels, lambda x: x == label)
        return struct(negated_count.alias("rarity"), label.alias("label"))

    return array_min(transform(array_distinct(labels), build_sort_key))["label"]
