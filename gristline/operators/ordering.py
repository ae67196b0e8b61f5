"""Operators over a total order that avoid sorting a table, or a large group, in a single task.

Rows are range-partitioned into roughly equal ranges at sampled boundary keys. The boundaries are
literals in the plan, so a row's range is a pure function of its key and is stable across passes and
retries. Each range is processed by one task, and state that crosses a boundary (a count, a sum, the
last non-null value) comes from a summary with at most two rows per range. The ranges become the
output partitions, so written files are ordered by file name without another sort.

Group keys sort before the order columns, so a large group simply spans many ranges. The operators
read their input several times: it must be deterministic, and should be materialised if expensive.
Sorting is ascending with nulls first; negate a numeric column to sort descending.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    first,
    floor,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from gristline.functions.columns import column
from gristline.operators.joins import null_safe_join
from gristline.sources.tables import materialize_bounded

RANGE = "_range"
MAX_RANGES = 2**16
ROWS_PER_RANGE = 1_000_000
# Order statistics skip range partitioning up to this many distinct values, which fit in one range.
MAX_UNRANGED_VALUES = 250_000
_MIN_RANGES = 8
_SAMPLES_PER_RANGE = 32
_MIN_SAMPLES = 2_000

Order = Sequence[str | Column]
Ranks = Callable[[Column], Sequence[Column]]


def sort_key(order: Order) -> Column:
    """Build a struct that sorts by the given columns, from left to right."""
    return struct(*[column(col).alias(f"k{i}") for i, col in enumerate(order)])


def with_range_id(
    rows: DataFrame,
    order: Order,
    n_rows: int | None = None,
    per_core: int = 1,
    min_ranges: int = 0,
) -> tuple[DataFrame, int]:
    """Add ``_range``, an ID that is non-decreasing in sort order and equal for equal keys.

    Also returns the number of ranges: a power of two chosen to keep ranges small and use all cores.
    """
    keyed = rows.withColumns({"_key": sort_key(order), RANGE: lit(0)})
    n_rows = rows.count() if n_rows is None else n_rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    desired_ranges = max(
        per_core * cores, _MIN_RANGES, min_ranges, n_rows / ROWS_PER_RANGE
    )
    capped_ranges = min(desired_ranges, n_rows / _SAMPLES_PER_RANGE, MAX_RANGES)
    if capped_ranges <= 1:
        return keyed.drop("_key"), 1

    n_ranges = 2 ** math.ceil(math.log2(capped_ranges))
    bounds = _sample_range_bounds(keyed.select("_key"), n_rows, n_ranges)
    bounds_type = ArrayType(keyed.schema["_key"].dataType)
    step = n_ranges
    while step > 1:
        # One binary search step: compare with the middle boundary of the remaining ranges.
        midpoints = from_json(
            lit(f"[{','.join(bounds[step // 2 :: step])}]"), bounds_type
        )
        in_upper_half = F.col("_key") >= get(midpoints, F.col(RANGE))
        keyed = keyed.withColumn(
            RANGE, 2 * F.col(RANGE) + when(in_upper_half, 1).otherwise(0)
        )
        step //= 2
    return keyed.drop("_key"), n_ranges


def _sample_range_bounds(keys: DataFrame, n_rows: int, n_ranges: int) -> list[str]:
    """Return each range's sampled lower bound as JSON. Bounds affect balance, never results."""
    n_samples = max(_SAMPLES_PER_RANGE * n_ranges, _MIN_SAMPLES)
    sample = keys.sample(min(1.0, n_samples / n_rows), seed=0)
    sorted_keys = sample.agg(sort_array(collect_list("_key")).alias("keys"))
    bounds = transform(
        sequence(lit(0), lit(n_ranges - 1)),
        lambda i: to_json(get("keys", (i / n_ranges * size("keys")).cast("int"))),
    )
    return sorted_keys.select(bounds).first()[0]


def with_running_totals(
    rows: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    n_rows: int | None = None,
    min_ranges: int = 0,
) -> DataFrame:
    """Add a per-group running total of each named amount, excluding the current row.

    ``order`` must be unique within a group. Pass ``n_rows``, if known, to skip a count.
    ``min_ranges`` requests more tasks than the row count implies, which wide rows need.
    """
    ranged, n_ranges = with_range_id(rows, [*by, *order], n_rows, min_ranges=min_ranges)
    range_totals = ranged.groupBy(*by, RANGE).agg(
        *[F.sum(amount).alias(f"_total_{name}") for name, amount in amounts.items()]
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = range_totals.select(
        *by,
        RANGE,
        (count("*").over(preceding) > 0).alias("_continues"),
        *[
            F.sum(f"_total_{name}").over(preceding).alias(f"_carried_{name}")
            for name in amounts
        ],
    ).filter("_continues")

    range_window = Window.partitionBy(*by, RANGE).orderBy(*map(column, order))
    range_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        name: zeroifnull(F.sum(amount).over(range_window))
        + zeroifnull(f"_carried_{name}")
        for name, amount in amounts.items()
    }
    joined = _partition_by_range(ranged, n_ranges, carryover, by)
    return joined.withColumns(running_totals).select(
        *map(column, [*rows.columns, *amounts])
    )


def with_row_index(
    rows: DataFrame,
    order: Order,
    name: str = "position",
    by: Sequence[str] = (),
    n_rows: int | None = None,
    min_ranges: int = 0,
) -> DataFrame:
    """Add a consecutive 0-based row index per group. ``order`` must be unique within a group."""
    return with_running_totals(rows, order, {name: lit(1)}, by, n_rows, min_ranges)


def forward_backward_fill(
    rows: DataFrame, order: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any leading nulls."""
    ranged, n_ranges = with_range_id(rows, [*by, *order])
    key = sort_key(order) if len(order) > 1 else column(order[0])
    group_window = Window.partitionBy(*by).orderBy(RANGE)
    range_window = Window.partitionBy(*by, RANGE).orderBy(*map(column, order))
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    endpoints, carry_cols, filled = [], [], {}
    for i, name in enumerate(columns):
        value = column(name)
        key_if_not_null = when(value.isNotNull(), key)
        endpoints += [
            min_by(value, key_if_not_null).alias(f"_first_{i}"),
            max_by(value, key_if_not_null).alias(f"_last_{i}"),
        ]
        # Only leading nulls are backward-filled, so they all take the group's first non-null value.
        carry_cols.append(
            coalesce(
                last(f"_last_{i}", ignorenulls=True).over(
                    group_window.rowsBetween(start, -1)
                ),
                first(f"_first_{i}", ignorenulls=True).over(
                    group_window.rowsBetween(start, end)
                ),
            ).alias(f"_carried_{i}")
        )
        filled[name] = coalesce(
            last(value, ignorenulls=True).over(range_window.rowsBetween(start, 0)),
            F.col(f"_carried_{i}"),
            first(value, ignorenulls=True).over(range_window.rowsBetween(start, end)),
        )

    is_split = (count("*").over(group_window.rowsBetween(start, end)) > 1).alias(
        "_is_cut"
    )
    carryover = (
        ranged.groupBy(*by, RANGE)
        .agg(*endpoints)
        .select(*by, RANGE, is_split, *carry_cols)
    )
    joined = _partition_by_range(ranged, n_ranges, carryover.filter("_is_cut"), by)
    return joined.withColumns(filled).select(*map(column, rows.columns))


def _partition_by_range(
    ranged: DataFrame, n_ranges: int, carryover: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Repartition to one partition per range and join the state carried over from other ranges."""
    partitioned = ranged.repartitionById(n_ranges, RANGE)
    # A boundary splits at most one group, so ``carryover`` never exceeds 2 * MAX_RANGES rows.
    return null_safe_join(
        partitioned, broadcast(materialize_bounded(carryover)), [*by, RANGE], "left"
    )


def _filter_to_ranks(
    counts: DataFrame, order: Order, ranks: Ranks, by: Sequence[str]
) -> DataFrame:
    """Keep the rows that cover a requested rank, where each row represents ``count`` values."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cumulative = counts.withColumns(
        {
            "_end": F.sum("count").over(group_window.rowsBetween(start, 0)),
            "n": F.sum("count").over(group_window.rowsBetween(start, end)),
        }
    )
    target_ranks = posexplode(array(*ranks(F.col("n")))).alias("slot", "_rank")
    return cumulative.select("*", target_ranks).filter(
        "_rank >= _end - count AND _rank < _end"
    )


def values_at_ranks(
    rows: DataFrame,
    value: str | Column,
    ranks: Ranks,
    by: Sequence[str] = (),
    known_range: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Find exact order statistics without shuffling the rows.

    ``ranks`` maps a group's size to a list of 0-based ranks. The result has one row per group and
    in-bounds rank, with the group keys, the group size ``n``, the rank's index in that list
    (``slot``) and the ``value`` at that rank.

    Low-cardinality values are counted directly. Otherwise, a first pass counts the rows per
    range, and a second counts individual values only in the ranges that contain a requested rank.
    Pass ``known_range`` to skip sampling when the distribution is known, as it is for hashes, and
    ``n_rows`` to skip counting when the values are known to be distinct.
    """
    columns = [*by, column(value).alias("value")]
    n_distinct = n_rows
    if n_rows is None:
        count_aggs = [
            count("*"),
            approx_count_distinct(xxhash64(*by, "value"), rsd=0.1),
        ]
        n_rows, n_distinct = rows.select(*columns).agg(*count_aggs).first()

    if n_distinct <= MAX_UNRANGED_VALUES:
        counts = rows.groupBy(*columns).count()
        order = ["value"]
    else:
        if known_range is None:
            ranged, _ = with_range_id(
                rows.select(*columns), [*by, "value"], n_rows, per_core=4
            )
        else:
            ranged = rows.select(*columns, known_range.alias(RANGE))
        target_ranges = _filter_to_ranks(
            ranged.groupBy(*by, RANGE).count(), [RANGE], ranks, by
        )
        in_target_range = F.col(RANGE).isin(
            target_ranges.agg(collect_set(RANGE)).first()[0]
        )
        candidate_value = when(in_target_range, F.col("value")).alias("value")
        counts = ranged.groupBy(*by, RANGE, candidate_value).count()
        order = [RANGE, "value"]
    return _filter_to_ranks(counts, order, ranks, by).select(*by, "n", "slot", "value")


def compute_exact_quantiles(
    rows: DataFrame,
    value: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles of each group's non-null values.

    The quantile at level q is interpolated linearly at sorted position ``q * (n - 1)``.
    """

    def get_adjacent_ranks(n: Column) -> list[Column]:
        return [
            round_fn((n - 1) * q) for q in levels.values() for round_fn in (floor, ceil)
        ]

    def get_value(slot: int) -> Column:
        return F.max(when(F.col("slot") == slot, F.col("value").cast("double")))

    quantiles = []
    for i, (name, q) in enumerate(levels.items()):
        lower = get_value(2 * i)
        upper = get_value(2 * i + 1)
        position = (F.col("n") - 1) * q
        quantiles.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    ranked = values_at_ranks(
        rows.filter(column(value).isNotNull()), value, get_adjacent_ranks, by
    )
    return ranked.groupBy(*by, "n").agg(*quantiles)


def get_top_k(
    rows: DataFrame, order: Sequence[Column], k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Here ``order`` may use ``desc`` and null ordering.

    Each task keeps only its local top ``k``, so the unpartitioned window sees at most ``k`` rows.
    """
    top_k = rows.orderBy(*order).limit(k)
    return top_k.withColumn(name, row_number().over(Window.orderBy(*order)))


def get_latest_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row per key by ``order``. Hot keys are pre-aggregated before the shuffle."""
    value_cols = [column(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), sort_key(order)).alias("_row")
    )
    return latest.select(*keys, "_row.*")
