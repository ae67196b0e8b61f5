"""Per-feature statistics for a whole dataset or for slices of it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, NumericType

from gristline.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, column
from gristline.operators.cleaning import nullify_missing, union_by_name, to_long
from gristline.operators.statistics import QUARTILES, stable_stddev, count_values

NUMERIC_STATISTICS = ("mean", "std", "min_value", "max_value", "zero_share")
TEXT_STATISTICS = ("n_distinct", "mean_length")
STATISTICS = ("n_present", "missing_share", *NUMERIC_STATISTICS, *TEXT_STATISTICS)

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000

Slices = Mapping[str, Mapping[str, Sequence | None]]


def group_features_by_type(
    df: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()
) -> tuple[list[str], list[str], list[str]]:
    """Return the numeric, categorical and array features. ``categorical`` overrides the schema."""
    dtypes = {
        name: df.schema[name].dataType for name in features if name not in categorical
    }
    num_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
    ]
    array_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, ArrayType)
    ]
    return (
        num_cols,
        [name for name in features if name not in num_cols + array_cols],
        array_cols,
    )


def compute_list_lengths(
    df: DataFrame, array_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the lengths of array columns in long format. Empty arrays count as missing."""
    lengths = {name: nullifzero(array_size(column(name))) for name in array_cols}
    return to_long(df.withColumns(lengths), array_cols, by, "int")


def profile(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of statistics per group and feature. Inapplicable statistics are null.

    Besides ``STATISTICS``, the result has the inputs for contract inference: ``n_rows``,
    ``max_values`` and the counts of strings that parse as integers or decimals. The number of
    passes doesn't grow with the number of features, and categorical values are pre-aggregated
    before the shuffle.
    """
    df = nullify_missing(df, features)
    num_cols, cat_cols, array_cols = group_features_by_type(df, features, categorical)
    keys, value = [*by, "feature"], col("value")
    counts = [count("*").alias("n_rows"), count(value).alias("n_present")]

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    stats = [
        to_long(df, num_cols, by)
        .groupBy(*keys)
        .agg(
            *counts,
            avg(value).alias("mean"),
            stable_stddev(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg((value == 0).cast("int")).alias("zero_share"),
        ),
        count_values(df, cat_cols, by)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            count_where(value.isNotNull()).alias("n_present"),
            count(value).alias("n_distinct"),
            try_divide(
                F.sum(length(value) * col("n")), count_where(value.isNotNull())
            ).alias("mean_length"),
            count_where(value.rlike(INTEGER_PATTERN)).alias("n_integers"),
            count_where(value.rlike(DECIMAL_PATTERN)).alias("n_decimals"),
        ),
    ]
    max_len = least(col("n_present"), lit(1)).cast("int")
    stats = [stats_df.withColumn("max_values", max_len) for stats_df in stats]
    if array_cols:
        max_len = zeroifnull(F.max(value)).alias("max_values")
        stats.append(
            compute_list_lengths(df, array_cols, by)
            .groupBy(*keys)
            .agg(*counts, max_len)
        )
    return union_by_name(stats).withColumn(
        "missing_share", expr("(n_rows - n_present) / n_rows")
    )


def sliced_profile(df: DataFrame, features: Sequence[str], slices: Slices) -> DataFrame:
    """Profile several kinds of slice at once.

    ``slices`` maps each ``slice_kind`` to its slicing columns, each with the values to include
    or ``None`` for all non-null values. An empty mapping selects the whole table.
    """
    slice_cols = list(dict.fromkeys(name for spec in slices.values() for name in spec))
    df = nullify_missing(df, slice_cols)

    def build_membership(kind: str, spec: Mapping[str, Sequence | None]) -> Column:
        conditions = [
            column(name).isNotNull() if allowed is None else column(name).isin(*allowed)
            for name, allowed in spec.items()
        ]
        values = [
            when(lit(name in spec), column(name)).alias(f"_slice_{i}")
            for i, name in enumerate(slice_cols)
        ]
        is_member = reduce(Column.__and__, conditions, lit(True))
        return struct(
            is_member.alias("_is_member"), lit(kind).alias("slice_kind"), *values
        )

    memberships = array(
        *[build_membership(kind, spec) for kind, spec in slices.items()]
    )
    sliced = df.select(*map(column, features), inline(memberships)).filter("_is_member")
    rename_map = {f"_slice_{i}": name for i, name in enumerate(slice_cols)}
    return profile(sliced, features, ["slice_kind", *rename_map]).withColumnsRenamed(
        rename_map
    )


def compare_profiles(
    profiles: DataFrame, side: str, left: str, right: str, statistics: DataFrame
) -> DataFrame:
    """Compare two groups of a profile for each ``(feature, statistic)`` in ``statistics``."""
    unpivoted = profiles.unpivot(
        [side, "feature"], list(STATISTICS), "statistic", "value"
    )
    paired = unpivoted.groupBy("feature", "statistic").agg(
        *[
            F.max(when(col(side) == name, col("value"))).alias(name)
            for name in (left, right)
        ]
    )
    default = when(col("statistic").isin("n_present", "n_distinct"), 0.0)
    left_value = coalesce(column(left), default)
    right_value = coalesce(column(right), default)
    return statistics.join(paired, ["feature", "statistic"], "left").select(
        "feature",
        "statistic",
        left_value.alias(f"{left}_value"),
        right_value.alias(f"{right}_value"),
        (right_value - left_value).alias("difference"),
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Profile every column in a single fixed-memory pass.

    Present and missing counts are exact; distinct counts and quartiles are approximate.
    """
    df = nullify_missing(df, df.columns, tokens=())
    summaries = []
    for field in df.schema:
        value = column(field.name)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        quartiles = lit(None)
        if isinstance(field.dataType, NumericType):
            quartiles = percentile_approx(
                value, list(QUARTILES.values()), _QUANTILE_ACCURACY
            )
        summaries.append(
            struct(
                lit(field.name).alias("feature"),
                count(value).alias("n_present"),
                (count("*") - count(value)).alias("n_missing"),
                least(hll_sketch_estimate(sketch), count(value)).alias("n_distinct"),
                *[
                    quartiles.cast("array<double>")[i].alias(name)
                    for i, name in enumerate(QUARTILES)
                ],
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
