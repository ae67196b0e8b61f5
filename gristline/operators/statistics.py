"""Descriptive statistics for summaries and plots.

Only nulls are treated as missing, so apply ``cleaning.nullify_missing`` to the input first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from gristline.functions.columns import column
from gristline.operators.cleaning import to_long
from gristline.operators.joins import skew_aware_join, null_safe_join
from gristline.operators.ordering import compute_exact_quantiles
from gristline.sources.storage import materialize
from gristline.sources.tables import materialize_bounded

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def stable_stddev(value: Column, sample: bool = False) -> Column:
    """Return a standard deviation aggregate that is exactly 0 for constants despite rounding."""
    stddev = stddev_samp(value) if sample else stddev_pop(value)
    return when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )


def compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, float | None]]:
    """Compute ``n``, ``min``, ``max``, ``mean`` and population ``std`` per column in one pass."""
    moments = {
        name: {"n": 0, **dict.fromkeys(["min", "max", "mean", "std"])}
        for name in columns
    }
    if columns:
        min_value = F.min("value")
        max_value = F.max("value")
        summary = (
            to_long(df, columns)
            .groupBy("feature")
            .agg(
                count("value").alias("n"),
                min_value.alias("min"),
                max_value.alias("max"),
                # Keep the mean of a constant column exact despite floating-point rounding.
                when(min_value == max_value, min_value)
                .otherwise(avg("value"))
                .alias("mean"),
                stable_stddev(col("value")).alias("std"),
            )
        )
        for stats in map(Row.asDict, summary.collect()):
            moments[stats.pop("feature")] = stats
    return moments


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and feature."""
    long_df = to_long(df, columns, by)
    keys = [*by, "feature"]
    value = col("value")
    summary = long_df.groupBy(*keys).agg(
        count(value).alias("n_present"),
        avg(value).alias("mean"),
        stable_stddev(value, sample=True).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = compute_exact_quantiles(long_df, "value", QUARTILES, keys)
    joined = null_safe_join(summary, quartiles, keys, "left")
    return joined.select(
        *keys, "n_present", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each feature."""
    counts = df.agg(*[count_if(column(name).isNull()).alias(name) for name in columns])
    return to_long(counts, columns, value_type="bigint").withColumnRenamed(
        "value", "n_missing"
    )


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, feature and value (cast to string), including nulls."""
    long_df = to_long(df, columns, by, "string")
    return long_df.groupBy(*by, "feature", "value").agg(count("*").alias("n"))


def describe_categories(counts: DataFrame) -> DataFrame:
    """Compute each feature's counts and mode (lowest on ties) from ``count_values`` output."""
    mode = F.min(struct((-col("n")).alias("rarity"), "value"))
    return (
        counts.filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n_present"),
            count("*").alias("n_distinct"),
            mode["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and proportion of each non-null value per feature, flagging the mode."""
    counts = count_values(df, columns).filter("value IS NOT NULL")
    feature_summary = broadcast(describe_categories(counts))
    return counts.join(feature_summary, "feature").select(
        "feature",
        "value",
        "n",
        (col("n") / col("n_present")).alias("share"),
        (col("value") == col("top_value")).alias("is_top"),
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Count each feature in equal-width bins from min to max. The last bin includes the max."""
    long_df = to_long(df, columns).filter("value IS NOT NULL")
    bounds = materialize_bounded(
        long_df.groupBy("feature").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = least(lit(n_bins - 1), floor(n_bins * (col("value") - low) / span))
    counts = (
        long_df.join(broadcast(bounds), "feature")
        .groupBy(
            "feature", when(span > 0, bin_index).otherwise(0).cast("int").alias("bin")
        )
        .count()
    )
    bins = bounds.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    return bins.join(counts, ["feature", "bin"], "left").select(
        "feature",
        "bin",
        (low + col("bin") * span / n_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * span / n_bins).alias("upper_edge"),
        zeroifnull("count").alias("n_rows"),
    )


def box_stats(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per non-null class and feature."""
    keys = [label_col, "feature"]
    long_df = to_long(df, columns, [label_col]).dropna()
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = materialize(
        compute_exact_quantiles(long_df, "value", probabilities, keys)
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(
        col("q1") - fence_offset - FENCE_TOLERANCE,
        col("q3") + fence_offset + FENCE_TOLERANCE,
    )
    counts = long_df.groupBy(*keys, "value").count()
    return (
        skew_aware_join(counts, quartiles.withColumnRenamed("n", "n_present"), keys)
        .groupBy(*keys, "n_present", "q1", "median", "q3")
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )


def compute_group_means(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the row count and each column's mean (``mean_<column>``) per group."""
    means = [avg(column(name)).alias(f"mean_{name}") for name in columns]
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *means)
