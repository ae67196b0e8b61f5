"""Drift and skew detection for categorical feature distributions.

The metric is the L-infinity distance: the maximum absolute difference in relative frequency. It is
computed as an exact fraction of integer counts, so rounding cannot affect ties or thresholds. The
drift operators take ``statistics.count_values`` output, where even a hot key is a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gristline.functions.columns import to_wide_decimal
from gristline.operators.cleaning import nullify_missing, union_by_name, to_long
from gristline.operators.joins import skew_aware_join
from gristline.operators.ordering import with_row_index
from gristline.operators.statistics import count_values
from gristline.sources.storage import materialize, read_or_build
from gristline.sources.tables import materialize_bounded, create_local_table


@dataclass(frozen=True)
class Comparison:
    """Two datasets to compare, and the distance threshold above which an anomaly is flagged."""

    name: str
    baseline: str
    current: str
    threshold: float


def _scaled_difference() -> Column:
    """Return the absolute difference in a value's relative frequency, scaled by both totals."""
    scaled_current = to_wide_decimal(col("n_current")) * to_wide_decimal(
        col("baseline_total")
    )
    return F.abs(
        scaled_current
        - to_wide_decimal(col("n_baseline")) * to_wide_decimal(col("current_total"))
    )


def _totals_product() -> Column:
    return to_wide_decimal(col("baseline_total")) * to_wide_decimal(
        col("current_total")
    )


def _distance(scaled_diff: Column) -> Column:
    return try_divide(scaled_diff.cast("double"), _totals_product().cast("double"))


def _as_ratio(threshold: float) -> tuple[int, int]:
    return Fraction(str(threshold)).as_integer_ratio()


def _exceeds_threshold(
    scaled_diff: Column, numerator: int | Column, denominator: int | Column
) -> Column:
    return coalesce(
        scaled_diff * denominator > _totals_product() * numerator, lit(False)
    )


def compare_datasets(
    counts: DataFrame,
    dataset_col: str,
    features: Sequence[str],
    comparisons: Sequence[Comparison],
) -> DataFrame:
    """Return the distance, most drifted value and anomaly flag for each comparison and feature."""
    comparisons_df = create_local_table(
        counts.sparkSession,
        [
            (
                spec.name,
                feature,
                spec.baseline,
                spec.current,
                *_as_ratio(spec.threshold),
            )
            for spec in comparisons
            for feature in features
        ],
        "comparison string, feature string, baseline string, current string, "
        "numerator bigint, denominator bigint",
    )
    keys = ["comparison", "feature"]

    def sum_counts(side: str) -> Column:
        is_side = col(dataset_col) == col(side)
        return F.sum(when(is_side, col("n")).otherwise(0)).alias(f"n_{side}")

    paired_df = (
        counts.filter("value IS NOT NULL")
        .join(broadcast(comparisons_df), "feature")
        .filter(col(dataset_col).isin(col("baseline"), col("current")))
        .groupBy(*keys, "value")
        .agg(sum_counts("baseline"), sum_counts("current"))
    )
    totals_df = paired_df.groupBy(*keys).agg(
        F.sum("n_baseline").alias("baseline_total"),
        F.sum("n_current").alias("current_total"),
    )
    max_diff_df = (
        paired_df.join(
            broadcast(totals_df.filter("baseline_total > 0 AND current_total > 0")),
            keys,
        )
        .groupBy(*keys, "baseline_total", "current_total")
        .agg(
            F.max(_scaled_difference()).alias("gap"),
            min_by("value", struct(-_scaled_difference(), "value")).alias("top_value"),
        )
    )
    return comparisons_df.join(max_diff_df, keys, "left").select(
        *keys,
        _distance(col("gap")).alias("distance"),
        "top_value",
        _exceeds_threshold(col("gap"), col("numerator"), col("denominator")).alias(
            "is_anomaly"
        ),
    )


def drift_between_days(counts: DataFrame, date_col: str, threshold: float) -> DataFrame:
    """Compute each feature's day-over-day drift, skipping days with no non-null values."""
    counts = materialize(
        counts.filter(col("value").isNotNull() & col(date_col).isNotNull())
    )
    # Window partitions stay small because they hold at most one row per day.
    window = Window.partitionBy("feature").orderBy(date_col)
    daily_totals_df = counts.groupBy("feature", date_col).agg(
        F.sum("n").alias("current_total")
    )
    date_pairs_df = daily_totals_df.withColumns(
        {
            "previous_date": lag(date_col).over(window),
            "baseline_total": lag("current_total").over(window),
        }
    ).filter("previous_date IS NOT NULL")
    exploded_df = date_pairs_df.withColumn(
        "_counted_on", explode(array(date_col, "previous_date"))
    )

    is_current = col("_counted_on") == col(date_col)
    daily_counts_df = counts.withColumnRenamed(date_col, "_counted_on")
    return (
        skew_aware_join(
            daily_counts_df, materialize(exploded_df), ["feature", "_counted_on"]
        )
        .groupBy(*date_pairs_df.columns, "value")
        .agg(
            F.sum(when(is_current, col("n")).otherwise(0)).alias("n_current"),
            F.sum(when(is_current, 0).otherwise(col("n"))).alias("n_baseline"),
        )
        .groupBy(*date_pairs_df.columns)
        .agg(F.max(_scaled_difference()).alias("gap"))
        .select(
            "feature",
            date_col,
            "previous_date",
            col("current_total").alias("n_present"),
            _distance(col("gap")).alias("distance"),
            _exceeds_threshold(col("gap"), *_as_ratio(threshold)).alias("is_drift"),
        )
    )


class Baseline:
    """A snapshot of training value counts, with each value's ``rank`` by descending count."""

    def __init__(self, counts: DataFrame) -> None:
        self.values = counts.filter("value IS NOT NULL").withColumnRenamed(
            "n", "n_baseline"
        )
        non_null_count = when(col("value").isNotNull(), col("n"))
        self.totals = materialize_bounded(
            counts.groupBy("feature").agg(
                F.sum(non_null_count).alias("baseline_total"),
                bool_or(col("value").isNull()).alias("allows_missing"),
            )
        )

    @classmethod
    def freeze(
        cls, train_df: DataFrame, features: Sequence[str], path: str
    ) -> Baseline:
        """Return the baseline at ``path``, building and saving it first if it does not exist."""

        def build_ranked_counts() -> DataFrame:
            counts = materialize(
                count_values(nullify_missing(train_df, features), features)
            )
            sort_keys = [col("value").isNull(), -col("n"), "value"]
            return with_row_index(counts, sort_keys, "rank", by=["feature"])

        return cls(read_or_build(train_df.sparkSession, path, build_ranked_counts))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Baseline:
        """Read a saved baseline."""
        return cls(spark.read.parquet(path))

    def findings(self, counts: DataFrame, span_col: str, threshold: float) -> DataFrame:
        """Return counts, baseline distance, and statistical and schema drift per span and feature.

        Among baseline values missing from a span, only the most frequent can affect the distance.
        Its rank is either 0 or one more than a rank present in the span, which avoids joining each
        span to the full baseline.
        """
        keys = [span_col, "feature"]
        value = col("value")
        n = col("n")
        ranks_df = self.values.select("feature", "value", "rank")
        observed_df = skew_aware_join(counts, ranks_df, ["feature", "value"], "left")
        next_ranks_df = observed_df.select(
            *keys, explode(expr("array(0L, rank + 1)")).alias("rank")
        )
        # Unseen values have no rank or baseline count, so only the most frequent affects the distance.
        rank_counts_df = (
            union_by_name([observed_df, next_ranks_df])
            .groupBy(*keys, "rank")
            .agg(
                zeroifnull(F.max(when(value.isNotNull(), n))).alias("n_current"),
                zeroifnull(F.sum(when(value.isNotNull(), n))).alias("n_present"),
                zeroifnull(F.sum(when(value.isNull(), n))).alias("n_missing"),
            )
        )
        span_totals_df = counts.groupBy(*keys).agg(
            F.sum(when(value.isNotNull(), n)).alias("current_total")
        )
        paired_df = skew_aware_join(
            rank_counts_df, self.values.drop("value"), ["feature", "rank"], "left"
        )
        aggregated_df = (
            skew_aware_join(paired_df, span_totals_df, keys)
            .join(broadcast(self.totals), "feature", "left")
            .groupBy(*keys, "current_total", "baseline_total", "allows_missing")
            .agg(
                F.sum("n_present").alias("n_present"),
                F.sum("n_missing").alias("n_missing"),
                F.sum(expr("if(rank IS NULL, n_present, 0)")).alias("n_unseen"),
                F.max(when(col("n_baseline").isNotNull(), _scaled_difference())).alias(
                    "known_gap"
                ),
                F.max(when(col("rank").isNull(), col("n_current"))).alias("top_unseen"),
            )
        )
        scaled_diff = greatest(
            "known_gap",
            to_wide_decimal(col("top_unseen")) * to_wide_decimal(col("baseline_total")),
        )
        has_unexpected_nulls = (col("n_missing") > 0) & ~col(
            "allows_missing"
        ).eqNullSafe(True)
        return aggregated_df.select(
            *keys,
            "n_present",
            "n_missing",
            "n_unseen",
            _distance(scaled_diff).alias("distance"),
            _exceeds_threshold(scaled_diff, *_as_ratio(threshold)).alias(
                "statistical_drift"
            ),
            ((col("n_unseen") > 0) | has_unexpected_nulls).alias("schema_drift"),
        )


def feature_skew(
    df: DataFrame,
    column_pairs: Mapping[str, tuple[Column, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the served vs. stored mismatch rate per group and feature, using null-safe equality."""
    mismatch_counts = [
        count_if(~served.eqNullSafe(stored)).alias(name)
        for name, (served, stored) in column_pairs.items()
    ]
    counts = df.groupBy(*by).agg(count("*").alias("n_compared"), *mismatch_counts)
    return to_long(counts, list(column_pairs), [*by, "n_compared"], "bigint").select(
        *by,
        "feature",
        "n_compared",
        col("value").alias("n_different"),
        try_divide("value", "n_compared").alias("skew_share"),
    )
