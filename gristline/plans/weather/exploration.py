"""Distribution and correlation analysis of the weather measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from gristline.operators.cleaning import to_long
from gristline.operators.correlation import correlations
from gristline.operators.features import ApproximateBuckets, NullMissing, Recipe
from gristline.operators.selection import choose_by_correlation
from gristline.operators.statistics import compute_histograms
from gristline.plans import job
from gristline.plans.weather.readings import MEASURES, TEMPERATURE, clean_measures
from gristline.sources.storage import resolve_output_folder, store
from gristline.sources.tables import (
    load_table,
    create_local_table,
    repartition_small_scan,
)


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measures(load_table(spark, data_dir, "weather_readings")).select(
        *MEASURES
    )


@job
def feature_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute a histogram with equal-width bins for each measure."""
    return compute_histograms(_load_measures(spark, data_dir), MEASURES, n_bins)


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of measures over readings where both are non-null."""
    return correlations(_load_measures(spark, data_dir), MEASURES)


@job
def select_by_correlation(
    spark: SparkSession,
    data_dir: str,
    target: str = TEMPERATURE,
    relevance: float = 0.2,
    redundancy: float = 0.95,
) -> DataFrame:
    """Select measures correlated with the target, excluding any redundant with an earlier one."""
    features = [name for name in MEASURES if name != target]
    measures = _load_measures(spark, data_dir)
    return create_local_table(
        spark,
        choose_by_correlation(measures, features, target, relevance, redundancy),
        "feature string, target_correlation double, is_relevant boolean, "
        "redundant_with string, selected boolean",
    )


@job
def bucketize_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = 4,
) -> DataFrame:
    """Bucketize the readings by approximate quantiles, write them, and count rows per bucket."""
    readings = repartition_small_scan(
        load_table(spark, data_dir, "weather_readings"), "reading_id"
    )
    recipe = Recipe(NullMissing(MEASURES), ApproximateBuckets(MEASURES, n_buckets)).fit(
        readings
    )
    bucketed_df = store(
        recipe.apply(readings).select("reading_id", *MEASURES),
        f"{resolve_output_folder(spark, output_dir)}/reading_buckets",
    )
    long_df = to_long(bucketed_df, MEASURES, value_type="int").toDF("feature", "bucket")
    buckets = create_local_table(
        spark,
        [
            (name, bucket, lower_bound)
            for name, boundaries in recipe.steps[-1].fitted.items()
            if boundaries
            for bucket, lower_bound in enumerate([None, *boundaries])
        ],
        "feature string, bucket int, lower_bound double",
    )
    bucket_counts = buckets.join(
        long_df.groupBy(*long_df.columns).count(), long_df.columns, "left"
    )
    return bucket_counts.select(*buckets.columns, zeroifnull("count").alias("n_rows"))
