"""Taxi feature profiling. Null, non-finite, empty and ``?`` values count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from gristline.functions.columns import binarize
from gristline.operators import profiles, statistics
from gristline.operators.cleaning import drop_incomplete, nullify_missing
from gristline.operators.contracts import Contract
from gristline.operators.ordering import get_top_k
from gristline.plans import job
from gristline.plans.taxi.examples import (
    EVAL,
    FEATURES,
    TEXT_FEATURES,
    TRAIN,
    in_dataset,
    load_examples,
)
from gristline.sources.storage import resolve_output_folder, store
from gristline.sources.tables import create_local_table

SUNDAY, SATURDAY = 1, 7
SLICES = {
    "all": {},
    "payment": {"payment_type": None},
    "payment_day": {"payment_type": None, "trip_start_day": [SUNDAY, SATURDAY]},
}


@job
def feature_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract_dir: str | None = None,
) -> DataFrame:
    """Profile every feature in each dataset, and save the statistics for later validation.

    An optional saved contract specifies which features to profile and which numeric features are
    categorical.
    """
    examples = load_examples(spark, data_dir)
    if contract_dir:
        profile = Contract.load(spark, contract_dir).profile(examples, by=["dataset"])
    else:
        profile = profiles.profile(examples, FEATURES, by=["dataset"])
    saved_profile = store(
        profile, f"{resolve_output_folder(spark, output_dir)}/statistics"
    )
    return saved_profile.select("dataset", "feature", *profiles.STATISTICS)


@job
def sliced_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data overall, by payment type, and by payment type and weekend day."""
    train = load_examples(spark, data_dir).filter(in_dataset(TRAIN))
    return profiles.sliced_profile(train, FEATURES, SLICES).select(
        "slice_kind", "payment_type", "trip_start_day", "feature", *profiles.STATISTICS
    )


@job
def compare_profiles(
    spark: SparkSession, data_dir: str, left: str = TRAIN, right: str = EVAL
) -> DataFrame:
    """Compare the feature statistics of two datasets and report their differences."""
    examples = load_examples(spark, data_dir).filter(in_dataset(left, right))
    feature_statistic_pairs = [
        (name, statistic)
        for name in FEATURES
        for statistic in (
            "missing_share",
            *(
                profiles.TEXT_STATISTICS
                if name in TEXT_FEATURES
                else profiles.NUMERIC_STATISTICS
            ),
        )
    ]
    comparison = profiles.compare_profiles(
        profiles.profile(examples, FEATURES, by=["dataset"]),
        "dataset",
        left,
        right,
        create_local_table(
            spark, feature_statistic_pairs, "feature string, statistic string"
        ),
    )
    return comparison.replace(
        {"min_value": "min", "max_value": "max"}, subset=["statistic"]
    )


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw value frequencies for each text feature and flag the most frequent value."""
    return statistics.value_counts(load_examples(spark, data_dir), TEXT_FEATURES)


@job
def box_stats(spark: SparkSession, data_dir: str, high_fare: float = 10.0) -> DataFrame:
    """Compute box plot statistics of distance, duration and tips for low and high fares."""
    features = ["trip_miles", "trip_seconds", "tips"]
    examples = nullify_missing(load_examples(spark, data_dir), ["fare", *features])
    labelled = examples.withColumn("high_fare", binarize(col("fare"), high_fare))
    return statistics.box_stats(labelled, features, "high_fare")


@job
def top_companies(
    spark: SparkSession, data_dir: str, n_companies: int = 10
) -> DataFrame:
    """Return the top companies by total fare revenue."""
    trips = drop_incomplete(load_examples(spark, data_dir), ["company", "fare"])
    company_totals = trips.groupBy("company").agg(
        count("*").alias("n_trips"), F.round(F.sum("fare"), 2).alias("total_fare")
    )
    ranked = get_top_k(
        company_totals, [desc("total_fare"), asc("company")], n_companies
    )
    return ranked.select("place", *company_totals.columns)
