"""Categorical drift detection for taxi data: across datasets, day over day and on streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristline.operators.cleaning import nullify_missing
from gristline.operators.drift import (
    Baseline,
    Comparison,
    compare_datasets,
    drift_between_days,
)
from gristline.operators.statistics import count_values
from gristline.plans import job
from gristline.plans.taxi.examples import (
    EVAL,
    EXAMPLE_SCHEMA,
    SERVING,
    TEXT_FEATURES,
    TRAIN,
    in_dataset,
    load_examples,
    trip_date,
)
from gristline.sources.storage import resolve_output_folder
from gristline.sources.tables import read_or_empty
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import (
    KeyedTable,
    sum_by_key,
    month_partition,
    overwrite_partitions,
)

DAILY_THRESHOLD = 0.03
MONITORED_FEATURES = ["payment_type", "company"]

_DRIFT_RESULT_SCHEMA = (
    "span_date date, feature string, n_present bigint, n_missing bigint, n_unseen bigint, "
    "distance double, statistical_drift boolean, schema_drift boolean"
)


def _count_daily_values(examples: DataFrame, features: list[str]) -> DataFrame:
    dated = examples.withColumn("span_date", trip_date()).filter(
        "span_date IS NOT NULL"
    )
    return count_values(nullify_missing(dated, features), features, by=["span_date"])


@job
def drift_and_serving_skew(
    spark: SparkSession,
    data_dir: str,
    drift_threshold: float = 0.001,
    skew_threshold: float = 0.01,
) -> DataFrame:
    """Measure training-evaluation drift and training-serving skew for categorical features."""
    examples = load_examples(spark, data_dir).filter(in_dataset(TRAIN, EVAL, SERVING))
    counts = count_values(
        nullify_missing(examples, TEXT_FEATURES), TEXT_FEATURES, by=["dataset"]
    )
    comparisons = [
        Comparison("drift", TRAIN, EVAL, drift_threshold),
        Comparison("skew", TRAIN, SERVING, skew_threshold),
    ]
    return compare_datasets(counts, "dataset", TEXT_FEATURES, comparisons)


@job
def daily_drift(
    spark: SparkSession, data_dir: str, threshold: float = DAILY_THRESHOLD
) -> DataFrame:
    """Measure day-over-day drift in the distribution of each categorical feature."""
    counts = _count_daily_values(load_examples(spark, data_dir), TEXT_FEATURES)
    return drift_between_days(counts, "span_date", threshold)


@job
def monitor_drift_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    threshold: float = DAILY_THRESHOLD,
) -> DataFrame:
    """Monitor a stream of serving examples for daily drift from a frozen training baseline.

    The first run freezes the baseline. Counts are persisted per day and value, so late-arriving
    examples update the drift results for their event date.
    """
    output = resolve_output_folder(spark, output_dir)
    train = load_examples(spark, data_dir).filter(in_dataset(TRAIN))
    baseline = Baseline.freeze(train, MONITORED_FEATURES, f"{output}/baseline")
    counts_table = KeyedTable(
        f"{output}/daily_counts",
        "span_date date, feature string, value string, n bigint",
        merge=sum_by_key(["span_date", "feature", "value"], ["n"]),
        locality=month_partition("span_date"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = counts_table.upsert(
            _count_daily_values(batch, MONITORED_FEATURES), batch_id
        )
        drift_results = baseline.findings(counts, "span_date", threshold)
        drift_results = drift_results.withColumn("part", counts_table.part)
        overwrite_partitions(drift_results, f"{output}/findings", ["part"])

    serving_stream = read_folder_stream(
        spark, landing_dir, EXAMPLE_SCHEMA, files_per_batch
    )
    monitored_stream = serving_stream.select(
        "trip_start_timestamp", *MONITORED_FEATURES
    )
    drain(monitored_stream, f"{counts_table.folder}/checkpoint", process_batch)
    return read_or_empty(spark, f"{output}/findings", _DRIFT_RESULT_SCHEMA)
