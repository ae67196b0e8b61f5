"""Batch scoring of tables and logged requests with saved models, and model monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count, expr, size, when

from gristline.functions.columns import finite_or_null
from gristline.operators import drift
from gristline.operators.cleaning import union_by_name
from gristline.operators.joins import skew_aware_join
from gristline.operators.metrics import binary_confusion_counts, weighted_binary_f1
from gristline.operators.models.model import Model
from gristline.operators.models.predictors import positive_probability
from gristline.plans import job
from gristline.plans.loans.applications import (
    KEY,
    STATUS,
    load_loans,
    filter_known_outcomes,
)
from gristline.plans.scoring.requests import (
    SERVED_FEATURES,
    load_requests,
    deduplicate_requests,
    resolve_serving_model,
    join_loans,
    with_served_features,
)
from gristline.session import run_concurrently
from gristline.sources.storage import materialize, resolve_output_folder, store
from gristline.sources.tables import repartition_small_scan
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import (
    KeyedTable,
    IdDeduplicator,
    sum_by_key,
    id_range_partition,
)

REQUEST_SCHEMA = (
    f"request_id bigint, batch_id bigint, {KEY} bigint, features array<string>"
)

_SCORE_COLUMNS = ("prediction", "probabilities")
_REPORT_SCHEMA = (
    "batch_id bigint, n_requests bigint, n_scored bigint, weighted_f1 double, "
    "tp bigint, fp bigint, fn bigint, tn bigint"
)


@job
def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing each loan's served and stored feature values."""
    requests = load_requests(spark, data_dir).filter(
        size("features") == len(SERVED_FEATURES)
    )
    stored_features = load_loans(spark, data_dir).select(
        KEY, *[finite_or_null(name).alias(f"stored_{name}") for name in SERVED_FEATURES]
    )
    joined = join_loans(
        with_served_features(requests), stored_features, *SERVED_FEATURES
    )
    pairs = {name: (col(name), col(f"stored_{name}")) for name in SERVED_FEATURES}
    return drift.feature_skew(joined, pairs, by=["model_version"])


@job
def batch_score(
    spark: SparkSession, table_path: str, model_dir: str, key: str = KEY
) -> DataFrame:
    """Validate a Parquet table's schema against a saved model, and score its rows."""
    model = Model.load(spark, model_dir)
    scored = model.score(repartition_small_scan(spark.read.parquet(table_path), key))
    return scored.select(
        key, *[name for name in _SCORE_COLUMNS if name in scored.columns]
    )


@job
def request_batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score requests that have valid features with a saved model, and quarantine the rest."""
    output = resolve_output_folder(spark, output_dir)
    model = resolve_serving_model(spark, model_dir, output)
    requests = deduplicate_requests(load_requests(spark, data_dir), "features")
    validated = materialize(with_served_features(requests))
    scored = model.score(validated.filter("status = 'ok'")).select(
        "request_id",
        "status",
        positive_probability().alias("p_default"),
        "prediction",
        array_max("probabilities").alias("confidence"),
    )
    rejects = validated.filter("status != 'ok'").select(
        "request_id", "status", "features"
    )
    stored = run_concurrently(
        spark,
        lambda: store(scored, f"{output}/scored_requests"),
        lambda: store(rejects, f"{output}/rejected_requests"),
    )
    return union_by_name(stored).drop("features")


@job
def monitor_batch_f1(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
) -> DataFrame:
    """Score streaming requests with a fixed model, and upsert the weighted F1 per request batch."""
    output = resolve_output_folder(spark, output_dir)
    model = resolve_serving_model(spark, model_dir, output)
    outcomes = filter_known_outcomes(load_loans(spark, data_dir)).select(KEY, STATUS)

    def aggregate_by_batch(df: DataFrame) -> DataFrame:
        batch_totals = sum_by_key(["batch_id"], ["n_requests", "tp", "fp", "fn", "tn"])(
            df
        )
        derived = {
            "n_scored": expr("tp + fp + fn + tn"),
            "weighted_f1": weighted_binary_f1(),
        }
        return batch_totals.withColumns(derived)

    report_table = KeyedTable(
        f"{output}/batch_f1",
        _REPORT_SCHEMA,
        aggregate_by_batch,
        id_range_partition("batch_id"),
    )
    deduplicator = IdDeduplicator(f"{report_table.folder}/seen", "request_id")

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        requests = deduplicator.first_deliveries(batch_df, micro_batch_id)
        prediction = when(col("status") == "ok", col("prediction")).alias("prediction")
        scored = model.score(with_served_features(requests))
        scored = scored.select("request_id", "batch_id", KEY, prediction)
        labeled = skew_aware_join(scored, outcomes, [KEY], "left")
        counts = [count("*").alias("n_requests"), *binary_confusion_counts(STATUS)]
        report_table.upsert(
            materialize(labeled.groupBy("batch_id").agg(*counts)), micro_batch_id
        )

    request_stream = read_folder_stream(
        spark, landing_dir, REQUEST_SCHEMA, files_per_batch
    )
    drain(request_stream, f"{report_table.folder}/checkpoint", upsert_batch)
    return report_table.read(spark).select(
        "batch_id", "n_requests", "n_scored", "weighted_f1"
    )
