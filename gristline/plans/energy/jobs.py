"""Meter reading jobs: warehouse loading, per-file profiling and consumption model training."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, sort_array, struct

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.cleaning import drop_incomplete, nullify_missing
from gristline.operators.features import (
    CapAbove,
    FillMean,
    NullMissing,
    Recipe,
    Standardize,
)
from gristline.operators.metrics import regression_metrics
from gristline.operators.models.learners import forest_regressor
from gristline.operators.models.model import Model
from gristline.operators.models.trees import MAX_TREE_DEPTH, TreeShape
from gristline.operators.ordering import forward_backward_fill
from gristline.operators.splits import holdout_sizes, in_split, random_split
from gristline.operators.statistics import describe, compute_group_means
from gristline.plans import job
from gristline.sources.delimited import (
    read_csv,
    read_csv_by_header,
    source_file_name,
    write_csv,
)
from gristline.sources.storage import (
    materialize,
    resolve_output_folder,
    store,
    write_report,
)
from gristline.sources.tables import read_or_empty, repartition_small_scan
from gristline.sources.warehouse import Warehouse
from gristline.streaming.arrivals import (
    FILES_PER_BATCH,
    drain,
    read_binary_file_stream,
    resolve_complete_files,
)
from gristline.streaming.sinks import append_batch

HOUSEHOLDS = ["household_1", "household_2", "household_3"]
MEASURES = [*HOUSEHOLDS, "temperature", "humidity"]
READING_SCHEMA = "reading_id bigint, reading_date date, " + ", ".join(
    f"{name} double" for name in MEASURES
)
SPIKE_QUANTILE = 0.95

_MESSAGE_SCHEMA = """status string, file_name string, statistics array<struct<
    feature: string, n_present: bigint, mean: double, std: double,
    min_value: double, q25: double, q50: double, q75: double, max_value: double>>"""


def clean_readings(readings: DataFrame) -> DataFrame:
    """Fill missing values, cap consumption outliers and standardise the temperature.

    All readings are treated as a single series for the forward and backward fill.
    """
    filled = materialize(
        forward_backward_fill(
            nullify_missing(readings, MEASURES),
            ["reading_id"],
            ["reading_date", *MEASURES],
        )
    )
    steps = [
        CapAbove(HOUSEHOLDS, SPIKE_QUANTILE),
        Standardize(["temperature"], sample=True),
    ]
    return (
        Recipe(steps)
        .fit(filled)
        .apply(filled)
        .select("reading_id", "reading_date", *MEASURES)
    )


@job
def energy_clean_load(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a CSV export of meter readings, load it into a table and write daily mean consumption.

    Headers may include units, e.g. ``Household_1 (kWh)``. The cleaned rows are also written as CSV
    to ``cleaned_energy``, the input for ``energy_forest_train``.
    """
    output = resolve_output_folder(spark, output_dir)
    raw_df = read_csv_by_header(
        spark, export_path, READING_SCHEMA, {"date": "reading_date"}, multi_line=False
    )
    write_csv(clean_readings(materialize(raw_df)), f"{output}/cleaned_energy")

    warehouse = Warehouse(spark, f"{output}/warehouse")
    cleaned = read_csv(
        spark, f"{output}/cleaned_energy", READING_SCHEMA, multi_line=False
    )
    table = warehouse.replace("energy", cleaned)
    warehouse.replace(
        "energy_daily_means", compute_group_means(table, ["reading_date"], HOUSEHOLDS)
    )
    return table


@job
def profile_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish one JSON message of summary statistics for each new CSV file of readings."""
    output = resolve_output_folder(spark, output_dir)

    def publish_profiles(batch_df: DataFrame, batch_id: int) -> None:
        complete_files = resolve_complete_files(
            batch_df, batch_id, f"{output}/file_profiles_parts"
        )
        paths = [path for _, part_paths in complete_files for path in part_paths]
        if not paths:
            return
        raw_df = read_csv(spark, paths, READING_SCHEMA, multi_line=False)
        readings = raw_df.select(source_file_name().alias("file_name"), *MEASURES)
        stats_df = describe(
            materialize(nullify_missing(readings, MEASURES)), MEASURES, ["file_name"]
        )
        statistics = sort_array(collect_list(struct(*stats_df.columns[1:])))
        messages = stats_df.groupBy("file_name").agg(statistics.alias("statistics"))
        messages = messages.select(lit("processed").alias("status"), "*")
        append_batch(messages, f"{output}/file_profiles", batch_id, "json")

    file_stream = read_binary_file_stream(spark, landing_dir, files_per_batch).select(
        "path"
    )
    drain(file_stream, f"{output}/file_profiles_checkpoint", publish_profiles)
    messages = read_or_empty(spark, f"{output}/file_profiles", _MESSAGE_SCHEMA, "json")
    return messages.select("file_name", inline("statistics"))


@job
def energy_forest_train(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str | None = None,
    target: str = "household_1",
    max_depth: int = MAX_TREE_DEPTH,
    leaf_rows: int = 25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a random forest to predict a household's consumption from other measures."""
    output = resolve_output_folder(spark, output_dir)
    features = [name for name in MEASURES if name != target]
    feature_schema = ", ".join(f"{name} double" for name in features)
    schema = f"reading_id bigint, {target} string, {feature_schema}"
    readings = materialize(
        read_csv_by_header(spark, cleaned_path, schema, multi_line=False)
    )
    numeric_target = col(target).try_cast("double")
    if not readings.filter(col(target).isNotNull() & numeric_target.isNull()).isEmpty():
        raise ValueError(f"The target column {target} isn't numeric")

    readings = drop_incomplete(readings.withColumn(target, numeric_target), [target])
    split_df = random_split(readings, "reading_id", holdout_sizes(Fraction(1, 5)), seed)
    recipe = Recipe(NullMissing(features), FillMean(features))
    train_df = split_df.filter(in_split("train"))
    learner = forest_regressor(TreeShape(max_depth, leaf_rows), seed=seed)
    model = Model.fit(train_df, "reading_id", target, recipe, features, learner)

    scored = model.saved_and_reloaded(spark, f"{output}/model").score(
        repartition_small_scan(split_df, "reading_id")
    )
    scored = store(
        scored.select("reading_id", target, "split", "prediction"), f"{output}/scored"
    )
    test_metrics = regression_metrics(scored.filter(in_split("test")), target)
    write_report(test_metrics, f"{output}/metrics.json")
    return scored
