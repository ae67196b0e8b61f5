"""Retrain the loan default model, as a new version on demand or for each new input file."""

from __future__ import annotations

from fractions import Fraction
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.features import FillMedian
from gristline.operators.metrics import accuracy
from gristline.operators.models.learners import forest_classifier
from gristline.operators.models.model import Model
from gristline.operators.models.trees import MAX_TREE_DEPTH, TreeShape
from gristline.operators.models.versions import ModelVersions
from gristline.operators.splits import in_split
from gristline.plans import job
from gristline.plans.loans.applications import (
    KEY,
    LOAN_SCHEMA,
    STATUS,
    load_loans,
    filter_known_outcomes,
)
from gristline.plans.loans.classifiers import (
    ALL_FEATURES,
    OUTCOME_LEAF_ROWS,
    encoding_recipe,
    score_outcomes,
    split_outcomes,
)
from gristline.session import run_concurrently
from gristline.sources.storage import (
    exists,
    resolve_output_folder,
    read_document,
    write_document,
)
from gristline.sources.tables import read_or_empty
from gristline.streaming.arrivals import (
    FILES_PER_BATCH,
    drain,
    read_binary_file_stream,
    resolve_complete_files,
)

TEST_SHARE = Fraction(1, 5)
MIN_LOANS_PER_FILE = 2

_REPORT_SCHEMA = "file_name string, n_train bigint, n_test bigint, accuracy double"


def _train_forest(split_df: DataFrame, tree_params: TreeShape, seed: int) -> Model:
    train_df = split_df.filter(in_split("train"))
    learner = forest_classifier(tree_params, seed=seed)
    return Model.fit(
        train_df, KEY, STATUS, encoding_recipe(FillMedian), ALL_FEATURES, learner
    )


@job
def forest_retrain_versioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = MAX_TREE_DEPTH,
    leaf_rows: int = OUTCOME_LEAF_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain a random forest and publish it as the next version in ``<output_dir>/models``."""
    output = resolve_output_folder(spark, output_dir)
    split_df = split_outcomes(load_loans(spark, data_dir), TEST_SHARE, seed)
    registry = ModelVersions(spark, f"{output}/models")
    version = registry.publish(
        _train_forest(split_df, TreeShape(max_depth, leaf_rows), seed)
    )
    scored = score_outcomes(
        registry.load(version), split_df, f"{output}/results/v{version}"
    )
    return scored.withColumn("model_version", lit(version))


def _retrain_on_file(
    loans: DataFrame, file_name: str, output: str, tree_params: TreeShape, seed: int
) -> None:
    spark = loans.sparkSession
    slug = f"file-{quote(file_name, safe='')}"
    if exists(spark, f"{output}/reports/{slug}.json"):
        return
    n_loans = filter_known_outcomes(loans).count()
    if n_loans < MIN_LOANS_PER_FILE:
        return

    split_df = split_outcomes(loans, TEST_SHARE, seed)
    model = _train_forest(split_df, tree_params, seed)
    test_df = model.score(split_df.filter(in_split("test")))
    (n_test, test_accuracy), _ = run_concurrently(
        spark,
        test_df.agg(count("*"), accuracy(STATUS)).first,
        lambda: model.save(spark, f"{output}/models/{slug}"),
    )
    report = {
        "file_name": file_name,
        "model": f"models/{slug}",
        "n_train": n_loans - n_test,
        "n_test": n_test,
        "accuracy": test_accuracy,
    }
    write_document(spark, f"{output}/serving.json", report)
    write_document(spark, f"{output}/reports/{slug}.json", report)


def load_serving_model(spark: SparkSession, output_dir: str) -> Model:
    """Load the model most recently trained by ``retrain_on_arrival``."""
    serving_metadata = read_document(spark, f"{output_dir}/serving.json")
    return Model.load(spark, f"{output_dir}/{serving_metadata['model']}")


@job
def retrain_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_depth: int = MAX_TREE_DEPTH,
    leaf_rows: int = OUTCOME_LEAF_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest from scratch on each new loan Parquet file and promote it to serving.

    Files in the same micro-batch are processed in name order. Each file's report is written last
    as a completion marker, so a restart reprocesses only the interrupted file.
    """
    output = resolve_output_folder(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for file_name, paths in resolve_complete_files(
            batch_df, batch_id, f"{output}/retraining_parts"
        ):
            loans = spark.read.schema(LOAN_SCHEMA).parquet(*paths)
            _retrain_on_file(
                loans, file_name, output, TreeShape(max_depth, leaf_rows), seed
            )

    file_stream = read_binary_file_stream(spark, landing_dir, files_per_batch).select(
        "path"
    )
    drain(file_stream, f"{output}/retraining_checkpoint", process_batch)

    options = {"multiLine": "true", "pathGlobFilter": "*.json"}
    reports = read_or_empty(
        spark, f"{output}/reports", _REPORT_SCHEMA, "json", **options
    )
    serving_path = f"{output}/serving.json"
    serving_file_name = (
        read_document(spark, serving_path)["file_name"]
        if exists(spark, serving_path)
        else None
    )
    return reports.withColumn(
        "is_serving", col("file_name").eqNullSafe(serving_file_name)
    )
