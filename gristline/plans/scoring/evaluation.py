"""Evaluation of each model version's logged predictions against actual loan outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from gristline.functions.arrays import argmax, is_finite_vector
from gristline.functions.columns import array_literal
from gristline.operators import metrics
from gristline.operators.cleaning import drop_incomplete
from gristline.operators.models.calibration import Calibrations
from gristline.plans import job
from gristline.plans.loans.applications import (
    GRADES,
    KEY,
    STATUS,
    STATUS_NAMES,
    load_loans,
    label_graded_loans,
    filter_known_outcomes,
)
from gristline.plans.scoring.requests import load_requests, join_loans
from gristline.sources.storage import resolve_output_folder

BY_VERSION = ["model_version"]


def _load_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load_requests(spark, data_dir).filter(col("score").between(0, 1))
    outcomes = filter_known_outcomes(load_loans(spark, data_dir)).select(KEY, STATUS)
    return join_loans(requests, outcomes, "score")


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_labels_by_score(
        _load_scores_with_outcomes(spark, data_dir), STATUS, "score", BY_VERSION
    )


@job
def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix of predicted grades, with error rates per grade."""
    logits = col("student_logits")
    requests = load_requests(spark, data_dir).filter(
        is_finite_vector(logits, len(GRADES))
    )
    grades = label_graded_loans(load_loans(spark, data_dir)).select(KEY, "label")
    labeled = join_loans(
        requests.withColumn("prediction", argmax(logits)), grades, "prediction"
    )
    rates = metrics.confusion_rates(
        labeled, "label", "prediction", len(GRADES), BY_VERSION
    )
    grade = array_literal(GRADES, "array<string>")[col("class_index")]
    return rates.withColumn("class_index", grade).withColumnRenamed(
        "class_index", "grade"
    )


@job
def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Report each version's per-class precision, recall and F1, their averages, and accuracy."""
    prediction = (col("score") > threshold).cast("int")
    labeled = _load_scores_with_outcomes(spark, data_dir).withColumn(
        "prediction", prediction
    )
    return metrics.classification_report(
        labeled, STATUS, "prediction", STATUS_NAMES, BY_VERSION
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's ROC curve, with one point per distinct score."""
    return metrics.roc_curve(_load_score_counts(spark, data_dir), BY_VERSION)


@job
def auc_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's exact ROC AUC and log loss."""
    version_metrics = metrics.ranking_metrics(
        _load_score_counts(spark, data_dir), BY_VERSION
    )
    return version_metrics.withColumnRenamed("n_positive", "n_default")


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's regression metrics for quoted versus actual interest rates."""
    requests = drop_incomplete(load_requests(spark, data_dir), ["quoted_rate"])
    rates = load_loans(spark, data_dir).select(KEY, "loan_int_rate")
    labeled = join_loans(
        requests, drop_incomplete(rates, ["loan_int_rate"]), "quoted_rate"
    )
    return metrics.regression_metrics(
        labeled, "loan_int_rate", "quoted_rate", BY_VERSION
    )


@job
def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each version's scores against observed defaults, and save the calibrations.

    They are saved in ``calibrations``, each under the name ``calibrated-<version>``.
    """
    name = concat(lit("calibrated-"), "model_version")
    counts = _load_score_counts(spark, data_dir).withColumn("name", name)
    calibrations = Calibrations.fit(counts)
    calibrations.save(f"{resolve_output_folder(spark, output_dir)}/calibrations")
    scores = counts.selectExpr(
        "name",
        "model_version",
        "score",
        "positives + negatives AS n",
        "positives AS n_default",
    )
    return calibrations.apply(scores).drop("name")
