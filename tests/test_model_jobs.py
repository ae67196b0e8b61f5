"""Test that training jobs meet holdout accuracy thresholds with their default settings."""

import math
from pathlib import Path

import numpy as np
import pytest

from gristline.operators.models.model import Model
from gristline.plans.comments import experiments
from gristline.plans.energy.jobs import clean_readings, energy_forest_train
from gristline.plans.loans import classifiers, retraining
from gristline.plans.loans.applications import LOAN_SCHEMA, load_loans
from gristline.plans.scoring.distillation import distill_student
from gristline.plans.scoring.serving import batch_score
from gristline.plans.taxi.regression import elastic_net_fit, fare_model_comparison
from gristline.sources.delimited import write_csv
from gristline.sources.storage import read_document
from gristline.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    auc,
    read_table,
    records,
    values,
    write_table,
)


@pytest.fixture
def loan_csv(spark, data_dir, tmp_path):
    write_csv(load_loans(spark, data_dir), str(tmp_path / "loans"))
    return str(tmp_path / "loans")


def held_out(result, test_fraction):
    pdf = result.toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(pdf) * test_fraction)
    return test_pdf


def held_out_auc(result, test_fraction):
    test_pdf = held_out(result, test_fraction)
    assert (test_pdf.prediction == (test_pdf.score > 0.5)).all()
    return auc(test_pdf.loan_status, test_pdf.score)


def test_credit_risk_model_meets_auc_threshold_and_writes_reports(spark, loan_csv, out):
    test_auc = held_out_auc(classifiers.credit_risk_train(spark, loan_csv, out), 0.25)
    assert test_auc >= 0.72
    assert read_document(spark, f"{out}/ranking_metrics.json")["auc"] == pytest.approx(
        test_auc
    )
    assert spark.read.parquet(f"{out}/classification_report").count() == 4
    for name in (
        "raw/split=train",
        "prepared/split=test",
        "test_probabilities",
        "roc_curve",
    ):
        assert not spark.read.parquet(f"{out}/{name}").isEmpty()


def test_logistic_stages_rerun_only_when_arguments_change(spark, data_dir, out):
    first_run_df = classifiers.logistic_train_score(spark, data_dir, out)
    assert held_out_auc(first_run_df, 0.3) >= 0.7
    scores = records(first_run_df)
    markers = [Path(out, "split_loans/_SUCCESS"), Path(out, "model")]
    mtimes = [marker.stat().st_mtime_ns for marker in markers]
    assert_same_rows(classifiers.logistic_train_score(spark, data_dir, out), scores)
    assert [marker.stat().st_mtime_ns for marker in markers] == mtimes
    classifiers.logistic_train_score(spark, data_dir, out, seed=7)
    assert not {marker.stat().st_mtime_ns for marker in markers} & set(mtimes)


def test_decision_tree_scores_equal_leaf_positive_rates(spark, loan_csv):
    result = classifiers.decision_tree_train(spark, loan_csv)
    assert held_out_auc(result, 0.3) >= 0.65
    positive_rates = (
        result.where("split = 'train'").toPandas().groupby("score").loan_status.mean()
    )
    assert len(positive_rates) <= 8
    np.testing.assert_allclose(positive_rates, positive_rates.index)


def test_retrained_forest_is_published(spark, data_dir, out):
    result = retraining.forest_retrain_versioned(spark, data_dir, out)
    assert held_out_auc(result, 0.2) >= 0.72
    assert result.first().model_version == 1
    assert read_document(spark, f"{out}/results/v1/metrics.json")["test_accuracy"] > 0.7


def test_retrains_once_per_new_file(spark, data_dir, tmp_path, out):
    loans = records(load_loans(spark, data_dir))
    landing_dir = tmp_path / "landing"
    write_table(landing_dir / "q1.parquet", loans[:800], LOAN_SCHEMA)
    retraining.retrain_on_arrival(spark, str(landing_dir), out)
    trained_at = Path(out, "models/file-q1.parquet/model.json").stat().st_mtime_ns
    write_table(landing_dir / "q2.parquet", loans[800:1_600], LOAN_SCHEMA)
    write_table(landing_dir / "q3.parquet", loans[:1], LOAN_SCHEMA)
    result = retraining.retrain_on_arrival(spark, str(landing_dir), out)
    assert values(result, "is_serving", "file_name") == [False, True]
    assert min(values(result, "accuracy", "file_name")) >= 0.68
    assert (
        Path(out, "models/file-q1.parquet/model.json").stat().st_mtime_ns == trained_at
    )
    serving_model = retraining.load_serving_model(spark, out)
    assert serving_model.score(load_loans(spark, data_dir)).first().prediction in (0, 1)


def test_boosted_multiclass_holds_out_highest_loan_ids(spark, data_dir, out):
    result = (
        classifiers.boosted_multiclass(spark, data_dir, out)
        .toPandas()
        .sort_values("loan_id")
    )
    test_pdf = result[7 * len(result) // 10 :]
    assert set(test_pdf.split) == {"test"} and (result.split == "test").sum() == len(
        test_pdf
    )
    error_rate = read_document(spark, f"{out}/metrics.json")["test_error_rate"]
    assert (test_pdf.label != test_pdf.prediction).mean() == pytest.approx(error_rate)
    assert error_rate <= 0.3


def test_dense_classifier_predicts_grade_probabilities(spark, data_dir):
    test_pdf = held_out(classifiers.dense_classifier(spark, data_dir), 0.2)
    probabilities = np.stack(test_pdf.probabilities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == test_pdf.prediction).all()
    assert (test_pdf.label == test_pdf.prediction).mean() >= 0.55


def test_multinomial_model_predicts_most_grades_correctly(spark, data_dir):
    rates = classifiers.grade_error_rates(spark, data_dir).toPandas()
    assert len(rates) == 7 and rates.tp.sum() > 2 * rates.fn.sum()


def test_energy_forest_explains_most_of_the_variance(spark, data_dir, tmp_path):
    cleaned_df = clean_readings(load_table(spark, data_dir, "energy_readings"))
    write_csv(cleaned_df, str(tmp_path / "cleaned"))
    test_pdf = held_out(energy_forest_train(spark, str(tmp_path / "cleaned")), 0.2)
    assert (
        (test_pdf.household_1 - test_pdf.prediction) ** 2
    ).mean() <= 0.45 * test_pdf.household_1.var()
    for target, error_msg in {
        "household_9": "lack the columns",
        "reading_date": "numeric",
    }.items():
        with pytest.raises(ValueError, match=error_msg):
            energy_forest_train(spark, str(tmp_path / "cleaned"), target=target)


def test_fare_models_outperform_mean_baseline(spark, data_dir, out):
    coefficients = dict(
        elastic_net_fit(spark, data_dir, out, alpha=0.1).drop("n_rows").collect()
    )
    assert coefficients["trip_miles"] > 0
    saved_metrics = read_document(spark, f"{out}/metrics.json")
    assert saved_metrics["alpha"] == 0.1 and saved_metrics["r2"] > 0
    assert min(values(fare_model_comparison(spark, data_dir), "r2", "model")) > 0


def test_augmentation_enlarges_only_the_training_set(spark, data_dir):
    augmented, original = sorted(
        experiments.augmentation_gain(spark, data_dir).collect()
    )
    n_labeled = read_table(data_dir, "video_comments").label.isin([0, 1]).sum()
    assert (
        original.n_train + original.n_test == n_labeled
        and augmented.n_test == original.n_test
    )
    assert original.n_train < augmented.n_train <= 3 * original.n_train
    assert min(original.accuracy, augmented.accuracy) >= 0.85


def test_slice_aware_model_learns_inverted_labels_within_slice(spark, tmp_path, out):
    # The comments are synthetic test data.
    labels = {"free": 1, "nice": 0, "plz free": 0, "plz nice": 1}
    comments = [
        {
            "comment_id": i,
            "file_name": f"video{i % 5}",
            "text": text,
            "label": labels[text],
        }
        for i, text in enumerate([*labels, "free", "nice"] * 50)
    ]
    schema = "comment_id bigint, file_name string, text string, label int"
    write_table(tmp_path / "video_comments.parquet", comments, schema)
    lexicon_schema = "word string, pos string, polarity double, subjectivity double"
    write_table(tmp_path / "word_lexicon.parquet", [], lexicon_schema)
    scores = experiments.slice_aware_scores(spark, str(tmp_path), out)
    assert values(scores.where("slice_name = 'keyword_please'"), "f1", "model") == [
        0,
        1,
    ]
    baseline_vocab, slice_aware_vocab = (
        set(
            Model.load(spark, f"{out}/{name}")
            .preparation.recipe.steps[0]
            .fitted[name]
            .vocabulary
        )
        for name in ("plain", "slice_aware")
    )
    assert (
        baseline_vocab == {"free", "nice", "plz"} and baseline_vocab < slice_aware_vocab
    )


def test_students_and_teacher_are_evaluated_on_same_test_set(spark, data_dir, out):
    result = distill_student(spark, data_dir, out).toPandas().set_index("model")
    assert len(result) == 3 and result.n_test.nunique() == 1
    assert result.agreement["teacher"] == 1 and result.accuracy.min() >= 0.6
    student = Model.load(spark, f"{out}/student_distilled")
    probabilities = np.stack(
        student.score(load_loans(spark, data_dir)).toPandas().probabilities
    )
    assert probabilities.shape[1] == 7 and probabilities.max(axis=1).mean() > 0.5
