"""Test learner convergence, exact metrics and model save/load round trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from gristline.operators import metrics
from gristline.operators.features import Recipe, Standardize
from gristline.operators.models import learners
from gristline.operators.models.calibration import Calibrations
from gristline.operators.models.model import Model, Preprocessor
from gristline.operators.models.predictors import positive_probability
from gristline.operators.models.training import training_set, with_feature_vector
from gristline.plans.scoring.evaluation import calibrate_scores
from tests.support import values

FEATURE_NAMES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)) * [1, 3, 1], columns=FEATURE_NAMES)
    pdf["chance"] = 1 / (1 + np.exp(-(2 * pdf.a - 0.3 * pdf.b)))
    pdf["y"] = (rng.random(600) < pdf.chance).astype(int)
    pdf["amount"] = 40 * pdf.a + 2 * pdf.b + rng.normal(size=600)
    return spark.createDataFrame(pdf.reset_index(names="id")), pdf


def fit(df, label_col, learner):
    return Model.fit(df, "id", label_col, Recipe(), FEATURE_NAMES, learner)


def predict_scores(model, df):
    return np.array(
        values(model.score(df).withColumn("p", positive_probability()), "p", "id")
    )


def test_l2_penalty_scales_inversely_with_c(planted):
    df, pdf = planted
    model = fit(df, "y", learners.logistic_regression(c=0.05, tolerance=1e-9))
    neg_grad = 0.05 * pdf[FEATURE_NAMES].T @ (pdf.y - predict_scores(model, df))
    np.testing.assert_allclose(
        neg_grad, model.predictor.members[0].coefficients.toArray(), atol=1e-4
    )


def test_l1_penalty_scales_inversely_with_c_and_zeroes_noise_weight(planted):
    df, pdf = planted
    model = fit(df, "y", learners.l1_logistic_regression(c=0.03))
    neg_grad = 0.03 * pdf[FEATURE_NAMES].T @ (pdf.y - predict_scores(model, df))
    assert np.sign(model.predictor.weights).tolist() == [1, -1, 0]
    assert (neg_grad.a, neg_grad.b) == pytest.approx((1, -1), abs=1e-3) and abs(
        neg_grad.noise
    ) < 1


def fit_distilled_model(dataset, temperature, label_share, c):
    soft_label_sql = f"1 / (1 + pow((1 - chance) / chance, 1 / {temperature}))"
    soft_labels_df = with_feature_vector(dataset[0], FEATURE_NAMES).selectExpr(
        "*", f"array(1 - {soft_label_sql}, {soft_label_sql}) AS soft"
    )
    learner = learners.distilled_logistic_regression(
        "soft", 2, temperature, label_share, c, 1e-9
    )
    with training_set(soft_labels_df, None, "y", ["soft"]) as train:
        return Model(
            Preprocessor.fit(dataset[0], Recipe(), FEATURE_NAMES), learner(train)
        )


def test_distilled_model_fits_weighted_hard_and_soft_labels(planted):
    df, pdf = planted
    student = fit_distilled_model(planted, temperature=1, label_share=0.25, c=0.05)
    neg_grad = (
        0.05
        * pdf[FEATURE_NAMES].T
        @ (0.25 * pdf.y + 0.75 * pdf.chance - predict_scores(student, df))
    )
    np.testing.assert_allclose(neg_grad, student.predictor.weights[1], atol=1e-4)


def test_reloaded_student_recovers_linear_teacher_without_temperature_scaling(
    spark, planted, out
):
    student = fit_distilled_model(
        planted, temperature=5, label_share=0, c=1e4
    ).saved_and_reloaded(spark, out)
    np.testing.assert_allclose(
        predict_scores(student, planted[0]), planted[1].chance, atol=1e-4
    )


def test_mlp_runs_all_iterations(planted):
    assert (
        fit(
            planted[0], "y", learners.mlp_classifier([3, 8, 2], 50)
        ).predictor.iterations
        == 50
    )


def test_elastic_net_satisfies_optimality_conditions(planted):
    df, pdf = planted
    model = fit(df, "amount", learners.linear_regression(2.0, 0.75)).predictor.members[
        0
    ]
    weights = model.coefficients.toArray()
    residuals = pdf.amount - model.intercept - pdf[FEATURE_NAMES] @ weights
    neg_grad = pdf[FEATURE_NAMES].T @ residuals / len(pdf) - 0.5 * weights
    assert (neg_grad.a, neg_grad.b, residuals.mean()) == pytest.approx(
        (1.5, 1.5, 0), abs=1e-4
    )
    assert weights[2] == 0


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, planted):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        len(
            predict_scores(
                fit(planted[0], "y", learners.logistic_regression()), planted[0]
            )
        )
        == 600
    )


def test_auc_gives_half_credit_to_tied_scores(table):
    df = table("y int, s double", [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)])
    counts = metrics.count_labels_by_score(df, "y", "s")
    assert metrics.ranking_metrics(counts).first().auc == 0.875
    assert values(metrics.roc_curve(counts), "fpr", "threshold") == [1, 0.5, 0]
    single_class_counts = metrics.count_labels_by_score(df.where("y = 1"), "y", "s")
    assert metrics.ranking_metrics(single_class_counts).first().auc is None


def test_isotonic_and_platt_calibrations_are_optimal(spark, data_dir, out):
    for version, pdf in (
        calibrate_scores(spark, data_dir, out).toPandas().groupby("model_version")
    ):
        pdf = pdf.sort_values("score")
        n, defaults = (
            np.concatenate([[0], pdf[name].cumsum()]) for name in ("n", "n_default")
        )
        # Isotonic max-min formula: minimize the interval mean over ends, then maximize over starts.
        expected = [
            ((defaults[i:] - defaults[:i, None]) / (n[i:] - n[:i, None]))
            .min(axis=1)
            .max()
            for i in range(1, len(n))
        ]
        np.testing.assert_allclose(pdf.isotonic, expected, atol=1e-12)
        residuals = pdf.n_default - pdf.n * pdf.platt
        assert (residuals.sum(), residuals @ pdf.score) == pytest.approx(
            (0, 0), abs=1e-8
        )
        platt_df = Calibrations.load(spark, f"{out}/calibrations").platt
        assert platt_df.where(col("name") == f"calibrated-{version}").first().slope > 0


def test_separable_scores_have_no_platt_fit(table):
    df = table("y int, s double", [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)])
    counts = metrics.count_labels_by_score(df, "y", "s").withColumn("name", lit("only"))
    scores_df = table(
        "name string, score double", [("only", s) for s in (0.0, 0.1, 0.5, 0.7, 0.9)]
    )
    calibrated_df = Calibrations.fit(counts).apply(scores_df)
    assert values(calibrated_df, "platt", "score") == [None] * 5
    assert values(calibrated_df, "isotonic", "score") == [0, 0, 0.5, 0.5, 1]
