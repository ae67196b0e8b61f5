"""Learners: functions that run a distributed fit on a training set and return a predictor.

Regularisation parameters follow common single-machine conventions and are converted for MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, lit, posexplode, stddev_pop

from gristline.functions.arrays import rescale
from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.models.bagging import fit_forest
from gristline.operators.models.predictors import (
    MARGIN,
    PREDICTION,
    PROBABILITY,
    Classifier,
    LogisticClassifier,
    SoftmaxClassifier,
    OneVsRestClassifier,
    RegressionClassifier,
    Predictor,
    Regressor,
    log_loss,
    newton_step,
    newton_weight,
)
from gristline.operators.models.term_weights import fit_term_weights
from gristline.operators.models.training import FEATURES, LABEL, TrainingSet
from gristline.operators.models.trees import TreeShape
from gristline.operators.models.voting import fit_forest_classifier
from gristline.session import parallel_map

Learner = Callable[[TrainingSet], Predictor]

_FINE_BINS = 128
_MAX_NEWTON_STEPS = 25

REGRESSION_COLUMNS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
}
_CLASS_COLUMNS = {
    **REGRESSION_COLUMNS,
    "probabilityCol": PROBABILITY,
    "rawPredictionCol": MARGIN,
}


def _with_class_metadata(
    train: TrainingSet, n_classes: int, label: Column | None = None
) -> DataFrame:
    """Add the class count as label metadata, so MLlib skips a pass and keeps empty classes."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = col(LABEL) if label is None else label
    return train.rows.withColumn(LABEL, label).withMetadata(LABEL, metadata)


def _wrap_classifier(model: JavaModel) -> Classifier:
    if not getattr(model, "hasSummary", False):
        return Classifier([model])
    iterations = (
        model.summary() if callable(model.summary) else model.summary
    ).totalIterations
    # The training summary references the session and would be serialised with every scoring task.
    # Spark 4.1 can't serialise a session in which an ``Observation`` has been used.
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return Classifier([model], iterations)


def _build_l2_logistic_regression(
    c: float, n_rows: int, tolerance: float
) -> LogisticRegression:
    return LogisticRegression(
        **_CLASS_COLUMNS,
        regParam=1 / (c * n_rows),
        standardization=False,
        tol=tolerance,
    )


def logistic_regression(
    c: float = 1.0, n_classes: int = 2, tolerance: float = 1e-4
) -> Learner:
    """Return a learner minimising ``c`` times the total log loss plus half the squared L2 norm."""

    def fit(train: TrainingSet) -> Predictor:
        estimator = _build_l2_logistic_regression(c, train.n_rows, tolerance)
        return _wrap_classifier(
            estimator.fit(_with_class_metadata(train.for_cheap_passes(), n_classes))
        )

    return fit


def ngram_logistic_regression(
    max_ngram_size: int, c: float = 1.0, tolerance: float = 1e-5, max_iter: int = 100
) -> Learner:
    """Return a binary ``logistic_regression`` learner on the n-gram counts of a ``Words`` feature.

    Weights stay in a DataFrame, so vocabulary size is unbounded. As in MLlib, training stops when
    the gradient norm falls to ``tolerance`` times its initial value, or after ``max_iter`` steps.
    """
    return partial(fit_term_weights, max_ngram_size, c, tolerance, max_iter)


def distilled_logistic_regression(
    teacher_col: str,
    n_classes: int,
    temperature: float,
    hard_label_weight: float,
    c: float = 1.0,
    tolerance: float = 1e-6,
) -> Learner:
    """Return a ``logistic_regression`` learner using knowledge distillation (Hinton et al., 2015).

    ``teacher_col`` is an array column of teacher probabilities, already softened at
    ``temperature``. The distillation loss divides the student's logits by the same temperature and
    is scaled by its square. The hard-label loss has weight ``hard_label_weight`` and uses unscaled
    logits, as does inference.
    """

    def fit(train: TrainingSet) -> Predictor:
        # Model the intercept as a constant feature, so scaling the features scales the logits.
        features = concat(vector_to_array(FEATURES), array(lit(1.0)))
        df = train.for_cheap_passes().rows
        hard_targets = df.select(
            array_to_vector(features), LABEL, lit(hard_label_weight)
        )
        soft_targets = df.select(
            array_to_vector(rescale(features, temperature)), posexplode(teacher_col)
        )
        soft_targets = soft_targets.withColumn(
            "col", (1 - hard_label_weight) * temperature**2 * col("col")
        )
        combined = replace(
            train, rows=hard_targets.union(soft_targets).toDF(FEATURES, LABEL, "weight")
        )
        estimator = _build_l2_logistic_regression(c, train.n_rows, tolerance).setParams(
            regParam=1
            / (
                c
                * train.n_rows
                * (hard_label_weight + (1 - hard_label_weight) * temperature**2)
            ),
            weightCol="weight",
            family="multinomial",
            fitIntercept=False,
        )
        coefs = estimator.fit(
            _with_class_metadata(combined, n_classes)
        ).coefficientMatrix.toArray()
        return SoftmaxClassifier(
            intercepts=coefs[:, -1].tolist(), weights=coefs[:, :-1].tolist()
        )

    return fit


def l1_logistic_regression(c: float = 1.0, tolerance: float = 1e-6) -> Learner:
    """Return a learner minimising ``c`` times the total log loss plus the weights' L1 norm.

    Each Newton step is a weighted lasso, which MLlib solves in one pass over a narrow table
    (Friedman, Hastie and Tibshirani, 2010). MLlib's own L1 classifier needs hundreds of passes on
    indicator columns because they are collinear.
    """

    def fit(train: TrainingSet) -> Predictor:
        df = train.for_cheap_passes().rows
        model = LogisticClassifier(intercept=0.0, weights=[])
        previous_loss = math.inf
        for _ in range(_MAX_NEWTON_STEPS):
            scored = df.withColumn(MARGIN, model.log_odds()).withColumn(
                "weight", newton_weight()
            )
            total_weight, loss = scored.agg(F.sum("weight"), avg(log_loss())).first()
            if abs(previous_loss - loss) < tolerance:
                break
            lasso = LinearRegression(
                **REGRESSION_COLUMNS,
                weightCol="weight",
                regParam=1 / (c * total_weight),
                elasticNetParam=1.0,
                standardization=False,
                maxIter=1_000,
                tol=1e-12,
            ).fit(scored.withColumn(LABEL, col(MARGIN) + newton_step()))
            weights = lasso.coefficients.toArray().tolist()
            model = LogisticClassifier(intercept=lasso.intercept, weights=weights)
            previous_loss = loss
        return model

    return fit


def decision_tree(
    max_depth: int, n_classes: int = 2, seed: int = DEFAULT_SEED
) -> Learner:
    """Return a learner for a single classification tree using Gini impurity."""
    params = {"maxDepth": max_depth, "maxBins": _FINE_BINS, "seed": seed}
    if n_classes == 2:
        # MLlib's classifier merges leaves that predict the same class, losing their probabilities.
        # The variance of a 0/1 label is half its Gini impurity, so this is the same tree unpruned.
        regressor = DecisionTreeRegressor(**REGRESSION_COLUMNS, **params)
        return lambda train: RegressionClassifier([regressor.fit(train.rows)])
    classifier = DecisionTreeClassifier(**_CLASS_COLUMNS, **params)
    return lambda train: _wrap_classifier(
        classifier.fit(_with_class_metadata(train, n_classes))
    )


def forest_classifier(
    shape: TreeShape,
    n_trees: int = 100,
    impurity: str = "gini",
    n_classes: int = 2,
    seed: int = DEFAULT_SEED,
) -> Learner:
    """Return a random forest classification learner."""
    return partial(fit_forest_classifier, shape, n_trees, impurity, n_classes, seed)


def forest_regressor(
    shape: TreeShape, n_trees: int = 100, seed: int = DEFAULT_SEED
) -> Learner:
    """Return a random forest regression learner without feature subsampling."""
    return partial(fit_forest, shape, n_trees, seed)


def boosted_classifier(
    n_classes: int,
    rounds: int,
    learning_rate: float,
    max_depth: int,
    seed: int = DEFAULT_SEED,
) -> Learner:
    """Return a one-vs-rest gradient-boosted trees learner that fits the classes in parallel."""

    def fit(train: TrainingSet) -> Predictor:
        def fit_class(label: int) -> JavaModel:
            estimator = GBTClassifier(
                **REGRESSION_COLUMNS,
                maxIter=rounds,
                stepSize=learning_rate,
                maxDepth=max_depth,
                maxBins=_FINE_BINS,
                seed=seed,
            )
            model = estimator.fit(
                _with_class_metadata(train, 2, (col(LABEL) == label).cast("double"))
            )
            return model.setRawPredictionCol(MARGIN).setProbabilityCol(PROBABILITY)

        spark = train.rows.sparkSession
        return OneVsRestClassifier(parallel_map(spark, fit_class, range(n_classes)))

    return fit


def boosted_regressor(
    rounds: int, learning_rate: float, max_depth: int, seed: int = DEFAULT_SEED
) -> Learner:
    """Return a gradient-boosted trees learner with squared error loss."""
    estimator = GBTRegressor(
        **REGRESSION_COLUMNS,
        maxIter=rounds,
        stepSize=learning_rate,
        maxDepth=max_depth,
        seed=seed,
    )
    return lambda train: Regressor([estimator.fit(train.rows)])


def mlp_classifier(layers: list[int], passes: int, seed: int = DEFAULT_SEED) -> Learner:
    """Return an MLP learner; ``layers`` lists sizes from input (features) to output (classes).

    Each pass is one full-batch L-BFGS step. The tolerance is zero to disable early stopping.
    """
    estimator = MultilayerPerceptronClassifier(
        **_CLASS_COLUMNS, layers=layers, maxIter=passes, tol=0.0, seed=seed
    )
    return lambda train: _wrap_classifier(
        estimator.fit(_with_class_metadata(train, layers[-1]))
    )


def linear_regression(alpha: float = 0.0, l1_ratio: float = 0.0) -> Learner:
    """Return a least squares learner on unscaled features, with an optional elastic net penalty.

    It minimises half the mean squared error, plus ``alpha * l1_ratio`` times the L1 norm, plus
    ``alpha * (1 - l1_ratio)`` times half the squared L2 norm.
    """

    def fit(train: TrainingSet) -> Predictor:
        # MLlib rescales the label, which divides its L2 penalty by the label's standard deviation.
        label_std = train.rows.agg(stddev_pop(LABEL)).first()[0]
        l1 = alpha * l1_ratio
        l2 = alpha * (1 - l1_ratio) * label_std
        estimator = LinearRegression(
            **REGRESSION_COLUMNS,
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
            standardization=False,
            maxIter=1_000,
            tol=1e-12,
        )
        return Regressor([estimator.fit(train.rows)])

    return fit
