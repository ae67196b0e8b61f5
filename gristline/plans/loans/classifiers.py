"""Loan outcome and grade classifiers. Jobs that save a model reload it for scoring."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators import metrics
from gristline.operators.features import (
    FillMean,
    FillMedian,
    MinMaxScale,
    NullMissing,
    OneHot,
    Recipe,
    Standardize,
    Step,
    YeoJohnson,
)
from gristline.operators.models import learners
from gristline.operators.models.boosting import Boosting
from gristline.operators.models.model import Model
from gristline.operators.models.predictors import positive_probability
from gristline.operators.models.trees import Growth
from gristline.operators.splits import (
    holdout_sizes,
    in_split,
    ordered_split,
    random_split,
)
from gristline.plans import job
from gristline.plans.loans.applications import (
    CATEGORIES,
    GRADES,
    KEY,
    NUMBERS,
    SKEWED_NUMBERS,
    STATUS,
    STATUS_NAMES,
    load_loans,
    read_loan_csv,
    label_graded_loans,
    filter_known_outcomes,
)
from gristline.session import run_concurrently
from gristline.sources.storage import (
    materialize,
    resolve_output_folder,
    store,
    write_once,
    write_report,
)
from gristline.sources.tables import repartition_small_scan

ALL_FEATURES = [*NUMBERS, *CATEGORIES]

# Minimum leaf size for loan outcome random forests. This value performed best on held-out loans.
OUTCOME_LEAF_ROWS = 10


def encoding_recipe(imputer_cls: type[Step], *extra_steps: Step) -> Recipe:
    """Build a recipe that imputes numeric features and one-hot encodes categorical features."""
    return Recipe(
        NullMissing(NUMBERS), [imputer_cls(NUMBERS), OneHot(CATEGORIES)], *extra_steps
    )


def scaling_recipe() -> Recipe:
    """Build a recipe that mean-imputes and standardises numeric features."""
    return Recipe(NullMissing(NUMBERS), FillMean(NUMBERS), Standardize(NUMBERS))


def split_outcomes(loans: DataFrame, test_fraction: Fraction, seed: int) -> DataFrame:
    """Randomly split the loans with a known outcome into train and test sets."""
    return random_split(
        filter_known_outcomes(loans), KEY, holdout_sizes(test_fraction), seed
    )


def split_grades(loans: DataFrame, seed: int) -> DataFrame:
    """Label the loans with a valid grade and apply a random 80/20 train/test split."""
    return random_split(
        label_graded_loans(loans), KEY, holdout_sizes(Fraction(1, 5)), seed
    )


def score_outcomes(model: Model, split_df: DataFrame, output: str) -> DataFrame:
    """Write each loan's default probability to ``scored`` and test accuracy to ``metrics.json``."""
    scored = model.score(repartition_small_scan(split_df, KEY)).select(
        KEY, STATUS, "split", positive_probability().alias("score"), "prediction"
    )
    scored = store(scored, f"{output}/scored")
    accuracy = metrics.accuracy(STATUS).alias("test_accuracy")
    write_report(
        scored.filter(in_split("test")).agg(accuracy), f"{output}/metrics.json"
    )
    return scored


@job
def credit_risk_train(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    rounds: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate gradient-boosted trees that predict loan defaults from CSV data."""
    output = resolve_output_folder(spark, output_dir)
    loans = split_outcomes(
        materialize(read_loan_csv(spark, csv_path)), Fraction(1, 4), seed
    )
    split_df = store(loans, f"{output}/raw", partition_by=["split"])

    recipe = encoding_recipe(FillMedian, YeoJohnson(SKEWED_NUMBERS))
    tree_params = Growth(learning_rate=0.02, max_depth=10, min_leaf_weight=6)
    learner = partial(Boosting(rounds).fit, tree_params)
    model = Model.fit(
        split_df.filter(in_split("train")), KEY, STATUS, recipe, ALL_FEATURES, learner
    )
    model = model.saved_and_reloaded(spark, f"{output}/model")

    scored = score_outcomes(model, split_df, output)
    test_df = scored.filter(in_split("test"))
    counts = metrics.count_labels_by_score(test_df, STATUS, "score")
    report = metrics.classification_report(test_df, STATUS, "prediction", STATUS_NAMES)
    run_concurrently(
        spark,
        lambda: store(
            model.preparation.recipe.apply(split_df), f"{output}/prepared", ["split"]
        ),
        lambda: store(
            test_df.select(KEY, STATUS, "score"), f"{output}/test_probabilities"
        ),
        lambda: store(report, f"{output}/classification_report"),
        lambda: store(metrics.roc_curve(counts), f"{output}/roc_curve"),
        lambda: write_report(
            metrics.ranking_metrics(counts), f"{output}/ranking_metrics.json"
        ),
    )
    return scored


@job
def logistic_train_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the loans, train a logistic regression model and score them in resumable stages.

    The model uses both min-max scaled and standardised numeric features. Each stage persists its
    output. A rerun in the same directory skips stages already completed with the same arguments.
    """
    output = resolve_output_folder(spark, output_dir)
    arguments = {"data_dir": data_dir, "seed": seed}

    def split_loans(path: str) -> None:
        loans = load_loans(spark, data_dir).select(KEY, STATUS, *NUMBERS)
        store(split_outcomes(loans, Fraction(3, 10), seed), path)

    def train_model(path: str) -> None:
        scalers = [
            MinMaxScale(NUMBERS, if_constant="zero", suffix="_scaled"),
            Standardize(NUMBERS, suffix="_z"),
        ]
        recipe = Recipe(NullMissing(NUMBERS), FillMean(NUMBERS), scalers)
        features = [name for scaler in scalers for name in scaler.outputs]
        train_df = split_df.filter(in_split("train"))
        model = Model.fit(
            train_df, None, STATUS, recipe, features, learners.logistic_regression()
        )
        model.save(spark, path)

    write_once(spark, f"{output}/split_loans", arguments, split_loans)
    split_df = spark.read.parquet(f"{output}/split_loans")
    write_once(spark, f"{output}/model", arguments, train_model)
    return score_outcomes(Model.load(spark, f"{output}/model"), split_df, output)


@job
def decision_tree_train(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a shallow decision tree on CSV loan data and save it to ``<output_dir>/model``."""
    output = resolve_output_folder(spark, output_dir)
    split_df = split_outcomes(
        materialize(read_loan_csv(spark, csv_path)), Fraction(3, 10), seed
    )
    learner = learners.decision_tree(max_depth, seed=seed)
    train_df = split_df.filter(in_split("train"))
    model = Model.fit(
        train_df, KEY, STATUS, encoding_recipe(FillMean), ALL_FEATURES, learner
    )
    return score_outcomes(
        model.saved_and_reloaded(spark, f"{output}/model"), split_df, output
    )


@job
def boosted_multiclass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a gradient-boosted grade classifier on the first 70% of loans and test on the rest."""
    output = resolve_output_folder(spark, output_dir)

    def compute_split_sizes(n_rows: int) -> dict[str, int]:
        n_train = math.floor(n_rows * Fraction(7, 10))
        return {"train": n_train, "test": n_rows - n_train}

    split_df = ordered_split(
        label_graded_loans(load_loans(spark, data_dir)), [KEY], compute_split_sizes
    )
    recipe = Recipe(NullMissing(NUMBERS), FillMedian(NUMBERS))
    learner = learners.boosted_classifier(
        len(GRADES), 5, learning_rate=0.1, max_depth=6, seed=seed
    )
    model = Model.fit(
        split_df.filter(in_split("train")), KEY, "label", recipe, NUMBERS, learner
    )

    scored = model.score(repartition_small_scan(split_df, KEY)).select(
        KEY, "label", "split", "prediction"
    )
    scored = store(scored, f"{output}/scored")
    test_df = scored.filter(in_split("test"))
    store(
        metrics.confusion_rates(test_df, "label", "prediction", len(GRADES)),
        f"{output}/confusion",
    )
    error_rate = (1 - metrics.accuracy("label")).alias("test_error_rate")
    write_report(test_df.agg(error_rate), f"{output}/metrics.json")
    return scored


@job
def dense_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save an MLP with eight hidden units to predict loan grade from numeric features."""
    split_df = split_grades(load_loans(spark, data_dir), seed)
    recipe = scaling_recipe()
    learner = learners.mlp_classifier(
        [len(NUMBERS), 8, len(GRADES)], passes=50, seed=seed
    )
    model = Model.fit(
        split_df.filter(in_split("train")), KEY, "label", recipe, NUMBERS, learner
    )
    model = model.saved_and_reloaded(
        spark, f"{resolve_output_folder(spark, output_dir)}/model"
    )
    return model.score(split_df).select(
        KEY, "label", "split", "probabilities", "prediction"
    )


@job
def grade_error_rates(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a multinomial logistic regression and return the test error rates per loan grade."""
    split_df = split_grades(load_loans(spark, data_dir), seed)
    learner = learners.logistic_regression(n_classes=len(GRADES))
    train_df = split_df.filter(in_split("train"))
    model = Model.fit(train_df, None, "label", scaling_recipe(), NUMBERS, learner)
    test_df = model.score(split_df.filter(in_split("test")))
    rates = metrics.confusion_rates(test_df, "label", "prediction", len(GRADES))
    return rates.withColumn("f1", metrics.precision_recall_f1()["f1"])
