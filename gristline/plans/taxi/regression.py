"""Regression models for predicting taxi fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.cleaning import drop_incomplete, tagged_union
from gristline.operators.features import Recipe
from gristline.operators.metrics import regression_metrics
from gristline.operators.models.learners import boosted_regressor, linear_regression
from gristline.operators.models.model import Model
from gristline.plans import job
from gristline.plans.taxi.examples import EVAL, TRAIN, in_dataset, load_examples
from gristline.session import parallel_map
from gristline.sources.storage import resolve_output_folder, write_report
from gristline.sources.tables import create_local_table

FARE_FEATURES = ["trip_miles", "trip_seconds", "trip_start_hour", "trip_start_day"]


@job
def elastic_net_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit and save an elastic net fare model, and record its evaluation metrics."""
    output = resolve_output_folder(spark, output_dir)
    examples = drop_incomplete(load_examples(spark, data_dir), ["fare", *FARE_FEATURES])
    train = examples.filter(in_dataset(TRAIN))
    n_rows = train.count()
    coefficients = dict.fromkeys([*FARE_FEATURES, "intercept"])
    if n_rows:
        learner = linear_regression(alpha, l1_ratio)
        model = Model.fit(train, "example_id", "fare", Recipe(), FARE_FEATURES, learner)
        model.save(spark, f"{output}/model")
        metrics = regression_metrics(
            model.score(examples.filter(in_dataset(EVAL))), "fare"
        )
        hyperparameters = {"alpha": lit(alpha), "l1_ratio": lit(l1_ratio)}
        write_report(metrics.withColumns(hyperparameters), f"{output}/metrics.json")
        fitted = model.predictor.members[0]
        coefficients.update(
            zip(FARE_FEATURES, fitted.coefficients), intercept=fitted.intercept
        )
    records = [(term, value, n_rows) for term, value in coefficients.items()]
    return create_local_table(
        spark, records, "term string, coefficient double, n_rows bigint"
    )


@job
def fare_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save least-squares and boosted-tree fare models, and compare their metrics."""
    output = resolve_output_folder(spark, output_dir)
    examples = drop_incomplete(load_examples(spark, data_dir), ["fare", *FARE_FEATURES])
    train = examples.filter(in_dataset(TRAIN))
    evaluation = examples.filter(in_dataset(EVAL))
    candidates = {
        "least_squares": linear_regression(),
        "boosted_trees": boosted_regressor(
            rounds=20, learning_rate=0.3, max_depth=3, seed=seed
        ),
    }

    def fit_and_score(name: str) -> tuple[str, DataFrame]:
        model = Model.fit(
            train, "example_id", "fare", Recipe(), FARE_FEATURES, candidates[name]
        )
        return name, model.saved_and_reloaded(spark, f"{output}/{name}").score(
            evaluation
        )

    predictions = tagged_union(
        dict(parallel_map(spark, fit_and_score, candidates)), "model"
    )
    return regression_metrics(predictions, "fare", by=["model"])
