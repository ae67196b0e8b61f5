"""Helpers for logged scoring requests, and the pretrained model used to rescore them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, size, when

from gristline.functions.columns import parse_decimal
from gristline.operators.features import NullMissing, Recipe, Standardize
from gristline.operators.joins import skew_aware_join
from gristline.operators.models.model import Model, Preprocessor
from gristline.operators.models.predictors import LogisticClassifier
from gristline.plans.loans.applications import KEY
from gristline.sources.tables import load_table

# Feature names, in the order of a request's features array.
SERVED_FEATURES = ["person_age", "person_income", "loan_amnt", "loan_percent_income"]

# Pretrained loan default model: each served feature's mean, standard deviation and weight.
PRETRAINED_INTERCEPT = -1.38
PRETRAINED_TERMS = {
    "person_age": (30.7, 9.2, -0.02),
    "person_income": (56171.0, 72655.0, -0.03),
    "loan_amnt": (8298.0, 6163.0, -0.18),
    "loan_percent_income": (0.186, 0.159, 1.01),
}


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw scoring log, which may contain duplicate requests."""
    return load_table(spark, data_dir, "scoring_log")


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with its ID and ``columns``. Assumes duplicates are identical."""
    return requests.select("request_id", *columns).distinct()


def join_loans(requests: DataFrame, loans: DataFrame, *columns: str) -> DataFrame:
    """Join deduplicated requests to loans, handling the skew caused by a few hot loan keys."""
    return skew_aware_join(
        deduplicate_requests(requests, "model_version", KEY, *columns), loans, [KEY]
    )


def with_served_features(requests: DataFrame) -> DataFrame:
    """Parse the served features into numeric columns and add a validation ``status``."""
    parsed_features = {
        name: parse_decimal(get("features", i))
        for i, name in enumerate(SERVED_FEATURES)
    }
    status = (
        when(col("features").isNull(), "missing")
        .when(size("features") != len(SERVED_FEATURES), "wrong_length")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in parsed_features)),
            "not_numeric",
        )
        .otherwise("ok")
    )
    return requests.withColumns(parsed_features).withColumn("status", status)


def build_pretrained_model() -> Model:
    """Build the pretrained logistic model with its scaler. Missing values are mean-imputed."""
    scaler = {
        name: {"mean": mean, "std": std}
        for name, (mean, std, _) in PRETRAINED_TERMS.items()
    }
    recipe = Recipe(
        NullMissing(SERVED_FEATURES, fitted={}),
        Standardize(SERVED_FEATURES, fitted=scaler),
    )
    weights = [weight for _, _, weight in PRETRAINED_TERMS.values()]
    return Model(
        Preprocessor(recipe, SERVED_FEATURES, dict.fromkeys(SERVED_FEATURES, "number")),
        LogisticClassifier(intercept=PRETRAINED_INTERCEPT, weights=weights),
    )


def resolve_serving_model(
    spark: SparkSession, model_dir: str | None, output: str
) -> Model:
    """Load the model in ``model_dir``, or else save the pretrained one with the job output."""
    if model_dir:
        return Model.load(spark, model_dir)
    return build_pretrained_model().saved_and_reloaded(spark, f"{output}/model")
