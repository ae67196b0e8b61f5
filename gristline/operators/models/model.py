"""A tabular model: feature transforms and a predictor, fitted, saved and applied together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType

from gristline.operators.features import Recipe
from gristline.operators.models.learners import Learner
from gristline.operators.models.predictors import Predictor
from gristline.operators.models.training import (
    FEATURES,
    training_set,
    with_feature_vector,
)
from gristline.sources.storage import read_document, write_document


def _get_type_category(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.simpleString()


def validate_columns(df: DataFrame, expected_types: dict[str, str]) -> None:
    """Raise a single ``ValueError`` listing any missing columns and type mismatches."""
    actual_types = {
        field.name: _get_type_category(field.dataType) for field in df.schema
    }
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("The table doesn't fit the model: " + "; ".join(errors))


@dataclass(frozen=True)
class Preprocessor:
    """A fitted ``Recipe`` with its output feature columns and expected input schema."""

    recipe: Recipe
    features: list[str]
    inputs: dict[str, str]

    @classmethod
    def fit(
        cls, train: DataFrame, recipe: Recipe, features: Sequence[str]
    ) -> Preprocessor:
        """Fit the recipe on the training data."""
        input_types = {
            name: _get_type_category(train.schema[name].dataType)
            for name in recipe.inputs(features)
        }
        return cls(recipe.fit(train), list(features), input_types)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Validate the input schema, apply the transforms and add the feature vector column."""
        validate_columns(df, self.inputs)
        return with_feature_vector(self.recipe.apply(df), self.features)


@dataclass(frozen=True)
class Model:
    """A preprocessor and predictor that score raw rows, preventing training-serving skew."""

    preparation: Preprocessor
    predictor: Predictor

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str | None,
        label: str,
        recipe: Recipe,
        features: Sequence[str],
        learner: Learner,
    ) -> Model:
        """Fit the recipe and then the learner, using only ``train``. See ``training_set``."""
        preprocessor = Preprocessor.fit(train, recipe, features)
        with training_set(preprocessor.vectors(train), key, label) as train_set:
            return cls(preprocessor, learner(train_set))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, plus ``probabilities`` for classifiers. Supports streaming input."""
        return self.predictor.predict(self.preparation.vectors(df)).drop(FEATURES)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, writing ``model.json`` last as a completion marker."""
        self.preparation.recipe.save(spark, folder)
        metadata = {
            "inputs": self.preparation.inputs,
            "features": self.preparation.features,
            "predictor": self.predictor.save(spark, folder),
        }
        write_document(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        """Load a saved model."""
        metadata = read_document(spark, f"{folder}/model.json")
        preprocessor = Preprocessor(
            Recipe.load(spark, folder), metadata["features"], metadata["inputs"]
        )
        return cls(preprocessor, Predictor.load(spark, folder, metadata["predictor"]))

    def saved_and_reloaded(self, spark: SparkSession, folder: str) -> Model:
        """Save and reload the model, so downstream results validate the persisted artifact."""
        self.save(spark, folder)
        return Model.load(spark, folder)
