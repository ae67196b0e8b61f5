"""Fitted predictors that map a feature vector to ``prediction`` and class ``probabilities``."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import KW_ONLY, asdict, dataclass, field, replace
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gristline.functions.arrays import argmax, dot, softmax, total
from gristline.functions.columns import array_literal, sigmoid
from gristline.functions.text import ngrams
from gristline.operators.joins import skew_aware_join
from gristline.operators.models import forests
from gristline.operators.models.routing import Ensemble
from gristline.operators.models.training import FEATURES, LABEL
from gristline.session import parallel_map
from gristline.sources.storage import materialize, read_bytes, store, write_bytes

# Output columns of the MLlib models.
PREDICTION = "_prediction"
PROBABILITY = "_probability"
MARGIN = "_margin"

_MIN_WEIGHT = 1e-6


@dataclass
class Predictor:
    """Base class that holds fitted MLlib models (``members``) and combines their outputs."""

    kinds: ClassVar[dict[str, type[Predictor]]] = {}

    members: list[Transformer] = field(default_factory=list)

    def __init_subclass__(cls) -> None:
        Predictor.kinds[cls.__name__] = cls

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prediction columns to a DataFrame that has a feature vector."""
        raise NotImplementedError

    def importances(self) -> list[float]:
        """Return normalised impurity-based feature importances. Tree models only."""
        return self.members[0].featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the member models under ``folder`` and return the metadata needed by ``load``."""
        parallel_map(
            spark,
            lambda i: self.members[i].write().overwrite().save(f"{folder}/member-{i}"),
            range(len(self.members)),
        )
        class_names = [type(member).__name__ for member in self.members]
        return {
            "kind": type(self).__name__,
            **asdict(replace(self, members=class_names)),
        }

    @staticmethod
    def load(
        spark: SparkSession, folder: str, description: dict[str, Any]
    ) -> Predictor:
        """Load a saved predictor."""
        params = dict(description)
        predictor_cls = Predictor.kinds[params.pop("kind")]
        class_names = params.pop("members")

        def load_member(i: int) -> Transformer:
            modules = (forests, classification, regression)
            model_module = next(
                module for module in modules if hasattr(module, class_names[i])
            )
            return getattr(model_module, class_names[i]).load(f"{folder}/member-{i}")

        members = parallel_map(spark, load_member, range(len(class_names)))
        return predictor_cls(
            members, **{**params, **predictor_cls.read_fields(spark, folder)}
        )

    @classmethod
    def read_fields(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Read any fields that ``save`` wrote to separate files."""
        return {}


def positive_probability() -> Column:
    """Return the probability of class 1 for scored rows."""
    return coalesce(get("probabilities", 1), lit(0.0))


def log_loss() -> Column:
    """Return a training row's log loss at its current log odds."""
    negated_margin = (1 - 2 * col(LABEL)) * col(MARGIN)
    return greatest(negated_margin, lit(0.0)) + log1p(exp(-F.abs(negated_margin)))


def newton_weight() -> Column:
    """Return the Hessian of ``log_loss``, ``p * (1 - p)``, floored at ``_MIN_WEIGHT``."""
    prob = sigmoid(col(MARGIN))
    return greatest(prob * (1 - prob), lit(_MIN_WEIGHT))


def newton_step() -> Column:
    """Return the Newton update to a training row's log odds."""
    return (col(LABEL) - sigmoid(col(MARGIN))) / newton_weight()


def _binary_prediction_columns(prob: Column, is_positive: Column) -> dict[str, Column]:
    return {
        "probabilities": array(1 - prob, prob),
        "prediction": is_positive.cast("int"),
    }


def _predict_from_log_odds(df: DataFrame, log_odds: Column) -> DataFrame:
    margin = col(MARGIN)
    output_cols = _binary_prediction_columns(sigmoid(margin), margin > 0)
    return df.withColumn(MARGIN, log_odds).withColumns(output_cols).drop(MARGIN)


@dataclass
class Classifier(Predictor):
    """A single probabilistic classifier. Predicts the most probable class, the first on ties."""

    iterations: int | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.members[0].transform(df)
        scored = scored.withColumn("probabilities", vector_to_array(PROBABILITY))
        scored = scored.withColumn("prediction", argmax(col("probabilities")))
        return scored.drop(PREDICTION, PROBABILITY, MARGIN)


@dataclass
class Regressor(Predictor):
    """A single regression model."""

    def predict(self, df: DataFrame) -> DataFrame:
        return self.members[0].transform(df).withColumnRenamed(PREDICTION, "prediction")


@dataclass
class RegressionClassifier(Predictor):
    """A regression model fitted on a 0/1 label, whose output is the probability of class 1."""

    def predict(self, df: DataFrame) -> DataFrame:
        prob = col(PREDICTION)
        scored = self.members[0].transform(df)
        return scored.withColumns(_binary_prediction_columns(prob, prob > 0.5)).drop(
            PREDICTION
        )


@dataclass
class NearestCentroid(Predictor):
    """Predicts the index of the nearest centroid, the first on ties."""

    _: KW_ONLY
    centres: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        def neg_sq_distance(centroid: Column) -> Column:
            return -total(zip_with(centroid, "_point", lambda x, y: (x - y) ** 2))

        nearest = argmax(
            transform(
                array_literal(self.centres, "array<array<double>>"), neg_sq_distance
            )
        )
        points = df.withColumn("_point", vector_to_array(FEATURES))
        return points.withColumn("prediction", nearest).drop("_point")


@dataclass
class OneVsRestClassifier(Predictor):
    """One binary model per class. Predicts the class with the largest margin."""

    def predict(self, df: DataFrame) -> DataFrame:
        margins = [f"{MARGIN}_{i}" for i in range(len(self.members))]
        for name, member in zip(margins, self.members):
            df = member.transform(df).withColumn(name, vector_to_array(MARGIN)[1])
            df = df.drop(PREDICTION, PROBABILITY, MARGIN)
        return df.withColumns(
            {
                "probabilities": softmax(array(*margins)),
                "prediction": argmax(array(*margins)),
            }
        ).drop(*margins)


@dataclass
class _Trees(Predictor):
    """Base class for ensembles of trees trained by the ``trees`` module."""

    _: KW_ONLY
    trees: list[np.ndarray] = field(default_factory=list)

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, *self.trees)
        write_bytes(spark, f"{folder}/trees.npz", buffer.getvalue())
        return Predictor.save(replace(self, trees=[]), spark, folder)

    @classmethod
    def read_fields(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        with np.load(io.BytesIO(read_bytes(spark, f"{folder}/trees.npz"))) as arrays:
            return {"trees": list(arrays.values())}

    def leaf_sums(self, sizes: Sequence[int]) -> Column:
        """Sum a row's leaf values over the first ``n`` trees, for each ``n`` in ``sizes``."""
        ensemble = Ensemble(self.trees[: max(sizes)])

        @arrow_udf("array<double>")
        def sum_leaf_values(vectors: pa.Array) -> pa.Array:
            features = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            sums = np.zeros((len(features), len(sizes)))
            running_sum = np.zeros((len(features), 1))
            for size, values in enumerate(ensemble.leaf_values(features), start=1):
                running_sum[:, 0] += values
                sums[:, np.equal(sizes, size)] = running_sum
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * len(sizes), sums.ravel()
            )

        return sum_leaf_values(vector_to_array(FEATURES))


@dataclass
class ForestRegressor(_Trees):
    """Averages regression trees and clips the result to the range of the training labels."""

    _: KW_ONLY
    low: float
    high: float

    def predict(self, df: DataFrame) -> DataFrame:
        mean = self.leaf_sums([len(self.trees)])[0] / len(self.trees)
        clipped = least(greatest(mean, lit(self.low)), lit(self.high))
        return df.withColumn("prediction", clipped)


@dataclass
class ForestClassifier(_Trees):
    """Averages class probabilities over trees. Leaves store them for all classes but the first."""

    _: KW_ONLY
    decrease: list[float]

    def importances(self) -> list[float]:
        return self.decrease

    def predict(self, df: DataFrame) -> DataFrame:
        ensemble = Ensemble(self.trees)
        n_trees = len(self.trees)

        @arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            features = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            other_probs = sum(ensemble.leaf_values(features)) / n_trees
            probs = np.column_stack(
                [np.maximum(1 - other_probs.sum(axis=1), 0), other_probs]
            )
            offsets = np.arange(len(probs) + 1) * probs.shape[1]
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        scored = df.withColumn(
            "probabilities", predict_proba(vector_to_array(FEATURES))
        )
        return scored.withColumn("prediction", argmax(col("probabilities")))


@dataclass
class BoostedBinaryClassifier(_Trees):
    """Boosted trees whose leaves sum to the log odds of class 1, with the mean loss per round."""

    _: KW_ONLY
    intercept: float
    train_loss: list[float] = field(default_factory=list)
    validation_loss: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The first round (1-based) with the lowest validation loss, or the last if unvalidated."""
        losses = self.validation_loss
        return 1 + losses.index(min(losses)) if losses else len(self.train_loss)

    def predict(self, df: DataFrame) -> DataFrame:
        return _predict_from_log_odds(
            df, self.intercept + self.leaf_sums([len(self.trees)])[0]
        )


@dataclass
class SoftmaxClassifier(Predictor):
    """A multinomial logistic regression model defined by per-class coefficients."""

    _: KW_ONLY
    intercepts: list[float]
    weights: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        features = col("_point")
        coefs = zip(self.intercepts, self.weights)
        logits = array(
            *[intercept + dot(features, weights) for intercept, weights in coefs]
        )
        scored = df.withColumn("_point", vector_to_array(FEATURES)).withColumn(
            MARGIN, logits
        )
        output_cols = {
            "probabilities": softmax(col(MARGIN)),
            "prediction": argmax(col(MARGIN)),
        }
        return scored.withColumns(output_cols).drop("_point", MARGIN)


@dataclass
class LogisticClassifier(Predictor):
    """A logistic regression model defined by its coefficients, e.g. one trained externally."""

    _: KW_ONLY
    intercept: float
    weights: list[float]

    def log_odds(self) -> Column:
        """Compute a row's log odds from its feature vector."""
        return self.intercept + dot(vector_to_array(FEATURES), self.weights)

    def predict(self, df: DataFrame) -> DataFrame:
        return _predict_from_log_odds(df, self.log_odds())


def ngram_hashes(max_n: int) -> Column:
    """Return a 64-bit hash of each n-gram. The features column must be an array of words."""
    return transform(ngrams(col(FEATURES), max_n), lambda term: xxhash64(term))


@dataclass
class NgramLogisticClassifier(Predictor):
    """Logistic regression on n-gram counts, with coefficients in a ``(term, weight)`` table.

    Scoring joins against that table, so streams must be scored per micro-batch in ``foreachBatch``.
    """

    _: KW_ONLY
    intercept: float
    longest: int
    weights: DataFrame | None

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        store(self.weights, f"{folder}/weights")
        return Predictor.save(replace(self, weights=None), spark, folder)

    @classmethod
    def read_fields(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"weights": spark.read.parquet(f"{folder}/weights")}

    def predict(self, df: DataFrame) -> DataFrame:
        indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
        terms = indexed.select(
            "_row", explode(ngram_hashes(self.longest)).alias("term")
        )
        weighted = skew_aware_join(materialize(terms), self.weights, ["term"])
        margins = weighted.groupBy("_row").agg(F.sum("weight").alias(MARGIN))
        joined = indexed.join(margins, "_row", "left").drop("_row")
        return _predict_from_log_odds(joined, self.intercept + zeroifnull(MARGIN))
