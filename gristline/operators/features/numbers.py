"""Imputation, scaling and bucketing of numeric features. Nulls are preserved unless imputed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, lit, percentile_approx, when

from gristline.functions.columns import column, sigmoid
from gristline.operators.cleaning import nullify_missing, to_long
from gristline.operators.features.recipe import Step
from gristline.operators.ordering import compute_exact_quantiles, values_at_ranks


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def _compute_quantiles(
    train_df: DataFrame, columns: Sequence[str], level: float
) -> dict[str, float | None]:
    quantiles_df = compute_exact_quantiles(
        to_long(train_df, columns), "value", {"q": level}, ["feature"]
    )
    return dict.fromkeys(columns) | dict(quantiles_df.select("feature", "q").collect())


def _zero_if_present(value: Column) -> Column:
    return when(value.isNotNull(), 0.0)


def _count_boundaries(value: Column, boundaries: list[float] | None) -> Column:
    if not boundaries:
        return lit(None).cast("int")
    return sum((value >= boundary).cast("int") for boundary in boundaries)


@dataclass
class NullMissing(Step):
    """Replace NaN, infinities and placeholder strings with null so a recipe can accept raw data."""

    def apply(self, df: DataFrame) -> DataFrame:
        return nullify_missing(df, self.columns)


@dataclass
class FillMean(Step):
    """Fill nulls with the training mean."""

    uses_moments = True

    def expression(self, value: Column, fitted: Any) -> Column:
        return coalesce(value, _double_literal(fitted["mean"]))


@dataclass
class FillMedian(Step):
    """Fill nulls with the exact training median."""

    def learn(self, train_df: DataFrame) -> dict[str, Any]:
        return _compute_quantiles(train_df, self.columns, 0.5)

    def expression(self, value: Column, fitted: Any) -> Column:
        return coalesce(value, _double_literal(fitted))


@dataclass
class CapAbove(Step):
    """Cap values at an exact training quantile."""

    level: float = 0.95

    def learn(self, train_df: DataFrame) -> dict[str, Any]:
        return _compute_quantiles(train_df, self.columns, self.level)

    def expression(self, value: Column, fitted: Any) -> Column:
        return when(value > _double_literal(fitted), _double_literal(fitted)).otherwise(
            value
        )


@dataclass
class Standardize(Step):
    """Compute z-scores with the population or sample standard deviation; constant features get 0."""

    uses_moments = True

    sample: bool = False

    def expression(self, value: Column, fitted: Any) -> Column:
        centered = value - _double_literal(fitted["mean"])
        if not fitted["std"]:
            return _zero_if_present(centered)
        correction = math.sqrt(fitted["n"] / (fitted["n"] - 1)) if self.sample else 1.0
        return centered / (fitted["std"] * correction)


@dataclass
class MinMaxScale(Step):
    """Scale the training range to [0, 1] without clipping out-of-range values.

    If the training values are constant or all missing, there is no range to scale by.
    ``if_constant`` and ``if_absent`` select the fallback: ``sigmoid``, ``zero`` or ``null``.
    """

    if_constant: str = "sigmoid"
    if_absent: str = "sigmoid"

    uses_moments = True

    def expression(self, value: Column, fitted: Any) -> Column:
        low, high = fitted["min"], fitted["max"]
        if low != high:
            return (value - low) / (high - low)
        fallbacks = {
            "sigmoid": sigmoid(value),
            "zero": _zero_if_present(value),
            "null": _double_literal(None),
        }
        return fallbacks[self.if_absent if low is None else self.if_constant]


@dataclass
class AboveMean(Step):
    """Binarize values: 1 if strictly above the training mean, otherwise 0."""

    uses_moments = True

    def expression(self, value: Column, fitted: Any) -> Column:
        return (value > _double_literal(fitted["mean"])).cast("int")


@dataclass
class QuantileBuckets(Step):
    """Bucketize values using exact training quantiles.

    The bucket index is the number of boundaries at or below the value, including duplicates.
    """

    n_buckets: int = 4

    def learn(self, train_df: DataFrame) -> dict[str, Any]:
        def get_boundary_ranks(n: Column) -> list[Column]:
            n_buckets = lit(self.n_buckets)
            return [
                call_function("div", n * k - 1, n_buckets)
                for k in range(1, self.n_buckets)
            ]

        values_df = to_long(train_df, self.columns).dropna()
        rows = values_at_ranks(
            values_df, "value", get_boundary_ranks, ["feature"]
        ).collect()
        return {
            name: sorted(row.value for row in rows if row.feature == name)
            for name in self.columns
        }

    def expression(self, value: Column, fitted: Any) -> Column:
        return _count_boundaries(value, fitted)


@dataclass
class ApproximateBuckets(Step):
    """Bucketize values using a one-pass quantile sketch with rank error at most ``n / accuracy``."""

    n_buckets: int = 4
    accuracy: int = 1_000

    def learn(self, train_df: DataFrame) -> dict[str, Any]:
        levels = [k / self.n_buckets for k in range(1, self.n_buckets)]
        values = [column(name).cast("double") for name in self.columns]
        quantiles_df = train_df.agg(
            *[percentile_approx(value, levels, self.accuracy) for value in values]
        )
        return dict(zip(self.columns, quantiles_df.collect()[0]))

    def expression(self, value: Column, fitted: Any) -> Column:
        return _count_boundaries(value, fitted)
