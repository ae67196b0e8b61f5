"""Fitted feature transforms, and the recipe that fits, applies and saves them together."""

from gristline.operators.features.numbers import (
    AboveMean,
    ApproximateBuckets,
    CapAbove,
    FillMean,
    FillMedian,
    MinMaxScale,
    NullMissing,
    QuantileBuckets,
    Standardize,
)
from gristline.operators.features.recipe import Recipe, Step

__all__ = [
    "AboveMean",
    "ApproximateBuckets",
    "CapAbove",
    "FillMean",
    "FillMedian",
    "MinMaxScale",
    "NullMissing",
    "QuantileBuckets",
    "Recipe",
    "Standardize",
    "Step",
]
