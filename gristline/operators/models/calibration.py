"""Probability calibration using isotonic regression and Platt scaling.

All groups, such as model versions, are processed together in each pass.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from gristline.functions.columns import sigmoid
from gristline.operators.cleaning import union_by_name
from gristline.operators.ordering import RANGE, forward_backward_fill, with_range_id
from gristline.session import run_concurrently
from gristline.sources.storage import materialize, store
from gristline.sources.tables import collect_bounded, create_local_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CALIBRATIONS = 100_000

_MAX_NEWTON_STEPS = 100
_ISOTONIC_SCHEMA = "name string, score double, positives bigint, negatives bigint"
_PLATT_SCHEMA = "name string, slope double, intercept double"


def _pool_adjacent_violators(counts: pa.Table) -> pa.Table:
    """Pool adjacent scores until positive rates increase, keying each pool by its lowest score."""
    pools = []
    for row in (
        counts.sort_by("score").select(["score", "positives", "negatives"]).to_pylist()
    ):
        score, positives, negatives = row.values()
        while pools and pools[-1][1] * negatives >= positives * pools[-1][2]:
            score, prev_positives, prev_negatives = pools.pop()
            positives = positives + prev_positives
            negatives = negatives + prev_negatives
        pools.append((score, positives, negatives))
    columns = [counts["name"][: len(pools)], *zip(*pools)]
    return pa.table(columns, ["name", "score", "positives", "negatives"])


def _fit_isotonic(counts: DataFrame) -> DataFrame:
    """Fit by pooling within score ranges, then across them; pooling is order-independent."""
    bucketed, _ = with_range_id(counts, ["name", "score"])
    pools = bucketed.groupBy("name", RANGE).applyInArrow(
        _pool_adjacent_violators, _ISOTONIC_SCHEMA
    )
    return materialize(
        pools.groupBy("name").applyInArrow(_pool_adjacent_violators, _ISOTONIC_SCHEMA)
    )


def _platt_probability() -> Column:
    return sigmoid(col("slope") * col("score") + col("intercept"))


def _fit_platt(counts: DataFrame) -> DataFrame:
    """Fit Platt scaling with Newton's method, using one aggregation per iteration."""
    spark, score = counts.sparkSession, col("score")
    pos_score, neg_score = (
        when(col(name) > 0, score) for name in ("positives", "negatives")
    )
    # The maximum likelihood estimate is finite only if no threshold separates the classes.
    overlap = (F.min(pos_score) < F.max(neg_score)) & (
        F.min(neg_score) < F.max(pos_score)
    )
    names = counts.groupBy("name").agg(overlap.alias("overlap")).filter("overlap")
    params = {
        row.name: np.zeros(2)
        for row in collect_bounded(names, MAX_CALIBRATIONS, "names")
    }

    def build_params_df(names: list[str]) -> DataFrame:
        return create_local_table(
            spark, [(name, *params[name]) for name in names], _PLATT_SCHEMA
        )

    n = col("positives") + col("negatives")
    probability = _platt_probability()
    residual = col("positives") - n * probability
    weight = n * probability * (1 - probability)
    terms = [residual * score, residual, weight * score * score, weight * score, weight]
    unconverged = list(params)
    for _ in range(_MAX_NEWTON_STEPS):
        if not unconverged:
            break
        joined = counts.join(broadcast(build_params_df(unconverged)), "name")
        sums = joined.groupBy("name").agg(*map(F.sum, terms)).collect()
        unconverged = []
        for name, *gradient, sum_wxx, sum_wx, sum_w in sums:
            step = np.linalg.lstsq([[sum_wxx, sum_wx], [sum_wx, sum_w]], gradient)[0]
            params[name] += step
            if step @ gradient > 1e-14 * sum_w:
                unconverged.append(name)
    return build_params_df(list(params))


@dataclass(frozen=True)
class Calibrations:
    """Fitted isotonic step functions and Platt scaling parameters for each ``name``."""

    steps: DataFrame
    platt: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> Calibrations:
        """Fit on ``metrics.count_labels_by_score`` output grouped by a non-null string ``name``."""
        counts = counts.select("name", "score", "positives", "negatives")
        fit_fns = [lambda: _fit_isotonic(counts), lambda: _fit_platt(counts)]
        return cls(*run_concurrently(counts.sparkSession, *fit_fns))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``isotonic`` and ``platt`` probabilities to rows with a ``name`` and a ``score``.

        ``isotonic`` uses the last step starting at or below the score, falling back to the first
        step. ``platt`` is null for groups whose training classes were separable by a threshold.
        """
        steps = self.steps.selectExpr(
            "name",
            "score",
            "positives / (positives + negatives) AS isotonic",
            "false AS _is_row",
        )
        combined = union_by_name([df.withColumn("_is_row", lit(True)), steps])
        filled = forward_backward_fill(
            combined, ["score", "_is_row"], ["isotonic"], by=["name"]
        ).filter("_is_row")
        joined = filled.join(broadcast(self.platt), "name", "left")
        return joined.select(
            *df.columns, "isotonic", _platt_probability().alias("platt")
        )

    def save(self, folder: str) -> None:
        """Write the isotonic and Platt tables under ``folder``."""
        store(self.steps, f"{folder}/isotonic")
        store(self.platt, f"{folder}/platt")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Calibrations:
        """Load saved calibrations."""
        return cls(
            spark.read.parquet(f"{folder}/isotonic"),
            spark.read.parquet(f"{folder}/platt"),
        )
