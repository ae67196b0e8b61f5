"""Tests for fitted transforms: output values, edge cases and fitting on training data only."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from gristline.operators import features as steps
from gristline.operators import vocabulary
from gristline.operators.features import Recipe
from gristline.plans.loans.preparation import power_transform
from gristline.plans.taxi.features import vocabulary_hash_encode
from gristline.plans.trips.reports import feature_profile_approx
from gristline.plans.weather.exploration import bucketize_approx
from tests.support import INF, NAN, assert_same_rows, read_table, values

NUMBERS = [1.0, 2.0, 3.0, 4.0, 100.0, None]


@pytest.mark.parametrize(
    "step, train, others, expected",
    [
        (steps.CapAbove(["x"], 0.95), NUMBERS, NUMBERS, [1, 2, 3, 4, 80.8, None]),
        (steps.FillMedian(["x"]), NUMBERS[:4], [None, 7.0], [2.5, 7]),
        (steps.FillMean(["x"]), NUMBERS, [None], [22]),
        (steps.FillMean(["x"]), [None], [None, 1.0], [None, 1]),
        (steps.MinMaxScale(["x"]), [2.0, 4.0], [0.0, 3.0, None], [-1, 0.5, None]),
        (steps.MinMaxScale(["x"]), [221.0], [0.0, 221.0], [0.5, 1]),
        (steps.MinMaxScale(["x"], if_constant="zero"), [5.0], [9.0, None], [0, None]),
        (steps.MinMaxScale(["x"], if_absent="null"), [], [9.0], [None]),
        (steps.Standardize(["x"]), [1.0, 3.0], [4.0], [2]),
        (steps.Standardize(["x"], sample=True), [1.0, 3.0], [4.0], [math.sqrt(2)]),
        (steps.Standardize(["x"], sample=True), [0.1] * 30, [7.0, None], [0, None]),
        (steps.Standardize(["x"]), [None], [7.0], [None]),
        (steps.AboveMean(["x"]), [0.1] * 30, [0.1, 0.2, None], [0, 1, None]),
        (steps.QuantileBuckets(["x"], 3), [0.0], [0.0, -1.0], [2, 0]),
        (steps.QuantileBuckets(["x"]), NUMBERS, [1.9, 2.0, 4.0, None], [0, 1, 3, None]),
        (steps.QuantileBuckets(["x"]), [], [1.0], [None]),
    ],
)
def test_numeric_steps(table, step, train, others, expected):
    train, others = (
        table("id int, x double", list(enumerate(xs))) for xs in (train, others)
    )
    assert values(Recipe(step).fit(train).apply(others), "x", "id") == pytest.approx(
        expected
    )


def dense_vectors(recipe, df):
    vectors = recipe.apply(df).withColumn("text", vector_to_array("text"))
    return np.array(values(vectors, "text", "id"))


@pytest.mark.parametrize("top_k", [None, 120])
def test_vocabulary_ids_are_independent_of_size_threshold(table, monkeypatch, top_k):
    rng = random.Random(3)
    words = table(
        "w string", [(f"w{int(rng.paretovariate(0.4))}",) for _ in range(3_000)]
    )
    frequency_vocab = vocabulary.build_frequency_vocabulary(words, "w", top_k)
    sorted_vocab = vocabulary.build_sorted_vocabulary(words, "w")
    monkeypatch.setattr(vocabulary, "SMALL_VOCABULARY", 10)
    assert_same_rows(
        vocabulary.build_frequency_vocabulary(words, "w", top_k), frequency_vocab
    )
    assert_same_rows(vocabulary.build_sorted_vocabulary(words, "w"), sorted_vocab)


def yeo_johnson(x, power):
    def box_cox_from_logs(logs, exponent):
        return logs if abs(exponent) < 1e-12 else np.expm1(exponent * logs) / exponent

    logs = np.log1p(np.abs(x)).astype(np.longdouble)
    return np.where(
        x >= 0, box_cox_from_logs(logs, power), -box_cox_from_logs(logs, 2 - power)
    )


def assert_optimal_power(x, power, transformed):
    def log_likelihood(candidate):
        jacobian = (candidate - 1) * np.mean(np.sign(x) * np.log1p(np.abs(x)))
        return jacobian - np.log(yeo_johnson(x, candidate).std())

    neighbours = np.clip([power - 0.001, power + 0.001], -5, 5)
    assert log_likelihood(power) >= max(map(log_likelihood, neighbours))
    unscaled = yeo_johnson(x, power)
    np.testing.assert_allclose(
        transformed, (unscaled - unscaled.mean()) / unscaled.std(), atol=1e-6
    )


def test_power_transform_fits_maximum_likelihood_lambda(spark, data_dir):
    for _, group in power_transform(spark, data_dir).toPandas().groupby("feature"):
        assert (group.raw_value.isna() == group.value.isna()).all()
        group = group.dropna()
        assert_optimal_power(
            group.raw_value.values, group.fitted_lambda.iloc[0], group.value.values
        )


def test_out_of_vocabulary_tracts_are_hashed_into_buckets(spark, data_dir):
    trips = read_table(data_dir, "taxi_trips").replace({"": None, "?": None})
    counts = trips[trips.dataset == "train"].dropoff_census_tract.value_counts()
    top_tracts = sorted(
        counts.index, key=lambda tract: (counts[tract], tract), reverse=True
    )[:1_000]
    result = vocabulary_hash_encode(spark, data_dir).toPandas().merge(trips)
    expected = result.dropoff_census_tract.map(
        {tract: i for i, tract in enumerate(top_tracts)}
    )
    np.testing.assert_array_equal(result.vocabulary_id, expected)
    oov_rows = result[result.dropoff_census_tract.notna() & expected.isna()]
    assert set(oov_rows.tract_xf) == set(range(len(top_tracts), len(top_tracts) + 10))
    assert (result.groupby("company").company_xf.nunique() == 1).all()
    assert (result.company.isna() == result.company_xf.isna()).all()


def assert_near_quantile(samples, value, quantile):
    assert (samples == value).any()
    assert (samples < value).mean() <= quantile + 0.01 and (
        samples <= value
    ).mean() >= quantile - 0.01


def test_approx_quantile_buckets_have_exact_counts(spark, data_dir, out):
    readings = read_table(data_dir, "weather_readings")
    result = bucketize_approx(spark, data_dir, out).toPandas().sort_values("bucket")
    assert spark.read.parquet(f"{out}/reading_buckets").count() == len(readings)
    assert len(result) == 14 * 4
    for name, buckets in result.groupby("feature"):
        finite_values = readings[name][np.isfinite(readings[name])]
        bounds = buckets.lower_bound.values[1:]
        for k, bound in enumerate(bounds, start=1):
            assert_near_quantile(finite_values, bound, k / 4)
        counts = np.bincount(
            np.searchsorted(bounds, finite_values, side="right"), minlength=4
        )
        assert buckets.n_rows.tolist() == counts.tolist()


def test_approx_profile_is_within_tolerance(spark, data_dir):
    trips = read_table(data_dir, "bike_trips").replace([INF, -INF], NAN)
    for row in feature_profile_approx(spark, data_dir).collect():
        non_null = trips[row.feature].dropna()
        assert (row.n_present, row.n_missing) == (
            len(non_null),
            len(trips) - len(non_null),
        )
        assert row.n_distinct == pytest.approx(non_null.nunique(), rel=0.05)
        if non_null.dtype == float:
            for quantile, value in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
                assert_near_quantile(non_null, value, quantile)
        else:
            assert row.q50 is None
