"""Tests that splits and samples have exact sizes and depend on the seed, not on row order."""

import math
from collections import Counter
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest

from gristline.operators import ordering, splits
from gristline.operators.joins import anti_join
from gristline.plans.embeddings.jobs import tensor_epoch_batches
from gristline.plans.loans.preparation import stratified_split
from gristline.plans.taxi.features import random_split
from tests.support import NAN, assert_same_rows, physical_plan, read_table, values

THREE_WAY_SPLIT = splits.three_way_sizes(Fraction(3, 5), "validation", "test")


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1_003])
def test_random_split_has_exact_sizes(spark, n):
    counts = Counter(
        values(
            splits.random_split(spark.range(n), "id", THREE_WAY_SPLIT), "split", "id"
        )
    )
    assert counts == +Counter(THREE_WAY_SPLIT(n))


def test_random_split_depends_on_seed_not_partitioning(spark, monkeypatch):
    df = spark.range(1_000)
    baseline_df = splits.random_split(df, "id", THREE_WAY_SPLIT)
    assert "Exchange" not in physical_plan(baseline_df)
    other_seed_df = splits.random_split(df, "id", THREE_WAY_SPLIT, seed=1)
    assert values(baseline_df, "split", "id") != values(other_seed_df, "split", "id")
    monkeypatch.setattr(ordering, "MAX_UNRANGED_VALUES", 0)
    assert_same_rows(
        splits.random_split(df.repartition(5), "id", THREE_WAY_SPLIT), baseline_df
    )


def test_random_split_is_unbiased_across_id_ranges(spark, data_dir):
    result = random_split(spark, data_dir).toPandas()
    assert result.split.value_counts().to_dict() == THREE_WAY_SPLIT(len(result))
    train_ratios = (
        (result.split == "train")
        .groupby(result.example_id * 5 // (len(result) + 1))
        .mean()
    )
    assert train_ratios.between(0.54, 0.66).all()


def test_ordered_split_rounds_first_two_sizes_down(spark):
    sizes = splits.three_way_sizes(Fraction(7, 10), "eval", "serving")
    counts_df = (
        splits.ordered_split(spark.range(101_766), ["id"], sizes)
        .groupBy("split")
        .count()
    )
    assert dict(counts_df.collect()) == {
        "train": 71_236,
        "eval": 15_265,
        "serving": 15_265,
    }


@pytest.mark.parametrize("unranged", [0, 10**6])
def test_stratified_split_preserves_class_proportions(
    spark, data_dir, monkeypatch, unranged
):
    monkeypatch.setattr(ordering, "MAX_UNRANGED_VALUES", unranged)
    result = stratified_split(spark, data_dir).toPandas()
    n_test = math.ceil(len(result) / 5)
    assert (result.split == "test").sum() == n_test
    classes = result.groupby("loan_status", dropna=False)
    assert classes.ngroups == 3
    for _, group in classes:
        assert (group.class_rows == len(group)).all()
        assert (
            abs((group.split == "test").sum() - len(group) * n_test / len(result)) < 1
        )


def test_time_split_keeps_equal_timestamps_in_same_split(table):
    # 02:30 on this date falls in the DST gap of the session time zone.
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 2, 2, 3, 4)]
    df = table("id int, ts timestamp_ntz", list(enumerate(timestamps)))
    assert values(splits.time_split(df, "ts", Fraction(1, 3)), "split", "id") == (
        ["train"] * 4 + ["test"] * 2
    )


def test_group_split_keeps_duplicate_rows_in_same_split(table):
    rows = [(i % 300, [None, NAN, 1.0][i % 3]) for i in range(900)]
    result = splits.group_split(
        table("a int, b double", rows), ["a", "b"], 2 / 3
    ).toPandas()
    assert (result.groupby("a").split.nunique() == 1).all()
    assert abs((result.split == "train").mean() - 2 / 3) < 2 / math.sqrt(300)


@pytest.mark.parametrize("size, expected", [(0, 0), (17, 17), (500, 100)])
def test_sample_and_complement_cover_all_rows(spark, size, expected):
    df = spark.range(100)
    sample_df = df.where(splits.sample_condition(df, "id", size))
    assert sample_df.count() == expected
    assert anti_join(df, sample_df, ["id"]).count() == 100 - expected


@pytest.mark.parametrize("size, copies", [(4, {1}), (20, {2}), (27, {2, 3})])
def test_oversampling_repeats_rows_evenly(spark, size, copies):
    counts = Counter(
        values(splits.oversample_to_size(spark.range(10), "id", size), "id", "id")
    )
    assert counts.total() == size
    assert set(counts.values()) == copies


def test_tensors_are_rescaled_and_reshuffled_each_epoch(spark, small_dir):
    vectors = read_table(small_dir, "embeddings").set_index("vec_id")
    result = tensor_epoch_batches(spark, small_dir).toPandas()
    n = len(vectors)
    epoch_orders = [
        tuple(epoch.sort_values("place").vec_id) for _, epoch in result.groupby("epoch")
    ]
    assert len(set(epoch_orders)) == 3
    assert all(sorted(order) == sorted(vectors.index) for order in epoch_orders)
    assert sorted(result.epoch * n + result.place) == list(range(3 * n))
    assert (result.batch_no == (result.epoch * n + result.place) // 64).all()
    expected = np.stack(vectors.embedding[result.vec_id]) / 255
    np.testing.assert_allclose(np.stack(result.scaled), expected, rtol=1e-6)
