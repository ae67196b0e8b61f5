"""Test ordering operators and skew-aware joins against Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from gristline.operators import joins, ordering
from gristline.operators.windows import (
    build_forecast_windows,
    most_frequent,
    build_sequence_windows,
)
from gristline.sources.storage import materialize
from tests.support import (
    INF,
    NAN,
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    records,
    settings,
    values,
)


@pytest.fixture
def skewed(table):
    """Build 2,000 rows where a third share a hot key, a third share a value, and some have nulls."""
    rng = random.Random(7)
    rows = [
        (
            key * 3,
            rng.choice(["hot", None, f"g{rng.randrange(40)}"]),
            rng.choice([1.5, None, round(rng.gauss(0, 10), 1)]),
        )
        for key in rng.sample(range(2_000), 2_000)
    ]
    return table("id bigint, g string, x double", rows), sorted(rows)


@pytest.fixture(params=["as_small", "as_large"])
def either_path(request, monkeypatch):
    if request.param == "as_large":
        monkeypatch.setattr(ordering, "MAX_UNRANGED_VALUES", 0)


def test_range_ids_follow_sort_order_and_split_hot_key(skewed):
    ranged_df, n_ranges = ordering.with_range_id(skewed[0], ["g", "id"])
    range_ids = [row[ordering.RANGE] for row in records(ranged_df.orderBy("g", "id"))]
    assert range_ids == sorted(range_ids) and set(range_ids) == set(range(n_ranges))
    assert max(Counter(range_ids).values()) < 0.3 * len(range_ids)


def test_row_index_sorts_and_balances_partitions_in_one_shuffle(skewed):
    indexed_df = ordering.with_row_index(skewed[0], ["g", "id"])
    assert physical_plan(indexed_df).count(" Exchange ") == 1
    rows = records(indexed_df.withColumn("partition", spark_partition_id()))
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert max(Counter(row["partition"] for row in rows).values()) < 0.2 * len(rows)


def test_row_index_matches_spark_sort_order_for_special_floats(table):
    special_floats = [None, -INF, -0.0, 0.0, 1e-300, INF, NAN] * 40
    df = table("id int, x double", list(enumerate(special_floats)))
    expected = [row["id"] for row in records(df.orderBy("x", "id"))]
    assert (
        values(ordering.with_row_index(df, ["x", "id"]), "id", by="position")
        == expected
    )


def test_running_totals_restart_in_each_group(skewed):
    df, rows = skewed
    totals, expected = defaultdict(int), []
    for key, group, _ in rows:
        expected.append(totals[group])
        totals[group] += key
    totals_df = ordering.with_running_totals(
        df, ["id"], {"before": col("id")}, by=["g"]
    )
    assert values(totals_df, "before", by="id") == expected


def test_ordering_operators_handle_empty_input(table, either_path):
    empty_df = table("id bigint, x double", [])
    assert ordering.with_row_index(empty_df, ["id"]).count() == 0
    assert ordering.forward_backward_fill(empty_df, ["id"], ["x"]).count() == 0
    assert ordering.compute_exact_quantiles(empty_df, "x", {"median": 0.5}).count() == 0


def test_forward_backward_fill_handles_long_null_runs(table):
    series = [None] * 300 + [2.0] + [None] * 400 + [5.0, None, 6.0] + [None] * 300
    df = table(
        "id int, x double, never double", [(i, x, None) for i, x in enumerate(series)]
    )
    filled_df = ordering.forward_backward_fill(df, ["id"], ["x", "never"])
    assert values(filled_df, "x", by="id") == pd.Series(series).ffill().bfill().tolist()
    assert filled_df.where("never IS NOT NULL").isEmpty()


def test_forward_backward_fill_respects_group_boundaries(skewed):
    df, rows = skewed
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"])
    expected = pdf.groupby("g", dropna=False).x.transform(lambda x: x.ffill().bfill())
    actual = values(
        ordering.forward_backward_fill(df, ["id"], ["x"], by=["g"]), "x", by="id"
    )
    np.testing.assert_array_equal(np.array(actual, dtype=float), expected)


def test_quantiles_are_exact_in_every_group(skewed, either_path):
    df, rows = skewed
    levels = {"low": 0.0, "quartile": 0.25, "high": 0.95, "top": 1.0}
    groups = defaultdict(list)
    for _, group, x in rows:
        if x is not None:
            groups[group].append(x)
    expected = [
        {
            "g": g,
            "n": len(xs),
            **{name: float(np.quantile(xs, q)) for name, q in levels.items()},
        }
        for g, xs in groups.items()
    ]
    assert_same_rows(ordering.compute_exact_quantiles(df, "x", levels, ["g"]), expected)


def test_latest_per_key_preserves_nulls(table):
    df = table(
        "k int, at int, v string", [(1, 1, "old"), (1, 2, None), (None, 1, "alone")]
    )
    expected = [{"k": 1, "at": 2, "v": None}, {"k": None, "at": 1, "v": "alone"}]
    assert_same_rows(ordering.get_latest_per_key(df, ["k"], ["at"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, skewed, how):
    df = skewed[0]
    lookup_df = table(
        "g string, name int", [("hot", 1), ("hot", 2), ("g3", 3), (None, 4)]
    )
    with settings(spark, NO_BROADCASTS):
        salted_df = joins.skew_aware_join(df, lookup_df, ["g"], how, rows_per_salt=50)
        assert "SortMergeJoin" in physical_plan(salted_df)
        assert_same_rows(salted_df, df.join(lookup_df, "g", how))


def test_salting_distributes_hot_key_across_partitions(spark, table, skewed):
    lookup_df = table("g string, name int", [("hot", 1)])
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            joins.skew_aware_join(skewed[0], lookup_df, ["g"], rows_per_salt=10),
            joins.prepare_repeated_join(skewed[0], ["g"], rows_per_salt=10)(lookup_df),
        ):
            sizes = [
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
            assert max(sizes) < 0.3 * sum(sizes)


def test_broadcasts_only_tables_under_threshold(spark, table, skewed):
    lookup_df = table("g string", [("hot",)])
    assert "BroadcastHashJoin" in physical_plan(
        joins.skew_aware_join(skewed[0], lookup_df, ["g"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert joins.fits_broadcast(lookup_df)
        assert not joins.fits_broadcast(skewed[0])


def test_join_with_small_table_avoids_shuffling_large_table(spark, table):
    large_df = materialize(
        spark.range(50_000).selectExpr("id AS k", "md5(string(id)) AS v")
    )
    small_df = table("k bigint", [(3,), (3,), (-1,), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        results = {
            how: joins.skew_aware_join(small_df, large_df, ["k"], how)
            for how in ("left", "anti")
        }
        results["inner"] = joins.prepare_repeated_join(large_df, ["k"])(small_df)
        for how, joined_df in results.items():
            assert "Exchange hashpartitioning" not in physical_plan(joined_df)
            assert_same_rows(joined_df, small_df.join(large_df, "k", how))


@pytest.mark.parametrize(
    "size, shift, stride", [(8, 4, 1), (5, 1, 3), (3, 7, 2), (1, 1, 1)]
)
def test_sequence_windows_match_list_slicing_per_group(skewed, size, shift, stride):
    df, rows = skewed
    expected = []
    for group in {group for _, group, _ in rows}:
        series = [x for _, group_key, x in rows if group_key == group]
        for window_no, start in enumerate(
            range(0, len(series) - (size - 1) * stride, shift)
        ):
            expected.append(
                {"g": group, "window_no": window_no, "x": series[start::stride][:size]}
            )
    assert_same_rows(
        build_sequence_windows(df, ["g"], ["id"], ["x"], size, shift, stride), expected
    )


def test_forecast_target_is_selected_by_column_name(table):
    df = table("t int, x double, y double", [(t, float(t), 10.0 * t) for t in range(6)])
    windows = build_forecast_windows(
        df, [], "t", "t", ["x", "y"], "x", history=2, horizon=1, stride=2
    )
    assert values(windows, "y", by="window_no") == [[0, 20], [10, 30]]
    assert values(windows, "target", by="window_no") == [4, 5]


def test_most_frequent_breaks_ties_by_lowest_label(table):
    df = table("id int, labels array<int>", [(0, [3, 3, -1, -1, 2]), (1, [0, 5, 5])])
    assert values(df.withColumn("top", most_frequent(col("labels"))), "top", "id") == [
        -1,
        5,
    ]
