"""Tests for data contract validation and drift detection."""

import json
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gristline.operators import contracts, drift, statistics
from gristline.operators.contracts import Contract, Domain
from tests.support import NAN, assert_same_rows, records, values

SCHEMA = (
    "age bigint, job string, zip string, tags array<string>, note string, label double"
)
TRAIN = [
    (30, "cook", "0123", ["a"], None, 1.0),
    (40, "Cook", "+45", ["a", "b"], "?", 0.0),
]


def count_anomalies(df, contract, environment=None):
    violations = contracts.count_violations(df, contract, environment=environment)
    return {
        (a["feature"], a["kind"]): a["n_bad"]
        for a in records(contracts.anomalies(violations))
    }


@pytest.fixture
def contract(table):
    train_df = table(SCHEMA, TRAIN)
    return contracts.infer_contract(train_df, train_df.columns, source="two rows")


def test_training_data_satisfies_inferred_contract(spark, table, contract):
    assert [tuple(row.values()) for row in records(contract.summary(spark))] == [
        ("age", "INT", "required", 1, None),
        ("job", "BYTES", "required", 1, ["Cook", "cook"]),
        ("zip", "INT", "required", 1, None),
        ("tags", "BYTES", "required", 2, None),
        ("note", "BYTES", "absent", 0, None),
        ("label", "FLOAT", "required", 1, None),
    ]
    assert count_anomalies(table(SCHEMA, TRAIN), contract) == {}


def test_detects_anomalies_with_inferred_and_curated_contracts(table, contract):
    rows = [
        (1000, "pilot", "1.5", ["a", "b", "c"], "hi", NAN),
        (None, "cook", "7", [], None, NAN),
    ]
    serving_df = table(SCHEMA, rows).drop("label").withColumn("extra", lit(1))
    common_anomalies = {
        ("zip", "wrong_type"): 1,
        ("tags", "too_many_values"): 1,
        ("tags", "low_presence"): 1,
        ("note", "new_column"): 1,
        ("extra", "new_column"): 2,
    }
    assert count_anomalies(serving_df, contract) == common_anomalies | {
        ("age", "low_presence"): 1,
        ("job", "unexpected_value"): 1,
        ("label", "missing_column"): 2,
    }
    curated = (
        contract.with_environments("TRAINING", "SERVING")
        .with_feature("label", excused_in=["SERVING"])
        .with_feature("job", min_domain_mass=0.5)
        .with_feature("age", presence="optional", min_value=17, max_value=90)
    )
    assert count_anomalies(serving_df, curated, lit("SERVING")) == common_anomalies | {
        ("age", "out_of_range"): 1
    }


def test_saved_contract_supports_manual_edits(spark, table, contract, out):
    train_df = table(SCHEMA, TRAIN)
    age_domain = Domain.observed(train_df, "age", also=["50"])
    contract.with_domain("ages", age_domain).with_feature("age", domain="ages").save(
        spark, out
    )
    document = json.loads(Path(out, "contract.json").read_text())
    document["domains"]["job"]["values"].append("pilot")
    Path(out, "contract.json").write_text(json.dumps(document))

    reloaded = Contract.load(spark, out)
    assert reloaded.source == "two rows"
    reloaded.save(spark, out)
    df = table(SCHEMA, [(age, "pilot", "1", ["a"], None, 1.0) for age in (30, 50, 60)])
    assert count_anomalies(df, Contract.load(spark, out)) == {
        ("age", "unexpected_value"): 1
    }


def test_numeric_feature_can_be_profiled_as_categorical(table, contract):
    categorical_contract = contract.with_feature("age", is_categorical=True)
    for variant, expected in [
        (contract, (35, None)),
        (categorical_contract, (None, 2)),
    ]:
        age_profile = (
            variant.profile(table(SCHEMA, TRAIN)).filter("feature = 'age'").first()
        )
        assert (age_profile.mean, age_profile.n_distinct) == expected


@pytest.mark.parametrize(
    "before, after, expected",
    [
        ("aabb", "aaac", (0.5, "b", True)),
        ("ab", "bbaa", (0.0, "a", False)),
        ("a" * 7 + "b" * 3, "a" * 4 + "b" * 6, (0.3, "a", False)),
        ("ab", "", (None, None, False)),
    ],
)
def test_drift_distance_between_datasets(table, before, after, expected):
    df = table(
        "side string, x string",
        [*[("l", x) for x in before], *[("r", x) for x in after]],
    )
    counts = statistics.count_values(df, ["x"], ["side"])
    result = drift.compare_datasets(
        counts, "side", ["x"], [drift.Comparison("c", "l", "r", 0.3)]
    )
    assert tuple(result.first())[2:] == expected


def test_daily_drift_skips_days_without_values(table):
    days = [date(2024, 1, day) for day in (1, 2, 9)]
    df = table("day date, x string", [(days[0], "a"), (days[1], None), (days[2], "b")])
    result = drift.drift_between_days(
        statistics.count_values(df, ["x"], ["day"]), "day", 0.03
    )
    assert [tuple(row.values()) for row in records(result)] == [
        ("x", days[2], days[0], 1, 1, True)
    ]


def test_baseline_distance_includes_values_missing_from_span(table, out):
    rng = random.Random(5)
    baseline_counts = Counter({"a": 30, "b": 20, "c": 20, "d": 5, "e": 1})
    choices = [*"abcdexy", None]
    spans = {n: rng.choices(choices, k=rng.randrange(1, 12)) for n in range(80)}
    drift.Baseline.freeze(
        table("x string", [(x,) for x in baseline_counts.elements()]), ["x"], out
    )
    df = table(
        "span int, x string", [(span, x) for span, xs in spans.items() for x in xs]
    )

    expected = []
    for span, xs in spans.items():
        observed = Counter(x for x in xs if x)
        diffs = (
            [
                abs(observed[x] / observed.total() - baseline_counts[x] / 76)
                for x in observed | baseline_counts
            ]
            if observed
            else []
        )
        n_unseen = observed["x"] + observed["y"]
        expected.append(
            {
                "span": span,
                "feature": "x",
                "n_present": observed.total(),
                "n_missing": xs.count(None),
                "n_unseen": n_unseen,
                "distance": max(diffs, default=None),
                "statistical_drift": max(diffs, default=0) > 0.3,
                "schema_drift": n_unseen > 0 or None in xs,
            }
        )
    counts = statistics.count_values(df, ["x"], ["span"])
    baseline = drift.Baseline.load(df.sparkSession, out)
    assert_same_rows(baseline.findings(counts, "span", 0.3), expected)


def test_histograms_include_max_in_last_bin_and_handle_constant_columns(table):
    df = table(
        "a double, b double, c double", [(x, 7.0, None) for x in (0.0, 0.9, 2.0)]
    )
    counts = statistics.compute_histograms(df, df.columns, n_bins=2).orderBy(
        "feature", "bin"
    )
    assert [row["n_rows"] for row in records(counts)] == [2, 1, 3, 0]
