"""Test lineage queries on graphs with long chains, high-degree nodes and cycles."""

import random
from contextlib import nullcontext
from datetime import datetime

import pytest

from gristline.plans.runs import jobs
from tests.support import NAN, NO_BROADCASTS, assert_same_rows, settings, write_table


def write_runs(directory, rows):
    run_records = [
        {
            "record_id": i,
            "run_id": i,
            "state": "COMPLETED",
            "reported_at": datetime(2024, 1, 1),
        }
        | row
        for i, row in enumerate(rows)
    ]
    write_table(directory / "run_records.parquet", run_records, jobs.RECORD_SCHEMA)
    return str(directory)


@pytest.mark.parametrize("as_large", [False, True])
def test_source_datasets_match_breadth_first_search(spark, tmp_path, as_large):
    rng = random.Random(2)
    runs = [([i], [i + 1]) for i in range(14)] + [([9], [3]), ([5], [5])]
    extra_ids = range(20, 40)
    runs += [([0, rng.choice(extra_ids)], rng.sample(extra_ids, 2)) for _ in range(15)]

    def make_events(event_type, artifact_ids):
        return [
            {
                "event_type": event_type,
                "artifact_id": artifact_id,
                "artifact_type": artifact_type,
            }
            for artifact_id in artifact_ids
            for artifact_type in (
                "DataSet" * (artifact_id % 5 == 0),
                "Model" * (artifact_id % 2 == 0),
            )
        ]

    input_dir = write_runs(
        tmp_path,
        [
            {"events": make_events("INPUT", a) + make_events("DECLARED_OUTPUT", b)}
            for a, b in runs
        ],
    )
    expected = []
    for model_id in range(0, 40, 2):
        visited, frontier, hops = {model_id}, {model_id}, 0
        while frontier:
            frontier = {
                a for inputs, outputs in runs if frontier & set(outputs) for a in inputs
            } - visited
            visited, hops = visited | frontier, hops + 1
            expected += [
                {"model_id": model_id, "dataset_id": a, "hops": hops}
                for a in frontier
                if a % 5 == 0
            ]
    with settings(spark, NO_BROADCASTS) if as_large else nullcontext():
        assert_same_rows(jobs.source_datasets(spark, input_dir), expected)


def test_best_runs_uses_only_last_logged_metric_value(spark, tmp_path):
    def make_run(*scores):
        return {
            "metrics": [{"name": "auc", "value": score} for score in scores] + [None]
        }

    runs = [make_run(0.9, 0.5), make_run(0.9, NAN), make_run(0.9, None), make_run(0.5)]
    best_runs_df = jobs.best_runs(spark, write_runs(tmp_path, runs))
    assert [tuple(row) for row in best_runs_df.collect()] == [(None, None, 3, 0.5, 2)]


def test_artifact_listing_uses_last_event_and_property_value(spark, tmp_path):
    properties = [
        {"name": n, "value": v} for n, v in [("a", "1"), (None, "2"), ("a", None)]
    ]
    events = [
        {"artifact_id": 1, "uri": "first"},
        {"artifact_id": 1, "uri": "last", "properties": properties},
        {"artifact_id": 2, "properties": []},
        None,
    ]
    artifacts_df = jobs.artifact_listing(
        spark, write_runs(tmp_path, [{"events": events}])
    )
    assert sorted(tuple(row) for row in artifacts_df.collect()) == [
        (1, "a", None, None, "last", None),
        (2, None, None, None, None, None),
    ]
