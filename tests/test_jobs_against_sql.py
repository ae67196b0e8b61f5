"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gristline.plans import all_jobs
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    settings,
    run_duckdb_query,
)

# Non-nullable columns per table. The first column is the primary key, except for bike_trips.
NON_NULL_COLUMNS = {
    "bike_trips": [],
    "weather_readings": ["reading_id", "station_id"],
    "sensor_lines": ["line_id", "line"],
    "taxi_trips": ["example_id", "dataset"],
    "loan_applications": ["loan_id", "file_name"],
    "video_comments": ["comment_id", "file_name"],
    "word_lexicon": ["word", "pos"],
    "documents": ["doc_id"],
    "labels": ["doc_id"],
    "embeddings": ["vec_id"],
}
# Tables that may contain duplicate rows from repeated delivery.
TABLES_WITH_DUPLICATES = ["bike_trips", "scoring_log", "log_lines", "run_records"]


def get_reference_sql(job):
    package = job.__module__.rpartition(".")[0]
    if not package.startswith("gristline.plans.") or not importlib.util.find_spec(
        f"{package}.sql"
    ):
        return None
    return getattr(
        importlib.import_module(f"{package}.sql"), job.__name__.upper(), None
    )


JOBS = [job for job in all_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    """Return a directory of shuffled tables with nulls injected into nullable columns.

    Tables that allow duplicates are skewed so that copies of one row make up a third of the rows.
    """
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(1)
    for name in sorted({*NON_NULL_COLUMNS, *TABLES_WITH_DUPLICATES}):
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        for col_idx, field in enumerate(table.schema):
            if field.name not in NON_NULL_COLUMNS.get(name, table.schema.names):
                indices = [
                    i if rng.random() > 0.02 else None for i in range(len(table))
                ]
                table = table.set_column(
                    col_idx, field.with_nullable(True), pc.take(table[col_idx], indices)
                )
        if name in TABLES_WITH_DUPLICATES:
            table = pa.concat_tables([table, table.take([7] * (len(table) // 2))])
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet", row_group_size=1_000)
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    result = job(spark, small_dir)
    plan = physical_plan(result)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan
    assert_same_rows(result, run_duckdb_query(get_reference_sql(job), small_dir))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_large_input_paths_match_reference_sql_on_dirty_data(
    spark, damaged_dir, job, monkeypatch
):
    monkeypatch.setattr("gristline.operators.ordering.MAX_UNRANGED_VALUES", 0)
    monkeypatch.setattr("gristline.operators.tokenizing.COMMON_TOKENS", 500)
    expected = run_duckdb_query(get_reference_sql(job), damaged_dir)
    assert expected
    with settings(spark, NO_BROADCASTS):
        assert_same_rows(job(spark, damaged_dir), expected)
