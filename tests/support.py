"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gristline.sources.tables import as_schema

NAN, INF = math.nan, math.inf
TOLERANCE = 1e-9

Records = Sequence[Mapping[str, Any]]


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of `column`, ordered by the `by` column."""
    return [row[column] for row in sorted(records(df), key=lambda row: row[by])]


def run_duckdb_query(sql: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def write_table(path: Path, rows: Records, schema: str) -> None:
    """Write rows to a single Parquet file. Columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(as_schema(schema))), path
    )


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Records, expected: DataFrame | Records
) -> None:
    """Assert that both inputs contain the same rows in any order, within float tolerance."""
    sides = [
        records(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    float_cols = {
        k
        for side in sides
        for row in side
        for k, v in row.items()
        if isinstance(v, float)
    }

    def sort_key(row: Mapping[str, Any]) -> tuple:
        cols = sorted(row)
        array_cols = [c for c in cols if isinstance(row[c], list)]
        exact = [
            repr(row[c]) for c in cols if c not in float_cols and c not in array_cols
        ]
        rounded = [f"{(row[c] or 0) + 0.0:.6g}" for c in cols if c in float_cols]
        return (
            exact,
            rounded,
            [row[c] is None for c in cols],
            [repr(row[c]) for c in array_cols],
        )

    assert len(sides[0]) == len(
        sides[1]
    ), f"{len(sides[0])} rows instead of {len(sides[1])}"
    for row, expected_row in zip(*(sorted(side, key=sort_key) for side in sides)):
        assert _values_match(
            dict(row), dict(expected_row)
        ), f"{row} instead of {expected_row}"


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    positives = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
