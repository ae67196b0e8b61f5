"""Tests for jobs that read CSV or text files, using small synthetic inputs."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gristline.operators.lineage import LineageGraph
from gristline.plans.comments.videos import comment_files_load
from gristline.plans.corpus.words import word_count
from gristline.plans.energy.jobs import energy_clean_load
from gristline.plans.loans.applications import CATEGORIES, NUMBERS
from gristline.plans.loans.preparation import example_store, loans_sorted_export
from gristline.plans.sensors.jobs import sensor_line_ingest
from gristline.plans.taxi.examples import FEATURES
from gristline.plans.taxi.features import regression_table_prep, validated_feature_build
from gristline.plans.weather import forecasting
from gristline.plans.weather.sql import SCALED_FEATURES
from gristline.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    run_duckdb_query,
    values,
)

ENERGY_HEADER = (
    "Reading ID,Date,Household_1 (kWh),Household_2 (kWh),Household_3 (kWh),"
    "Temperature (°C),Humidity (%)\n"
)


def test_energy_load_fills_nulls_across_files_before_capping(spark, tmp_path, out):
    input_dir = tmp_path / "export"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(ENERGY_HEADER + "5,,100,1,,7,inf\n1,,NaN,-2,,7,\n")
    (input_dir / "b.csv").write_text(
        ENERGY_HEADER + "2,2024-01-01,2,1,,,40\n3,,,1,,7,\n4,2024-01-02,5,1,,7,60\n"
    )
    for _ in range(2):
        cleaned = energy_clean_load(spark, str(input_dir), out)
        assert values(cleaned, "household_1", "reading_id") == pytest.approx(
            [2, 2, 2, 5, 81]
        )
    assert values(cleaned, "household_2", "reading_id") == [-2, 1, 1, 1, 1]
    assert values(cleaned, "household_3", "reading_id") == [None] * 5
    assert values(cleaned, "temperature", "reading_id") == [0] * 5
    assert values(cleaned, "humidity", "reading_id") == [40, 40, 40, 60, 60]
    daily_df = spark.read.parquet(f"{out}/warehouse/energy_daily_means")
    assert values(daily_df, "reading_date", "reading_date") == [
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]
    assert values(daily_df, "mean_household_1", "reading_date") == pytest.approx(
        [2, 43]
    )


def test_energy_load_rejects_colliding_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(ENERGY_HEADER.replace("\n", ",Temperature (K)\n"))
    with pytest.raises(ValueError, match="normalised to"):
        energy_clean_load(spark, str(tmp_path))


def test_comment_load_assigns_video_numbers_and_splits(spark, tmp_path):
    for video in range(1, 7):
        ids = range(100 * video, 100 * video + 40)
        labels = pd.array([0, 0, 1, None] * 10, dtype="Int64")
        pdf = pd.DataFrame(
            {"COMMENT_ID": ids, "CONTENT": 'two "quoted"\nlines', "CLASS": labels}
        )
        pdf.to_csv(tmp_path / f"video{video}.csv", index=False)
    result = comment_files_load(
        spark, f"{tmp_path}/video*.csv", n_test=12, n_dev=7
    ).toPandas()
    assert (result.video == result.comment_id // 100).all()
    assert (result.held_out == (result.video == 5)).all()
    assert set(result.text) == {'two "quoted"\nlines'}
    assert result.split.value_counts().to_dict() == {
        "train": 200,
        "valid": 28,
        "test": 12,
    }
    test = result.query("split == 'test'")
    assert test.shown_label.value_counts().to_dict() == {0: 6, 1: 3, -1: 3}
    assert set(result.query("split == 'train'").shown_label) == {-1}
    assert result[result.in_dev].split.tolist() == ["train"] * 7


def test_word_count_reads_only_files_matching_glob(spark, tmp_path, out):
    for name, content in {
        "a.txt": "It's it\nnaïve '",
        "b.txt": "it2it",
        "c.md": "no",
    }.items():
        (tmp_path / name).write_text(content)
    counts = dict(word_count(spark, f"{tmp_path}/*.txt", out).collect())
    assert counts == {"It's": 1, "it": 3, "na": 1, "ve": 1, "'": 1}
    assert "it: 3" in values(spark.read.text(f"{out}/word_counts"), "value", "value")


def test_duplicate_applications_are_assigned_to_same_split(
    spark, small_dir, tmp_path, out
):
    loans = read_table(small_dir, "loan_applications").astype({"loan_status": "Int32"})
    duplicated_loans = pd.concat(
        [loans, loans.assign(loan_id=-loans.loan_id, file_name="again")]
    )
    duplicated_loans.to_csv(tmp_path / "loans.csv", index=False)
    result = example_store(spark, str(tmp_path / "loans.csv"), out).toPandas()
    assert (result.groupby(result.loan_id.abs()).split.nunique() == 1).all()
    assert abs((result.split == "train").mean() - 2 / 3) < 2 / np.sqrt(len(loans))
    assert {*NUMBERS, *CATEGORIES} < set(
        spark.read.parquet(f"{out}/examples/split=eval").columns
    )


def test_sorted_export_preserves_order_across_shards(spark, small_dir, out):
    sorted_ids = values(loans_sorted_export(spark, small_dir, out), "loan_id", "place")

    def read_ids(name):
        shards = sorted(Path(out, name).glob("*.json"))
        return [
            json.loads(line)["loan_id"]
            for s in shards
            for line in s.read_text().splitlines()
        ]

    assert read_ids("sorted_loans") == sorted_ids
    assert (read_ids("first_loans"), read_ids("last_loans")) == (
        sorted_ids[:5],
        sorted_ids[-5:],
    )


def test_rejected_sensor_lines_are_quarantined_unchanged(spark, small_dir, out):
    result = sensor_line_ingest(spark, small_dir, out)
    lines = load_table(spark, small_dir, "sensor_lines")
    expected = (
        result.where("status != 'ok'")
        .select("line_id", "status")
        .join(lines, "line_id")
    )
    assert_same_rows(spark.read.parquet(f"{out}/rejected_lines"), expected)
    assert (
        spark.read.parquet(f"{out}/readings").count()
        == lines.count() - expected.count()
    )


def test_validated_build_reports_anomalies_and_records_lineage(spark, tmp_path, out):
    columns = [
        "example_id",
        "fare",
        "trip_miles",
        "trip_seconds",
        "payment_type",
        "tips",
    ]
    datasets = {
        "train": [(1, 5.0, 1.0, 60, "Cash", 0.0), (2, 9.0, 3.0, 180, "Card", 2.0)],
        "serving": [(3, 7.0, 4.0, 240, "Coupon", None)],
        "dataset=": [(4, 5.0, 1.0, 60, "Cash", 0.0)],
    }
    for name, rows in datasets.items():
        (tmp_path / "csv" / name).mkdir(parents=True)
        pdf = pd.DataFrame(rows, columns=columns).reindex(
            columns=["example_id", *FEATURES]
        )
        pdf.to_csv(tmp_path / "csv" / name / "data.csv", index=False)

    result = validated_feature_build(spark, str(tmp_path / "csv"), out)
    assert sorted(tuple(row.values()) for row in records(result)) == [
        (1, "train", -1, 0, 2, 0, 0, None),
        (2, "train", 1, 1, 3, 1, 1, None),
        (3, "serving", 2, 1.5, 2, -1, None, None),
        (4, "", -1, 0, 2, 0, 0, None),
    ]
    anomalies = spark.read.parquet(f"{out}/anomalies")
    assert values(anomalies, "kind", "feature") == [
        "unexpected_value",
        "missing_column",
    ]
    assert LineageGraph(spark.read.parquet(f"{out}/lineage")).parents().count() == 8


def test_regression_table_is_standardized_with_training_statistics(spark, tmp_path):
    lines = [f"{i}  {i}.5   {i * i} {60 * i}  {i % 9}\tcomment" for i in range(22)]
    (tmp_path / "a.txt").write_text("\n".join([*lines, "30 ? 1 1 1", "31 NaN 1 1 1"]))
    result = (
        regression_table_prep(spark, str(tmp_path)).toPandas().set_index("example_id")
    )
    train = result.query("split == 'train'")
    assert (len(result), len(train)) == (22, 18)
    assert (train.trip_miles_z.mean(), train.trip_miles_z.std()) == pytest.approx(
        (0, 1)
    )
    assert result.day_name[[0, 1, 7, 8]].tolist() == [None, "Sun", "Sat", None]
    assert [list(result.day_hot[i]) for i in (2, 8)] == [[0, 1, 0, 0, 0, 0, 0], [0] * 7]


def test_weather_features_match_sql_and_saved_transform(
    spark, small_dir, tmp_path, out
):
    read_table(small_dir, "weather_readings").to_csv(
        tmp_path / "weather.csv", index=False
    )
    result = forecasting.weather_feature_prep(spark, str(tmp_path / "weather.csv"), out)
    assert_same_rows(result, run_duckdb_query(SCALED_FEATURES, small_dir))
    readings = load_table(spark, small_dir, "weather_readings")
    transformed_df = forecasting.apply_saved_transform(readings, f"{out}/transform")
    assert_same_rows(transformed_df, result.drop("split"))
    assert (
        spark.read.parquet(f"{out}/bad_times").count()
        == readings.count() - result.count()
    )


def test_forecast_windows_include_all_features(spark, data_dir):
    windows = forecasting.weather_forecast_windows(spark, data_dir, all_features=True)
    lengths = windows.selectExpr(
        *[f"size({name})" for name in forecasting.FEATURES]
    ).distinct()
    assert [tuple(row) for row in lengths.collect()] == [(120,) * 13]
