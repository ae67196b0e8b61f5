"""Round-trip tests for file and table I/O. All malformed lines are synthetic test data."""

import gzip
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from gristline.plans.loans.deliveries import loan_files_merge
from gristline.plans.logs.jobs import log_training_runs
from gristline.plans.trips import tables
from gristline.session import run_concurrently
from gristline.sources import delimited, storage
from gristline.sources.tables import collect_bounded
from gristline.sources.warehouse import Warehouse
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    physical_plan,
    records,
    settings,
    values,
    write_table,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "a\nb",
    "a\r\nb",
    "\r",
    '"',
    '""',
    ",",
    "\\",
    "\\N",
    "#é",
    "﻿",
]


def test_trips_csv_round_trip_is_lossless(spark, tmp_path, out):
    numbers = [None, NAN, INF, -INF, 5e-324, 0.1 + 0.2]
    timestamps = [None, datetime(2024, 3, 10, 2, 30, 0, 123_456), datetime(1, 1, 1)]
    rows = [
        {
            "trip_id": text,
            "end_station_name": text,
            "start_time": timestamps[i % 3],
            "end_station_longitude": numbers[i % 6],
        }
        for i, text in enumerate([*EDGE_CASE_TEXTS, "trip_id"])
    ]
    write_table(tmp_path / "bike_trips.parquet", rows * 2, tables.TRIP_SCHEMA)
    expected = pq.read_table(tmp_path / "bike_trips.parquet").to_pylist()
    for _ in range(2):
        assert_same_rows(
            tables.trips_csv_table_load(spark, str(tmp_path), out), expected
        )


def test_csv_load_reuses_staged_files_and_counts_malformed_lines(spark, tmp_path, out):
    write_table(tmp_path / "bike_trips.parquet", [{"trip_id": "a"}], tables.TRIP_SCHEMA)
    tables.trips_csv_table_load(spark, str(tmp_path), out)
    Path(out, "staged_trips/extra.csv").write_text(
        "header\nb,,,,,,,,\nc,,,noon,,,,,\nd,short\n"
    )
    loaded_df = tables.trips_csv_table_load(spark, str(tmp_path), out)
    assert values(loaded_df, "trip_id", "trip_id") == ["a", "b"]
    assert storage.read_document(spark, f"{out}/load_report.json") == {
        "n_lines": 4,
        "n_skipped": 2,
    }


def test_read_csv_by_header_matches_columns_and_adds_source_file(spark, tmp_path):
    (tmp_path / "a b+é%41.csv").write_text("Extra,Size (m),ID\nx,1.5,7\n")
    schema = "id int, size double"
    df = delimited.read_csv_by_header(spark, str(tmp_path), schema, file_column="file")
    assert records(df) == [{"id": 7, "size": 1.5, "file": "a b+é%41.csv"}]
    with pytest.raises(ValueError, match="weight"):
        delimited.read_csv_by_header(spark, str(tmp_path), "id int, weight double")


def test_read_csv_by_header_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffAUTHOR,CONTENT\nann,first\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'CONTENT;"AUTHOR"\n"second; too";bo\n')
    )
    (tmp_path / "c.csv").touch()
    df = delimited.read_csv_by_header(
        spark, str(tmp_path), "author string, content string"
    )
    assert values(df, "content", "author") == ["first", "second; too"]


def test_loan_files_are_merged_and_schema_differences_reported(spark, tmp_path, out):
    input_dir = tmp_path / "in"
    schema = "id int, int_rate double"
    input_dir.mkdir()
    assert loan_files_merge(spark, str(input_dir), out, schema).collect() == []
    files = {
        "a": "id,int_rate\n1,2.5\n",
        "B": "INT RATE;ID;REMARK\n;2;\n3.5;3;x\n",
        "c": "id\n",
    }
    for name, content in files.items():
        (input_dir / name).write_text(content)
    merged_df = loan_files_merge(spark, str(input_dir), out, schema)
    assert sorted(merged_df.collect()) == [
        (1, "a", 2, 2.5),
        (2, "B", 1, None),
        (3, "B", 1, 3.5),
    ]
    assert sorted(spark.read.parquet(f"{out}/files").collect()) == [
        ("B", 1, ";", [], ["remark"], 2),
        ("a", 2, ",", [], [], 1),
        ("c", 3, ",", ["int_rate"], [], 0),
    ]
    (input_dir / "d").write_text("id,Int Rate,int_rate\n")
    with pytest.raises(ValueError, match="in/d: Several .* are normalised to"):
        loan_files_merge(spark, str(input_dir), out, schema)


@pytest.mark.parametrize(
    "text, is_split", [("on one line", True), ("on two\nlines", False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, text, is_split
):
    (tmp_path / "a.csv").write_text(
        "id,v\n" + "".join(f'{i},"{text}"\n' for i in range(500))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = delimited.read_csv_by_header(spark, str(tmp_path), "id int, v string")
        assert (df.rdd.getNumPartitions() > 5) == is_split
        assert values(df, "v", "id") == [text] * 500


def test_training_runs_are_reconstructed_across_log_partitions(spark, tmp_path):
    def format_line(second, level, message):
        return f"2024-12-01 10:00:{second:02},000 - {level} - {message}"

    lines = [
        "no run yet",
        format_line(5, "INFO", "Fit begins on 70 rows"),
        *["  more"] * 300,
        "",
    ]
    lines += [
        "F1 Score: [0.1 0.2]",
        format_line(1, "ERROR", "Fit begins on 5 rows!"),
        "F1 Score: nan",
    ]
    lines += [format_line(9, "INFO", "Fit begins on 8 rows"), "Fit begins on 9 rows"]
    (tmp_path / "worker.log").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        runs = sorted(log_training_runs(spark, str(tmp_path)).collect())
    make_timestamp = datetime(2024, 12, 1, 10).replace
    assert runs == [
        (
            "worker.log",
            2,
            70,
            305,
            make_timestamp(second=5),
            make_timestamp(second=1),
            True,
            0.2,
        ),
        (
            "worker.log",
            307,
            8,
            2,
            make_timestamp(second=9),
            make_timestamp(second=9),
            False,
            None,
        ),
    ]


def test_cleanup_keeps_only_intermediate_files_read_by_result(spark):
    intermediate_files = []

    def build():
        first_df = storage.materialize(spark.range(3))
        second_df = storage.build_with_cleanup(lambda: storage.materialize(first_df))
        intermediate_files.extend([*first_df.inputFiles(), *second_df.inputFiles()])
        return run_concurrently(spark, lambda: storage.materialize(second_df))[0]

    assert storage.build_with_cleanup(build).count() == 3
    assert not any(storage.exists(spark, path) for path in intermediate_files)


def test_source_file_name_uses_partition_directory_for_part_files(spark, table, out):
    df = table("id int, file_name string", [(1, "x/y z+%2F=.csv"), (2, "é.csv")])
    delimited.write_csv(df, out, ["file_name"])
    loaded_df = delimited.read_csv(spark, out, "id int")
    assert_same_rows(
        loaded_df.withColumn("file_name", delimited.source_file_name()), df
    )


def test_read_csv_accepts_dialect_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1; ?\n2; b\nbroken; c\n")
    options = {
        "sep": ";",
        "header": "false",
        "nullValue": "?",
        "ignoreLeadingWhiteSpace": "true",
    }
    schema = "id int, v string"
    df = delimited.read_csv(
        spark, str(tmp_path), schema, mode="DROPMALFORMED", **options
    )
    assert values(df, "v", "id") == [None, "b"]


def test_read_space_delimited_skips_comments_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        ' 1   2.5\t"first one"\n\n\tonly a comment\n2  ?  \n'
    )
    df = delimited.read_space_delimited(spark, str(tmp_path), "id int, x double")
    assert values(df, "x", "id") == [2.5, None]


def test_daily_table_supports_partition_pruning_clustering_and_overwrite(
    spark, table, out
):
    trips = [
        (f"s{i % 5}", datetime(2024, 1, 1 + i % 3) if i else None) for i in range(60)
    ]
    df = table("station string, at timestamp_ntz", trips)
    warehouse = Warehouse(spark, out)
    stored_df = warehouse.replace_daily("trips", df, "at", "day", ["station"])
    one_day_df = stored_df.filter("day = '2024-01-02'")
    assert one_day_df.count() == 20
    assert "PartitionFilters: [isnotnull(day" in physical_plan(one_day_df)
    for path in Path(out).rglob("*.parquet"):
        stations = pq.ParquetFile(path).read()["station"].to_pylist()
        assert stations == sorted(stations)
    assert (
        warehouse.replace_daily("trips", df.filter("at IS NULL"), "at", "day").count()
        == 1
    )


def test_append_preserves_data_from_previous_session(spark, out):
    Warehouse(spark, out, "first_session").append("numbers", spark.range(3))
    assert (
        Warehouse(spark, out, "second_session")
        .append("numbers", spark.range(2))
        .count()
        == 5
    )


def test_materialize_writes_to_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert all(
        storage.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_on_cluster_requires_checkpoint_dir():
    mock_spark = Mock(sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None))
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert storage.get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_shared_folder(mock_spark)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = storage.create_scratch_folder(spark, "outside")
    with storage.scratch_scope():
        inner_dir = storage.create_scratch_folder(spark, "inside")
        (thread_dir,) = run_concurrently(
            spark, lambda: storage.create_scratch_folder(spark, "thread")
        )
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)
    assert not storage.exists(spark, thread_dir)


def test_write_document_overwrites_and_leaves_no_temp_files(spark, out):
    for document in ({"name": "é" * 1_000}, {"name": None}):
        storage.write_document(spark, f"{out}/a.json", document)
        assert storage.read_document(spark, f"{out}/a.json") == document
    assert not list(Path(out).glob("*draft*"))


def test_write_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    write_table(tmp_path / "unfinished/part-00000.parquet", [{"id": 7}], "id bigint")
    assert values(
        storage.store(spark.range(1), str(tmp_path / "unfinished")), "id", "id"
    ) == [0]
    for write in (storage.store, delimited.write_csv):
        with pytest.raises(FileExistsError, match="unfinished"):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "unfinished/_SUCCESS").exists()


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_fingerprints_detect_content_changes_and_ignore_row_order(spark, table, out):
    schema = "a string, b string, start_time timestamp_ntz"
    days = [datetime(2024, 1, day) for day in range(1, 6)]
    unchanged = [("p", "q", None), ("r", "s", None)]
    old_rows = [("ab", "c", days[0]), ("x", None, days[1]), (None, "y", days[2])]
    old_rows += [("m", "m", days[3])] * 2
    new_rows = [("a", "bc", days[0]), (None, "x", days[1]), ("", "y", days[2])]
    new_rows += [("n", "n", days[3])] * 2 + [("z", "z", days[4])]
    diff_df = tables.compare_versions(
        table(schema, unchanged + old_rows),
        table(schema, new_rows + unchanged[::-1]),
        out,
    )
    changed_by_date = {row["ride_date"]: row["changed"] for row in records(diff_df)}
    assert changed_by_date == {None: False, **{day.date(): True for day in days}}
    totals_df = spark.read.parquet(f"{out}/manifests").filter("scope = 'all'")
    assert values(totals_df, "n_rows", by="version") == [8, 7]
