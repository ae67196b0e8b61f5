"""Tests that streaming jobs match batch results across restarts, crashes and duplicate deliveries.

All log lines and reports are synthetic test data.
"""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from gristline.plans.corpus import tokens
from gristline.plans.energy import jobs as energy
from gristline.plans.logs import jobs as logs
from gristline.plans.runs import jobs as runs
from gristline.plans.scoring import serving
from gristline.plans.taxi import drift
from gristline.plans.taxi.examples import EXAMPLE_SCHEMA
from gristline.plans.trips import reports
from gristline.plans.trips.tables import TRIP_SCHEMA
from gristline.streaming import arrivals, sinks
from tests.support import records, values, write_table


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Fail a job after it writes a micro-batch but before it commits to the checkpoint."""

    def drain_with_crash(stream, checkpoint, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("lost the cluster")

        arrivals.drain(stream, checkpoint, process_then_crash)

    @contextmanager
    def inject_crash(module):
        with monkeypatch.context() as patch:
            patch.setattr(module, "drain", drain_with_crash)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                yield

    return inject_crash


def collect_tuples(df):
    return {tuple(row) for row in df.collect()}


def test_station_summary_counts_each_file_exactly_once(
    spark, landing, out, crash_before_commit
):
    def write_trips(file_name, *trips):
        rows = [
            {"start_station_name": station, "trip_id": trip_id}
            for station, trip_id in trips
        ]
        write_table(landing / file_name, rows, TRIP_SCHEMA)

    write_trips("1.parquet", ("a", "t"), (None, "t"))
    reports.station_summary_refresh(spark, str(landing), out)
    write_trips("2.parquet", ("a", "t"), (None, "t"), ("b", None))
    with crash_before_commit(reports):
        reports.station_summary_refresh(spark, str(landing), out)
    write_trips("3.parquet")
    summary_df = reports.station_summary_refresh(spark, str(landing), out)
    assert collect_tuples(summary_df) == {("a", 2), (None, 2), ("b", 0)}
    assert summary_df.count() == 3


def test_retry_completes_interrupted_upsert_idempotently(
    spark, table, out, monkeypatch
):
    sink = sinks.KeyedTable(
        out, "k int, n bigint", sinks.sum_by_key(["k"], ["n"]), col("k")
    )
    sink.upsert(table("k int, n bigint", [(1, 1), (2, 1)]), 0)
    untouched_files = sorted(Path(out, "current/part=1").iterdir())
    updates_df = table("k int, n bigint", [(2, 5), (2, 5)])
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "overwrite_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink.upsert(updates_df, 1)
    for _ in range(2):
        sink.upsert(updates_df, 1)
    assert collect_tuples(sink.read(spark)) == {(1, 1), (2, 11)}
    assert sorted(Path(out, "current/part=1").iterdir()) == untouched_files


def test_run_state_upsert_ignores_stale_reports(spark, landing, out):
    def ingest_reports(file_name, *run_reports):
        rows = [
            {
                "record_id": n,
                "run_id": run,
                "state": state,
                "reported_at": datetime(2024, 1, day),
            }
            for n, run, state, day in run_reports
        ]
        write_table(landing / file_name, rows, runs.RECORD_SCHEMA)
        return runs.run_state_upsert(spark, str(landing), out)

    ingest_reports("1.parquet", (1, 7, "COMPLETED", 2), (2, 8, "RUNNING", 1))
    second_batch = [
        (3, 7, "RUNNING", 1),
        (4, 8, "FAILED", 1),
        (5, -(10**12), "RUNNING", 1),
    ]
    states_df = ingest_reports("2.parquet", *second_batch)
    assert values(states_df, "state", "run_id") == ["RUNNING", "COMPLETED", "FAILED"]
    assert values(states_df, "n_metrics", "run_id") == [0, 0, 0]


def write_landing_logs(landing, file_name, **lines_by_type):
    for log_type, lines in lines_by_type.items():
        rows = [{"line_id": line_id, "line": line} for line_id, line in lines.items()]
        write_table(landing / log_type / file_name, rows, logs.SHIPPED_SCHEMA)


SCORE_LINE = "2024-12-01 10:05:00,000 - INFO - F1 Score: 0.5"
LATE_LINE = "2024-12-01 10:59:59,999 - fit - ERROR - F1 Score: 1.0"
DRIFT_LINE = (
    "2025-06-01 00:00:00,000 - WARNING - "
    "Data drift detected in batch 3 - sample_index: 4, drift_type: schema change"
)


def test_log_lines_are_routed_exactly_once(spark, landing, out, crash_before_commit):
    write_landing_logs(
        landing, "1.parquet", training={1: SCORE_LINE}, drift={2: DRIFT_LINE}
    )
    with crash_before_commit(logs):
        logs.log_stream_route(spark, str(landing), out)
    write_landing_logs(landing, "2.parquet", training={1: SCORE_LINE, 3: ""})
    events_df = logs.log_stream_route(spark, str(landing), out)
    assert values(events_df, "parsed", "line_id") == [True, True, False]
    assert values(
        spark.read.parquet(f"{out}/events/log_type=drift"), "line_id", "line_id"
    ) == [2]


def test_rotated_log_files_are_routed_line_by_line(spark, landing, out):
    contents = {"training": f"{SCORE_LINE}\r\n{SCORE_LINE}\n  continued\n", "drift": ""}
    for log_type, content in contents.items():
        (landing / log_type).mkdir(parents=True)
        (landing / log_type / "worker.log.1").write_text(content)
    events_df = logs.log_stream_route(spark, str(landing), out, plain_text=True)
    assert values(events_df, "log_message", "line_id") == ["F1 Score: 0.5"] * 2 + [
        "  continued"
    ]


def test_late_log_lines_are_aggregated_by_event_hour(
    spark, landing, out, crash_before_commit
):
    write_landing_logs(
        landing, "1.parquet", training={1: SCORE_LINE}, drift={2: DRIFT_LINE}
    )
    with crash_before_commit(logs):
        logs.log_hourly_health(spark, str(landing), out)
    write_landing_logs(
        landing, "2.parquet", training={1: SCORE_LINE, 3: LATE_LINE, 4: "no prefix"}
    )
    assert collect_tuples(logs.log_hourly_health(spark, str(landing), out)) == {
        ("training", datetime(2024, 12, 1, 10), 2, 1, 0, 0.75),
        ("drift", datetime(2025, 6, 1), 1, 0, 1, None),
    }


def test_each_file_is_profiled_exactly_once(spark, landing, out, crash_before_commit):
    landing.mkdir()
    (landing / "a.csv").write_text("header\n1,,1,,,,\n2,,4,NaN,,,9\n")
    with crash_before_commit(energy):
        energy.profile_on_arrival(spark, str(landing), out)
    (landing / "b.csv").write_text("header\n3,,7,,,,\n")
    profiles_df = energy.profile_on_arrival(spark, str(landing), out)
    assert profiles_df.count() == 10
    assert values(
        profiles_df.filter("feature = 'household_1'"), "q25", "file_name"
    ) == [1.75, 7]
    assert values(
        profiles_df.filter("feature = 'household_2'"), "n_present", "file_name"
    ) == [0, 0]
    messages_df = spark.read.json(f"{out}/file_profiles")
    assert values(messages_df, "status", "file_name") == ["processed"] * 2


def test_profiling_combines_part_files_and_handles_special_characters(
    spark, landing, out
):
    parts_dir = landing / "file_name=grid%2Fbig [1].csv"
    parts_dir.mkdir(parents=True)
    for path in (
        parts_dir / "part-0.csv",
        parts_dir / "part-1.csv",
        landing / "a b+é%41{*}.csv",
    ):
        path.write_text("header\n1,,1,,,,\n")
    profiles_df = energy.profile_on_arrival(spark, str(landing), out, files_per_batch=1)
    counts_df = profiles_df.filter("feature = 'household_1'").select(
        "file_name", "n_present"
    )
    assert sorted(counts_df.collect()) == [
        ("a b+é%41{*}.csv", 1),
        ("grid/big [1].csv", 2),
    ]


def test_profiling_raises_on_late_arriving_part_file(spark, landing, out):
    parts_dir = landing / "file_name=big.csv"
    parts_dir.mkdir(parents=True)
    (parts_dir / "part-0.csv").write_text("header\n1,,1,,,,\n")
    energy.profile_on_arrival(spark, str(landing), out)
    (parts_dir / "part-1.csv").write_text("header\n2,,1,,,,\n")
    with pytest.raises(StreamingQueryException, match="part-1.csv.* landed after"):
        energy.profile_on_arrival(spark, str(landing), out)


def test_deduplicator_file_count_stays_bounded_across_batches_and_retries(spark, out):
    deduplicator = sinks.IdDeduplicator(out, "id", n_slots=7)
    file_counts = []
    for batch_id in range(50):
        batch_df = spark.range(0, 3 * batch_id + 3, 1, 1)
        for _ in range(2 if batch_id in (3, 14) else 1):
            new_df = deduplicator.first_deliveries(batch_df.union(batch_df), batch_id)
            assert values(new_df, "id", "id") == [
                3 * batch_id,
                3 * batch_id + 1,
                3 * batch_id + 2,
            ]
        file_counts.append(len(list(Path(out).rglob("*.parquet"))))
    assert max(file_counts) == file_counts[7] <= 9


def test_late_requests_update_metrics_of_original_batch(spark, tmp_path, landing, out):
    loans = [{"loan_id": 0, "loan_status": 0}, {"loan_id": 1, "loan_status": 1}]
    write_table(
        tmp_path / "loan_applications.parquet", loans, "loan_id bigint, loan_status int"
    )

    def ingest_requests(file_name, *requests):
        rows = [
            {"request_id": request_id, "batch_id": batch_id, "loan_id": loan_id}
            | {"features": ["30", "5e4", "8e3", ratio]}
            for request_id, batch_id, loan_id, ratio in requests
        ]
        write_table(landing / file_name, rows, serving.REQUEST_SCHEMA)
        return serving.monitor_batch_f1(spark, str(tmp_path), str(landing), out)

    ingest_requests(
        "1.parquet", (1, 1, 1, "0.9"), (2, 2, 1, "many"), (3, 2, None, "0.9")
    )
    report_df = ingest_requests("2.parquet", (1, 1, 1, "0.9"), (4, 1, 0, "0.9"))
    assert collect_tuples(report_df) == {(1, 2, 2, 1 / 3), (2, 2, 0, None)}


def test_drift_is_measured_against_initial_baseline(spark, tmp_path, landing, out):
    def make_trips(*payment_types):
        trip = {"dataset": "train", "trip_start_timestamp": 0}
        return [trip | {"payment_type": payment_type} for payment_type in payment_types]

    def run_monitor(file_name, train_rows, serving_rows):
        write_table(
            tmp_path / "taxi_trips.parquet",
            train_rows,
            f"{EXAMPLE_SCHEMA}, dataset string",
        )
        write_table(landing / file_name, serving_rows, EXAMPLE_SCHEMA)
        drift_df = drift.monitor_drift_stream(spark, str(tmp_path), str(landing), out)
        return collect_tuples(
            drift_df.filter("feature = 'payment_type'").drop("span_date", "feature")
        )

    assert run_monitor("1.parquet", make_trips("a", "b"), make_trips("a")) == {
        (1, 0, 0, 0.5, True, False)
    }
    assert run_monitor("2.parquet", make_trips("c"), make_trips("b", "?")) == {
        (2, 1, 0, 0.0, False, True)
    }


def test_buffered_tokens_persist_across_restarts(
    spark, tmp_path, landing, out, crash_before_commit
):
    vocabulary = [
        {"token": token, "token_id": i} for i, token in enumerate("abcde", start=1)
    ]
    write_table(
        tmp_path / "vocabulary.parquet", vocabulary, "token string, token_id int"
    )

    def ingest_documents(file_name, texts, **options):
        rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
        write_table(landing / file_name, rows, "doc_id bigint, text string")
        blocks_df = tokens.stream_pack_tokens(
            spark,
            str(landing),
            f"{tmp_path}/vocabulary.parquet",
            out,
            1,
            2,
            3,
            9,
            **options,
        )
        return sorted(tuple(row.values()) for row in records(blocks_df))

    initial_blocks = ingest_documents(
        "1.parquet", {10: "a b c d", 20: None, 30: "e"}, ended=False
    )
    assert initial_blocks == [(0, 0, [1, 2, 3], [1, 1, 1])]
    with crash_before_commit(tokens):
        ingest_documents("2.parquet", {40: "b unheard", 50: "a a"})
    assert ingest_documents("3.parquet", {}) == [
        *initial_blocks,
        (0, 1, [4, 5, 1], [1, 1, 1]),
        (0, 2, [1, 0, 0], [1, 0, 0]),
        (1, 0, [2, 9, 0], [1, 1, 0]),
    ]
    with pytest.raises(StreamingQueryException, match="45 arrived after document 50"):
        ingest_documents("4.parquet", {45: "a"})
