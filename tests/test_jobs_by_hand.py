"""Edge case tests for jobs, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gristline.plans import all_jobs
from gristline.sources.storage import read_document
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Run a job on tables given as column names followed by rows. Omitted columns are null."""

    def run_job(job_name, *args, **tables):
        for table, (header, *rows) in tables.items():
            records = [dict(zip(header.split(), row, strict=True)) for row in rows]
            schema = pq.read_schema(f"{small_dir}/{table}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return all_jobs()[job_name](spark, str(tmp_path), *args)

    return run_job


def assert_result_rows(df, *expected_rows):
    assert_same_rows(
        df, [dict(zip(df.columns, row, strict=True)) for row in expected_rows]
    )


RIDES = [
    "trip_id start_station_name start_time",
    ("t", "a", datetime(2023, 9, 30, 23, 59, 59)),
    ("t", "a", datetime(2023, 10, 1)),
    ("t", "a", datetime(2024, 10, 1)),
    ("t", "a ", datetime(2024, 10, 1, 0, 0, 1)),
    (None, "A", datetime(2023, 12, 31)),
    ("u", "A", datetime(2024, 1, 1)),
    (None, "b", None),
    ("v", None, datetime(2023, 11, 5)),
    ("v", None, datetime(2024, 11, 5)),
]


def test_station_reports(run):
    monthly = run("station_monthly_rides", bike_trips=RIDES)
    assert_result_rows(monthly, ("a", 10, 2), ("A", 12, 0), ("A", 1, 1), (None, 11, 1))
    assert_result_rows(run("station_year_compare"), ("a", 2, 1), ("A", 0, 1))
    assert_result_rows(
        run("station_rank"),
        ("a", 3, 1),
        (None, 2, 2),
        ("a ", 1, 3),
        ("A", 1, 3),
        ("b", 0, 5),
    )


def test_counts_duplicate_trips_and_unions_sources(run):
    bikes = [
        "trip_id start_station_latitude",
        (None, NAN),
        (None, NAN),
        ("t", 0.0),
        ("t", -0.0),
    ]
    distinct = run("trips_distinct", bike_trips=[*bikes, ("T", 0.0)])
    assert_result_rows(
        distinct.select("trip_id", "n_copies"), (None, 2), ("t", 2), ("T", 1)
    )
    taxis = [
        "example_id trip_start_timestamp pickup_latitude",
        (1, 60, 2.0),
        (2, 2**60, None),
    ]
    assert_result_rows(
        run("trips_tagged_union", bike_trips=bikes[:2], taxi_trips=taxis),
        (0, None, None, None, None, NAN, None, None),
        (1, None, 1, datetime(1970, 1, 1, 0, 1), None, 2.0, None, None),
        (1, None, 2, None, None, None, None, None),
    )


def test_loans_are_imputed_exported_and_repaired(spark, run, out):
    loans = [
        "loan_id person_age person_income person_home_ownership",
        (1, NAN, 5_000.0, ""),
        (2, -3.0, INF, " rent"),
        (3, 30.0, None, "OWN"),
        (4, 30.0, 4_999.0, None),
    ]
    repaired = run("loan_repair_export", out, loan_applications=loans)
    assert_result_rows(
        repaired,
        (1, 1.0, 5_000.0, "Unknown", 1.0, 1.0),
        (2, None, INF, " rent", 1.0, 1.0),
    )
    exported = spark.read.csv(f"{out}/*", header=True).select(
        "loan_id", "person_income"
    )
    assert_result_rows(exported.filter("loan_id > 2"), ("3", "1.0"), ("4", "4999.0"))


LOANS = [
    "loan_id loan_status loan_grade loan_int_rate person_age",
    (0, 0, "A", 10.0, 40.0),
    (1, 1, "B", 14.0, NAN),
    (2, None, "H", NAN, None),
]


def test_classification_metrics(run):
    requests = [
        "request_id model_version loan_id score",
        *[(1, "v", 1, 0.8)] * 2,
        (2, "v", 1, 0.5),
        (3, "v", 0, 0.5),
        (4, "v", 0, NAN),
        (5, "v", 2, 0.9),
        (6, "w", 0, 1.0),
    ]
    assert_result_rows(
        run("classification_report", scoring_log=requests, loan_applications=LOANS),
        ("v", "Non-Default", 1 / 2, 1, 2 / 3, 1, 2 / 3),
        ("v", "Default", 1, 1 / 2, 2 / 3, 2, 2 / 3),
        ("v", "macro avg", 3 / 4, 3 / 4, 2 / 3, 3, 2 / 3),
        ("v", "weighted avg", 5 / 6, 2 / 3, 2 / 3, 3, 2 / 3),
        ("w", "Non-Default", 0, 0, 0, 1, 0),
        ("w", "Default", 0, 0, 0, 0, 0),
        ("w", "macro avg", 0, 0, 0, 1, 0),
        ("w", "weighted avg", 0, 0, 0, 1, 0),
    )
    losses = math.log(5) / 3, 15 * math.log(10)
    assert_result_rows(
        run("auc_log_loss"), ("v", 3, 2, 0.75, losses[0]), ("w", 1, 0, None, losses[1])
    )


def test_interest_rate_regression_metrics(run):
    requests = [
        "request_id model_version loan_id quoted_rate",
        (1, "v", 0, 11.0),
        (2, "v", 1, 7.0),
    ]
    requests += [(3, "v", 2, 9.0), (4, "v", 0, INF), (5, "w", 0, 12.0)]
    metrics = run("regression_metrics", scoring_log=requests, loan_applications=LOANS)
    assert_result_rows(metrics, ("v", 2, 25, 5, 4, -5.25), ("w", 1, 4, 2, 2, None))


def test_loan_grade_confusion_matrix(run):
    tied, grade_b = [1.0] * 7, [0.0, 2.0, *[0.0] * 5]
    requests = ["request_id model_version loan_id student_logits", (1, "v", 0, tied)]
    requests += [
        (2, "v", 1, tied),
        (3, "v", 1, grade_b),
        (4, "v", 1, [1.0]),
        (5, "v", 2, tied),
    ]
    assert_result_rows(
        run("confusion_rates", scoring_log=requests, loan_applications=LOANS),
        ("v", "A", [1, 0, 0, 0, 0, 0, 0], 1, 1, 0, 1, 0.5, 0),
        ("v", "B", [1, 1, 0, 0, 0, 0, 0], 1, 0, 1, 1, 0, 0.5),
        *[("v", grade, [0] * 7, 0, 0, 0, 3, 0, 0) for grade in "CDEFG"],
    )


def test_feature_skew_compares_serving_values_numerically(run):
    requests = [
        "request_id model_version loan_id features",
        (1, "v", 0, ["4.0e1", "", "", "1"]),
    ]
    requests += [
        (2, "v", 0, [" 40", None, "", "1"]),
        (3, "v", 1, ["NaN"] * 4),
        (4, "v", 0, ["1"]),
    ]
    assert_result_rows(
        run("feature_skew", scoring_log=requests, loan_applications=LOANS),
        ("v", "person_age", 3, 1, 1 / 3),
        ("v", "person_income", 3, 0, 0),
        ("v", "loan_amnt", 3, 0, 0),
        ("v", "loan_percent_income", 3, 2, 2 / 3),
    )


def test_soft_labels_handle_shifted_and_large_logits(spark, run, out):
    uniform, saturated = [0.0] * 7, [1e30, *[0.0] * 6]
    requests = ["request_id teacher_logits student_logits", (1, uniform, [9.0] * 7)]
    requests += [(2, saturated, uniform), (3, uniform, [NAN] * 7)]
    targets = run("soft_labels", out, scoring_log=requests)
    divergence = math.log(7) + 6e-7 * math.log(7e-7)
    assert_result_rows(
        targets, (1, [1 / 7] * 7, 0), (2, [1, 0, 0, 0, 0, 0, 0], divergence)
    )
    metrics = read_document(spark, f"{out}/metrics.json")
    assert metrics == {"mean_divergence": pytest.approx(divergence / 2)}


def test_value_counts_use_raw_values(run):
    trips = ["company", ("b",), ("b",), ("?",), ("?",), ("",), (None,)]
    counts = run("value_counts", taxi_trips=trips).drop("feature")
    assert_result_rows(
        counts, ("?", 2, 0.4, True), ("b", 2, 0.4, False), ("", 1, 0.2, False)
    )


def test_value_at_iqr_fence_is_not_an_outlier(run):
    trips = [(10.0, tip) for tip in (-1.5, 2.0, 3.0, 4.0, 7.0, NAN)] + [
        (9.9, 1.0),
        (None, 5.0),
    ]
    box_stats = run("box_stats", taxi_trips=["fare tips", *trips])
    assert_result_rows(
        box_stats, (1, "tips", 5, 2, 3, 4, 2, 7, 1), (0, "tips", 1, 1, 1, 1, 1, 1, 0)
    )


def test_sliced_profiles_and_dataset_comparison(run):
    trips = ["dataset payment_type trip_start_day fare", ("train", "Cash", 1, 0.0)]
    trips += [("train", "Cash", 2, 4.0), ("train", "?", 7, INF), ("eval", "é", 1, 5.0)]
    assert_result_rows(
        run("sliced_profile", taxi_trips=trips)
        .filter("feature = 'fare'")
        .drop("feature"),
        ("all", None, None, 2, 1 / 3, 2, 2, 0, 4, 0.5, None, None),
        ("payment", "Cash", None, 2, 0, 2, 2, 0, 4, 0.5, None, None),
        ("payment_day", "Cash", 1, 1, 0, 0, 0, 0, 0, 1, None, None),
    )
    assert_result_rows(
        run("compare_profiles").filter("feature IN ('payment_type', 'company')"),
        ("payment_type", "missing_share", 1 / 3, 0, -1 / 3),
        ("payment_type", "n_distinct", 1, 1, 0),
        ("payment_type", "mean_length", 4, 1, -3),
        ("company", "missing_share", 1, 1, 0),
        ("company", "n_distinct", 0, 0, 0),
        ("company", "mean_length", None, None, None),
    )


def test_drift_events_are_parsed_only_from_drift_logs(run):
    message = (
        "Data drift detected in batch 07 - sample_index: 3, drift_type: schema change "
    )
    lines = ["line_id log_type file_name line", *[(1, "drift", "f", message)] * 2]
    lines += [(2, "training", "f", message), (3, "drift", "f", message.lower())]
    assert_result_rows(
        run("log_drift_events", log_lines=lines), (1, "f", 7, 3, "schema change ")
    )


def test_feature_correlated_with_earlier_feature_is_redundant(run):
    readings = ["t_degc p_mbar tpot_k wv_ms"]
    readings += [(1.0, 3.0, 2.0, 1.0), (2.0, 2.0, 4.0, -9999.0), (3.0, 1.0, 6.0, 1.0)]
    selection_df = run("select_by_correlation", weather_readings=readings)
    assert_result_rows(
        selection_df.filter("target_correlation IS NOT NULL OR is_relevant"),
        ("p_mbar", -1, True, None, True),
        ("tpot_k", 1, True, "p_mbar", False),
        ("wv_ms", 0, False, None, False),
    )


def test_select_k_best_ranks_by_f_score(run):
    vectors = [
        (0, [5.0, 0.0]),
        (0, [5.0, 2.0]),
        (1, [7.0, 4.0]),
        (1, [NAN, 6.0]),
        (None, [1.0]),
    ]
    scores = run("select_k_best", embeddings=["label embedding", *vectors])
    assert_result_rows(scores, (1, 8, 1, True), (0, None, 2, False))


COMMENTS = {
    "video_comments": [
        "comment_id text",
        (1, None),
        (2, "CHECK the economy out at bit.ly plz"),
        (3, "Ann, check\nout this great, GREAT song"),
    ],
    "word_lexicon": [
        "word pos polarity subjectivity",
        ("ann", "PERSON", None, None),
        ("great", "ADJ", 1.0, 0.75),
        ("song", "NOUN", NAN, 0.0),
    ],
}


def test_comment_annotations_and_slices(run):
    annotated = run("comment_annotations", **COMMENTS)
    assert_result_rows(
        annotated, (1, *[0] * 7), (2, 8, *[0] * 6), (3, 7, 1, 0, 2, 1, 1, 0.5)
    )
    assert_result_rows(
        run("comment_slices"),
        (1, True, False, False, False, False),
        (2, False, True, True, True, False),
        (3, False, False, False, False, True),
    )


def test_labeling_rule_votes_and_buckets(spark, run, out):
    assert_result_rows(
        run("comment_rule_votes", **COMMENTS),
        (1, [-1, -1, -1, -1, -1, -1, 0, -1, -1, -1]),
        (2, [1, -1, -1, 1, -1, 1, -1, -1, -1, -1]),
        (3, [-1, -1, -1, -1, 0, -1, -1, 0, 0, 0]),
    )
    buckets = run("vote_buckets", out).filter("rule_a = 0 AND rule_b = 3")
    assert_result_rows(buckets, (0, 3, 1, 1, 1, 2), (0, 3, -1, -1, 2, 1))
    assert_result_rows(spark.read.parquet(f"{out}/*"), (1, 1), (3, 1), (4, 1))
