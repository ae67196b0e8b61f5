"""Edge case tests for column expressions. The malformed lines and numbers are synthetic."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit, struct

from gristline.functions import arrays, columns, logs, text, times
from gristline.functions.geometry import polar_to_xy, register_distance_function
from gristline.operators.cleaning import normalize_names
from gristline.plans.sensors.jobs import parse_lines
from tests.support import NAN, values


@pytest.fixture
def evaluate(table):
    def evaluate_expression(function, inputs, data_type="string"):
        df = table(f"id int, x {data_type}", list(enumerate(inputs)))
        return values(df.withColumn("y", function(col("x"))), "y", by="id")

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, cases, data_type))) == cases

    return assert_cases


def test_numbers_are_parsed_strictly(check):
    rejected = dict.fromkeys(
        [None, "", " 1", "1 ", "1\n", "NaN", "Infinity", "1d", "0x1", "١"]
    )
    check(
        columns.parse_integer,
        {"+7": 7, "-007": -7, "1.0": None, str(2**63): None, **rejected},
    )
    check(
        columns.parse_decimal,
        {"4.0e1": 40, ".5": 0.5, "2.": 2, "1e999": None, **rejected},
    )


def test_normalizes_headers_and_rejects_collisions(table):
    df = table("`Household_1 (kWh)` int, `max. wv (m/s)` int, CLASS int", [])
    assert normalize_names(df, {"class": "label"}).columns == [
        "household_1",
        "max_wv",
        "label",
    ]
    with pytest.raises(ValueError, match="temperature"):
        columns.normalize_headers(["Temperature (°C)", "temperature (K)"])


def test_parse_day_first_accepts_only_valid_timestamps(check):
    invalid = ["30.02.2024 00:00:00", "01.03.2024 24:00:00", "01.03.2024 00:00:60"]
    invalid += ["1.03.2024 00:00:00", "01.03.2024 00:00:00 ", "", None]
    valid = {"10.03.2024 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(times.parse_day_first, {**valid, **dict.fromkeys(invalid)})


def test_epoch_seconds_support_years_1_to_9999(check):
    cases = {-62135596800: datetime(1, 1, 1), -1: datetime(1969, 12, 31, 23, 59, 59)}
    check(
        times.from_epoch_seconds,
        {**cases, 253402300800: None, 2**63 - 1: None},
        "bigint",
    )
    check(
        times.epoch_seconds,
        {ts: seconds for seconds, ts in cases.items()},
        "timestamp_ntz",
    )


def test_distance_function_is_callable_from_sql(spark):
    register_distance_function(spark, "km")
    row = spark.sql(
        "SELECT km(0, 0, 0, 180), km(5, 5, 5, 5), km(double('NaN'), 0, 0, 0)"
    ).first()
    assert list(row) == [pytest.approx(20015.086796), 0, None]


def test_softmax_is_numerically_stable_for_large_logits(evaluate):
    result = evaluate(
        lambda x: arrays.softmax(x, 5), [[3e38, 3e38, -3e38], [0, 0]], "array<float>"
    )
    assert result == [[0.5, 0.5, 0], [0.5, 0.5]]


def test_is_finite_vector_requires_expected_length_and_finite_values(evaluate):
    vectors = [[1, 2], [1], [1, None], [1, NAN], None]
    result = evaluate(lambda x: arrays.is_finite_vector(x, 2), vectors, "array<double>")
    assert result == [True, False, False, False, False]


def test_tally_counts_array_values_per_row(evaluate):
    counts = evaluate(arrays.tally, [["b", "a", "b", ""], []], "array<string>")
    assert [
        [tuple(entry.values()) for entry in row_counts] for row_counts in counts
    ] == [
        [("", 1), ("a", 1), ("b", 2)],
        [],
    ]


def test_tokenizer_unicode_handling(check):
    sample = "Ça va_2, l'Été​!"
    check(text.ascii_words, {sample: ["a", "va", "l'", "t"], None: []})
    check(text.letter_tokens, {sample: ["Ça", "va", "l", "Été"]})
    check(
        lambda x: text.has_min_words(x, 3),
        {sample: True, " a\x1fb\x85c ": False, None: False},
    )
    check(lambda x: text.has_min_words(x, 4), {sample: False})
    check(text.terms, {sample: ["ça", "va_2", "été"], "\U00010428 ab": ["ab"]})
    check(text.unpunctuated_words, {sample: ["ça va", "2", "l'été​"]})
    check(
        lambda x: text.ngrams(text.terms(x), 3),
        {"aa bb": ["aa", "bb", "aa bb"], None: []},
    )


def test_word_ids_use_full_md5_digest(check):
    digests = {
        word: hashlib.md5(word.encode()).hexdigest() for word in ("a", "été", "🙂")
    }
    cases = {word: int(digest, 16) % 29_999 + 1 for word, digest in digests.items()}
    check(lambda x: text.md5_word_id(x, 30_000), cases)


def test_keywords_match_substrings_by_default(check):
    check(lambda x: text.mentions(x, "my"), {"ECONOMY": True, None: False})
    check(
        lambda x: text.mentions(x, "my", whole_word=True),
        {"economy": False, "Oh my!": True},
    )
    cases = dict.fromkeys(["Checkout", "check\nand check\rout"], True)
    cases |= dict.fromkeys(["check\nout", "out check"], False)
    check(
        lambda x: text.contains_in_order(x, "check", "out"),
        {**cases, "check " * 50_000: False},
    )


def test_parses_log_prefixes(evaluate):
    timestamp = "2024-12-01 10:00:00,250"
    lines = [
        f"{timestamp} - INFO - ERROR - twice ",
        f"{timestamp} - fit.loop - WARNING - a\nb",
        f"{timestamp} - INFO - ",
        f"{timestamp} - info - lower case",
        "2024-02-30 10:00:00,250 - INFO - no such day",
    ]
    fields = evaluate(lambda x: struct(*logs.parse_log_fields(x).values()), lines)
    expected_ts = datetime(2024, 12, 1, 10, 0, 0, 250_000)
    assert [tuple(row.values()) for row in fields] == [
        (True, expected_ts, "INFO", None, "ERROR - twice "),
        (True, expected_ts, "WARNING", "fit.loop", "a\nb"),
        (True, expected_ts, "INFO", None, ""),
        (False, None, None, None, lines[3]),
        (False, None, None, None, lines[4]),
    ]


def test_extract_metric_uses_first_marker(check):
    cases = {
        "F1 Score: 1.2e-03x F1 Score: 9": [0.0012],
        "F1 Score: 5e": [5],
        "F1 Score: [ 0.  -1.5 ]": [0, -1.5],
        "F1 Score: [" + "1 " * 20_000 + "]": [1] * 20_000,
        "F1 Score: nan F1 Score: 1": [],
        **{f"F1 Score: {suffix}": [] for suffix in ("[1 2", "[1, 2]", "[1-2]", "[]")},
    }
    check(lambda x: logs.extract_metric(x, "f1_score")["value"], cases)


def test_sensor_parser_validates_structure_before_values(table):
    cases = {
        "1,Walk,2,3,.5,-1e1,;": "ok",
        "1,Walk,2,3,4,5": "ok",
        "1,Walk,2,3,4,,;": "bad_shape",
        "1,Walk,2,3,4,5;1,Walk,2,3,4,5;": "bad_shape",
        "": "bad_shape",
        "1,,2,3,4,5;": "bad_value",
        "1,Walk,2.0,3,4,5;": "bad_value",
        "1,Walk,2,NaN,4,5;": "bad_value",
    }
    parsed = parse_lines(table("line_id bigint, line string", list(enumerate(cases))))
    assert values(parsed, "status", "line_id") == list(cases.values())
    assert values(parsed, "z_acc", "line_id") == [-10, 5, *[None] * 6]


def test_cyclical_encoding_of_time_of_day_and_wind_direction(evaluate):
    timestamps = [datetime(2024, 3, 10, hour) for hour in (0, 6, 12)]
    encoded = evaluate(
        lambda x: array(*times.cyclical_encode(x, 86_400)), timestamps, "timestamp_ntz"
    )
    assert sum(encoded, []) == pytest.approx([0, 1, 1, 0, 0, -1], abs=1e-9)
    wind_vectors = evaluate(
        lambda x: array(*polar_to_xy(lit(2), x)), [0, 90, 180, 360], "int"
    )
    assert sum(wind_vectors, []) == pytest.approx([2, 0, 0, 2, -2, 0, 2, 0], abs=1e-9)
