"""Expressions for parsing prefixes, metrics and drift findings from log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
    translate,
    when,
)

from gristline.functions.arrays import let
from gristline.functions.times import CLOCK_PATTERN, YEAR_PATTERN

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
ERROR_LEVELS = ("ERROR", "CRITICAL")

# The label that precedes each metric in training logs.
METRIC_MARKERS = {
    "f1_score": "F1 Score: ",
    "fpr": "False Positive Rate: ",
    "fnr": "False Negative Rate: ",
}

_TIME = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {CLOCK_PATTERN},[0-9]{{3}}"
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")
# The logger name is optional. If the line is ambiguous, prefer the match without one.
_PREFIX = rf"\A{_TIME} - (?:([^ ]+) - )??({'|'.join(LEVELS)}) - "
_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]*+)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_OR_LIST = rf"\A(?:{_NUMBER}|\[ *+(?:{_NUMBER}(?: ++|(?=\])))*+\])"
_DRIFT_FINDING = "(?s)Data drift detected in batch ([0-9]{1,18}) - sample_index: ([0-9]{1,18}), drift_type: (.+)"


def parse_log_fields(line: Column) -> dict[str, Column]:
    """Parse ``TIME - [LOGGER - ]LEVEL - MESSAGE``. On failure, the whole line is the message."""
    prefix = regexp_extract(line, _PREFIX, 0)
    timestamp = translate(prefix.substr(1, _TIME_LENGTH), ",", ".").try_cast(
        "timestamp_ntz"
    )
    is_parsed = timestamp.isNotNull()
    return {
        "parsed": is_parsed,
        "log_timestamp": timestamp,
        "log_level": when(is_parsed, regexp_extract(prefix, _PREFIX, 2)),
        "logger": when(is_parsed, nullif(regexp_extract(prefix, _PREFIX, 1), lit(""))),
        "log_message": when(is_parsed, substr(line, length(prefix) + 1)).otherwise(
            line
        ),
    }


def extract_metric(line: Column, metric: str) -> Column:
    """Extract ``(metric, class_index, value)`` entries after the metric's first marker in the line.

    A scalar has class index -1, and a bracketed list produces one entry per class.
    """
    marker = METRIC_MARKERS[metric]
    suffix = when(
        line.contains(marker), substr(line, instr(line, marker) + len(marker))
    )

    def parse_entries(raw_value: Column) -> Column:
        return transform(
            regexp_extract_all(raw_value, lit(_NUMBER), 0),
            lambda number, i: struct(
                lit(metric).alias("metric"),
                when(raw_value.startswith("["), i).otherwise(-1).alias("class_index"),
                number.cast("double").alias("value"),
            ),
        )

    return let(
        regexp_extract(coalesce(suffix, lit("")), _NUMBER_OR_LIST, 0), parse_entries
    )


def is_drift_line(line: Column) -> Column:
    """Check whether the line reports data drift for a sample."""
    return line.rlike(_DRIFT_FINDING)


def parse_drift_fields(line: Column) -> dict[str, Column]:
    """Extract the batch number, sample index and drift type from the line's first finding."""
    return {
        "batch_count": regexp_extract(line, _DRIFT_FINDING, 1).try_cast("bigint"),
        "sample_index": regexp_extract(line, _DRIFT_FINDING, 2).try_cast("bigint"),
        "drift_type": regexp_extract(line, _DRIFT_FINDING, 3),
    }
