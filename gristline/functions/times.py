"""Helpers for ``timestamp_ntz`` values, interpreted as UTC regardless of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, cos, expr, hour, sin, when

DAY_SECONDS = 86_400
YEAR_SECONDS = 365.2425 * DAY_SECONDS

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

YEAR_PATTERN = "(?!0000)[0-9]{4}"
CLOCK_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_day_first(text: Column) -> Column:
    """Strictly parse a ``dd.MM.yyyy HH:mm:ss`` timestamp, returning null for invalid input."""
    well_formed = text.rlike(
        rf"\A[0-9]{{2}}\.[0-9]{{2}}\.{YEAR_PATTERN} {CLOCK_PATTERN}\z"
    )
    date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(well_formed, concat(date, text.substr(11, 9)).try_cast("timestamp_ntz"))


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (time - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    valid_seconds = when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    return _epoch() + expr("INTERVAL 1 SECOND") * valid_seconds


def start_of_hour(time: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(
        time
    )


def cyclical_encode(time: Column, period_seconds: float) -> tuple[Column, Column]:
    """Encode the timestamp's phase as sine and cosine for continuity across period boundaries."""
    phase = epoch_seconds(time) * (2.0 * math.pi) / period_seconds
    return sin(phase), cos(phase)
