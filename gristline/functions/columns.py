"""Helpers for column names, missing values and strict numeric parsing."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exp,
    from_json,
    lit,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Strings that represent missing values in example data.
MISSING_TOKENS = ("", "?")

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def column(name: str | Column) -> Column:
    """Reference a column by exact name, even with dots or spaces. A Column is returned as is."""
    return col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array from one JSON literal, since ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), data_type)


def normalize_headers(
    names: Sequence[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Lowercase headers, strip parenthesized units, join words with underscores, then rename."""
    normalized = []
    for name in names:
        clean_name = "_".join(re.findall(r"\w+", re.sub(r"\(.*?\)", " ", name).lower()))
        normalized.append((renames or {}).get(clean_name, clean_name))
    collisions = [name for name, count in Counter(normalized).items() if count > 1]
    if collisions:
        raise ValueError(
            f"Several of the columns {list(names)} are normalised to {collisions}"
        )
    return normalized


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return when(is_finite(value), value)


def null_if_missing(
    value: Column, data_type: DataType, na_values: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace non-finite numbers and strings listed in ``na_values`` with null."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    if isinstance(data_type, StringType) and na_values:
        return when(~value.isin(*na_values), value)
    return value


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number without whitespace as a double; null for any other input."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def replace_sentinel(
    value: Column, sentinel: float, replacement: float | None
) -> Column:
    """Replace the sentinel value that marks a missing sensor reading."""
    return when(value == sentinel, lit(replacement)).otherwise(value)


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values through a small static lookup table. Unmapped values become null."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), value)


def binarize(value: Column, threshold: float) -> Column:
    """Return 1 for values at or above the threshold and 0 for values below it."""
    return (value >= threshold).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value.cast("double")))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products of two counts are exact and can't overflow."""
    return count.cast("decimal(18,0)")
