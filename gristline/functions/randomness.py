"""Deterministic pseudorandom values derived from a seeded hash of each row's key.

Values depend only on the seed and the key, so they are reproducible across runs and task retries,
and independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from gristline.functions.columns import column

DEFAULT_SEED = 42


def random_bits(seed: int, *keys: str | Column) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and keys."""
    return xxhash64(lit(seed), *map(column, keys))


def uniform(seed: int, *keys: str | Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(seed, *keys), 12) + 0.5) / 2.0**52


def uniform_integer(n: int | Column, seed: int, *keys: str | Column) -> Column:
    """Sample an integer uniformly from 0 to ``n - 1``."""
    return pmod(random_bits(seed, *keys), lit(n))


def standard_normal(seed: int, *keys: str | Column) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, *keys, lit("radius"))))
    return radius * cos(2.0 * math.pi * uniform(seed, *keys, lit("angle")))


def weighted_choice(
    weights: Mapping[str, float], seed: int, *keys: str | Column
) -> Column:
    """Sample a label with probability proportional to its weight."""
    *labels, last_label = weights
    sample = uniform(seed, *keys) * sum(weights.values())
    bounds = accumulate(weights.values())
    return coalesce(
        *[when(sample < bound, label) for label, bound in zip(labels, bounds)],
        lit(last_label),
    )


def content_hash(seed: int, *values: str | Column) -> Column:
    """Hash values together with null indicators, so that null positions affect the result."""
    hash_inputs = [
        part for value in map(column, values) for part in (value.isNull(), value)
    ]
    return random_bits(seed, *hash_inputs)


def hash_bucket(text: Column, n_buckets: int) -> Column:
    """Hash the text alone into a bucket from 0 to ``n_buckets - 1``, preserving nulls."""
    return when(text.isNotNull(), pmod(xxhash64(text), lit(n_buckets)).cast("int"))
