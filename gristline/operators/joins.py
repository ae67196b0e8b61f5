"""Skew-aware joins using broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gristline.functions.columns import column
from gristline.sources.storage import materialize
from gristline.sources.tables import estimated_bytes, materialize_bounded

ROWS_PER_SALT = 100_000
MAX_SALTS = 8_192
MAX_HOT_KEYS = 50_000
_SAMPLES_PER_SALT = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within the session's ``autoBroadcastJoinThreshold``.

    The size is that of the files behind it, so materialise a derived table before asking.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Find hot keys (including null) by sampling, with each key's salt count in ``_salts``."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    n_salts = least(ceil(count("*") / (fraction * rows_per_salt)), lit(MAX_SALTS))
    sampled = df.select(*keys).sample(fraction, seed=0)
    hot_keys = (
        sampled.groupBy(*keys)
        .agg(n_salts.cast("int").alias("_salts"))
        .filter("_salts > 1")
    )
    return broadcast(
        materialize_bounded(hot_keys.orderBy(desc("_salts")).limit(MAX_HOT_KEYS))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    n_salts = coalesce("_salts", lit(1))
    hashable_cols = [
        name
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = null_safe_join(left, hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*map(column, hashable_cols)), n_salts).cast("int")
    )
    replicated = null_safe_join(right, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted.drop("_salts").join(
        replicated.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``left`` may have skewed join keys.

    If ``right`` is small, it is broadcast. If only ``left`` is small, its keys are broadcast to
    prefilter ``right`` without shuffling it. If ``right`` is still too large, the hot keys of
    ``left`` are found by sampling and salted with a hash of the whole row, and the matching rows
    of ``right`` are replicated for each salt. Sampling only affects partition balance; the result
    equals a plain join. Exact duplicates get the same salt, so aggregate them into counts first.
    """
    if not fits_broadcast(right) and fits_broadcast(left):
        left_keys = broadcast(left.select(*keys).distinct())
        right = materialize(right.join(left_keys, list(keys), "left_semi"))
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return _salted_join(
        left, right, keys, how, _find_hot_keys(left, keys, rows_per_salt)
    )


def prepare_repeated_join(
    edges: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner join function for a skewed table that is joined in a loop.

    Either side is broadcast if it is small, so a shuffle only happens when both are large.
    """
    get_hot_keys = cache(lambda: _find_hot_keys(edges, keys, rows_per_salt))

    def join(other: DataFrame) -> DataFrame:
        if fits_broadcast(edges):
            return other.join(broadcast(edges), list(keys))
        if fits_broadcast(other := materialize(other)):
            return edges.join(broadcast(other), list(keys))
        return _salted_join(edges, other, keys, "inner", get_hot_keys())

    return join


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key is in ``right``."""
    return skew_aware_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``, e.g. to exclude a sample."""
    return skew_aware_join(left, right.select(*keys).distinct(), keys, "left_anti")
