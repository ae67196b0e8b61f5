"""Jaccard bounds that resolve most pairs in a hot LSH bucket without pairwise comparison.

A bucket becomes hot when a text has many near-duplicates, or when many texts share a passage.
Exact bounds based on a single count of the shingles then classify whole sets at once. Sets in hot
buckets are grouped by a ``crowd`` id.

A set is *isolated* (``is_lonely``) if too few of its shingles occur in any other hot-bucket set for
it to reach the threshold. This is typical of texts that share only a passage. Most other sets are
assigned to a *group* (``camp``), whose members need not be compared with each other.

The *consensus* P of a ``crowd`` is the shingles found in most of its sets. A set that lacks m of
them and has e others has distance ``m + t * e`` at threshold t. Two sets have an intersection of at
least ``|P| - m - m'`` and a union of at most ``|P| + e + e'``, so they match if their distances sum
to at most ``(1 - t) * |P|``. The sets within half that distance form the *core*, a group in which
every pair matches. If edge counts are not needed, the core only has to be connected. It is then
every set that matches the *hub*, the set with the smallest distance, which doubles its radius.

Two sets with p and p' exclusive shingles, and c and c' others, share at most ``min(c, c')`` of at
least ``min(c, c') + p + p'`` shingles. The sets with ``c < t * (c + 2 * p)`` therefore form
``OUTLIER_GROUP``, in which no pair matches. This is typical of pages generated from a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from gristline.operators.joins import skew_aware_join
from gristline.sources.storage import materialize

# Cannot collide with a core's group id, which is its non-negative ``crowd`` id.
OUTLIER_GROUP = -1

# Guards against rounding error: a set exactly on a bound falls back to pairwise comparison.
_MARGIN = 1e-6


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each ``member``, omitting members that have none."""
    exploded = sets.select("member", explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(
        expr("count(*) n"), expr("min(member) member")
    )
    return (
        frequencies.filter("n = 1").groupBy("member").agg(count("*").alias("n_private"))
    )


def _compute_consensus(sets: DataFrame) -> DataFrame:
    """Compute the ``consensus`` per ``crowd``. Its size is under twice the average set size."""
    member_counts = materialize(
        sets.groupBy("crowd").agg(count("*").alias("n_members"))
    )
    by_shingle = sets.select("crowd", explode("shingles").alias("shingle")).groupBy(
        "crowd", "shingle"
    )
    frequencies = skew_aware_join(
        by_shingle.count().filter("count > 1"), member_counts, ["crowd"]
    )
    majority_shingles = frequencies.filter("2 * count > n_members").groupBy("crowd")
    return materialize(
        majority_shingles.agg(collect_list("shingle").alias("consensus"))
    )


def _count_shared_shingles(other_col: str) -> Column:
    return array_size(array_intersect("shingles", other_col))


def _with_core_flag(sets: DataFrame, threshold: float, count_links: bool) -> DataFrame:
    """Add an ``is_core`` column that flags the sets belonging to a core."""
    size = F.size("shingles")
    n_consensus = array_size("consensus")
    distance = (
        n_consensus
        + threshold * size
        - (1 + threshold) * _count_shared_shingles("consensus")
    )
    with_consensus = skew_aware_join(sets, _compute_consensus(sets), ["crowd"], "left")
    if count_links:
        is_close = 2 * distance < (1 - threshold) * n_consensus - _MARGIN
        return with_consensus.withColumn("is_core", is_close)

    ranked = with_consensus.select(
        "crowd", "shingles", struct(distance, "node").alias("place")
    )
    hubs = materialize(
        ranked.groupBy("crowd").agg(min_by("shingles", "place").alias("hub"))
    )
    matches_hub = (1 + threshold) * _count_shared_shingles("hub") > threshold * (
        size + F.size("hub")
    ) + _MARGIN
    return skew_aware_join(sets, hubs, ["crowd"]).withColumn("is_core", matches_hub)


def classify_by_bounds(
    sets: DataFrame, threshold: float, count_links: bool = True
) -> DataFrame:
    """Classify nodes by the Jaccard bounds, omitting those that no bound applies to.

    Each input row has a ``node``, its ``crowd`` and its distinct ``shingles``. A returned node is
    either isolated (``is_lonely``) or has a group id (``camp``): its ``crowd`` id if it is in the
    core, otherwise ``OUTLIER_GROUP``.
    """
    sets = materialize(sets.withColumn("member", monotonically_increasing_id()))
    flagged = _with_core_flag(sets, threshold, count_links).select(
        "member", "node", "crowd", "is_core", F.size("shingles").alias("size")
    )
    n_exclusive = zeroifnull("n_private")
    max_exclusive = (1 - threshold) * col("size") + _MARGIN
    is_isolated = n_exclusive > max_exclusive
    is_outlier = (1 + threshold) * n_exclusive > max_exclusive
    group_id = (
        when(is_isolated, None)
        .when(col("is_core"), col("crowd"))
        .when(is_outlier, OUTLIER_GROUP)
    )
    classified = flagged.join(_count_exclusive_shingles(sets), "member", "left")
    classified = classified.select(
        "node", group_id.alias("camp"), is_isolated.alias("is_lonely")
    )
    return materialize(classified.filter("is_lonely OR camp IS NOT NULL"))
