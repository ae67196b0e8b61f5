"""Reproducible splits and samples with exact sizes.

Splitting does not shuffle the rows. It finds the boundary keys between splits, then labels each
row by comparing its key with those boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from gristline.functions.columns import column
from gristline.functions.randomness import (
    DEFAULT_SEED,
    content_hash,
    random_bits,
    uniform,
)
from gristline.operators.joins import null_safe_join
from gristline.operators.ordering import (
    Order,
    sort_key,
    values_at_ranks,
    with_row_index,
)
from gristline.sources.tables import (
    collect_bounded,
    materialize_bounded,
    create_local_table,
)

SPLIT = "split"
MAX_CLASSES = 100_000

SplitSizes = Callable[[int], Mapping[str, int]]


def holdout_sizes(test_fraction: Fraction) -> SplitSizes:
    """Return a function that computes train and test sizes, rounding the test size up."""

    def compute_sizes(n: int) -> dict[str, int]:
        n_test = math.ceil(n * test_fraction)
        return {"train": n - n_test, "test": n_test}

    return compute_sizes


def three_way_sizes(
    train_fraction: Fraction, second_name: str, third_name: str
) -> SplitSizes:
    """Return a function that computes the sizes of a three-way split.

    The train size is rounded down. The remaining rows are halved, rounding the third split up.
    """

    def compute_sizes(n: int) -> dict[str, int]:
        n_eval = n - math.floor(n * train_fraction)
        return {
            "train": n - n_eval,
            second_name: n_eval // 2,
            third_name: n_eval - n_eval // 2,
        }

    return compute_sizes


def in_split(name: str) -> Column:
    """Return a predicate that matches the rows in the named split."""
    return col(SPLIT) == name


def _random_order(key: str, seed: int) -> tuple[Order, Column]:
    """Return a seeded random ordering and its range bucket, the leading bits of a uniform hash."""
    hash_bits = random_bits(seed, key)
    return [hash_bits, key], shiftright(hash_bits, 48)


def _build_split_column(
    df: DataFrame,
    order: Order,
    sizes_fn: SplitSizes,
    range_bucket: Column | None = None,
) -> Column:
    n_rows = df.count()
    sizes = {name: size for name, size in sizes_fn(n_rows).items() if size > 0}
    if len(sizes) < 2:
        return lit(next(iter(sizes), None)).cast("string")

    *names, last_split = sizes
    end_ranks = [
        lit(end - 1).cast("bigint") for end in accumulate(sizes[name] for name in names)
    ]
    key = sort_key(order)
    bounds = values_at_ranks(
        df, key, lambda _: end_ranks, known_range=range_bucket, n_rows=n_rows
    )
    fields = bounds.schema["value"].dataType.fields
    key_strings = array(*[col("value")[field.name].cast("string") for field in fields])
    end_keys = dict(bounds.select("slot", key_strings).collect())

    split = lit(last_split)
    for slot, name in reversed(list(enumerate(names))):
        bound = [
            lit(text).cast(field.dataType)
            for text, field in zip(end_keys[slot], fields)
        ]
        split = when(key <= sort_key(bound), name).otherwise(split)
    return split


def ordered_split(df: DataFrame, order: Order, sizes_fn: SplitSizes) -> DataFrame:
    """Assign consecutive ranges of rows to each ``split``. ``order`` must have no ties."""
    return df.withColumn(SPLIT, _build_split_column(df, order, sizes_fn))


def random_split(
    df: DataFrame, key: str, sizes_fn: SplitSizes, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign rows to splits of exact sizes. ``key`` must be unique."""
    order, range_bucket = _random_order(key, seed)
    return df.withColumn(SPLIT, _build_split_column(df, order, sizes_fn, range_bucket))


def sample_condition(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects a uniform sample of exactly ``size`` rows (all, if fewer)."""
    order, range_bucket = _random_order(key, seed)
    split = _build_split_column(
        df, order, lambda n: {"drawn": min(size, n), "rest": n - size}, range_bucket
    )
    return split.eqNullSafe("drawn")


def _allocate_class_quotas(class_sizes: Sequence[int], sample_size: int) -> list[int]:
    """Allocate ``sample_size`` proportionally across classes by the largest remainder method."""
    n = sum(class_sizes)
    quotas = [divmod(size * sample_size, n) for size in class_sizes]
    by_remainder = sorted(range(len(quotas)), key=lambda i: -quotas[i][1])
    rounded_up = set(by_remainder[: sample_size - sum(base for base, _ in quotas)])
    return [base + (i in rounded_up) for i, (base, _) in enumerate(quotas)]


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_size_fn: Callable[[int], int],
    seed: int = DEFAULT_SEED,
    rest: str = "train",
) -> DataFrame:
    """Sample a test split of an exact size that preserves class proportions.

    Null labels form their own class. Adds ``split`` and ``class_rows``, the size of the row's class.
    """
    spark = df.sparkSession
    classes = collect_bounded(
        df.groupBy(label_col).count(), MAX_CLASSES, f"classes of {label_col}"
    )
    classes.sort(key=lambda row: (row[0] is None, row[0]))
    class_sizes = [size for _, size in classes]
    n = sum(class_sizes)
    quotas = _allocate_class_quotas(class_sizes, min(n, test_size_fn(n)))
    schema = (
        StructType([df.schema[label_col]])
        .add("class_rows", "long")
        .add("_quota", "long")
    )
    quota_df = create_local_table(
        spark, [(*row, quota) for row, quota in zip(classes, quotas)], schema
    )
    with_quotas = null_safe_join(df, broadcast(quota_df), [label_col])

    order, range_bucket = _random_order(key, seed)
    bounds = values_at_ranks(
        with_quotas,
        sort_key(order),
        lambda _: [col("_quota") - 1],
        [label_col, "_quota"],
        range_bucket,
        n,
    ).select(label_col, col("value").alias("_last_drawn"))
    joined = null_safe_join(
        with_quotas, broadcast(materialize_bounded(bounds)), [label_col], "left"
    )
    split = when(sort_key(order) <= col("_last_drawn"), "test").otherwise(rest)
    return joined.withColumn(SPLIT, split).drop("_quota", "_last_drawn")


def time_split(df: DataFrame, time_col: str, train_fraction: Fraction) -> DataFrame:
    """Split chronologically at the ``train_fraction`` quantile. Rows at the cutoff go to train."""

    def get_cutoff_rank(n: Column) -> list[Column]:
        scaled = n * train_fraction.numerator - 1
        return [call_function("div", scaled, lit(train_fraction.denominator))]

    non_null_df = df.filter(column(time_col).isNotNull())
    cutoff_df = values_at_ranks(non_null_df, time_col, get_cutoff_rank)
    cutoff_str = cutoff_df.agg(F.max("value").cast("string")).first()[0]
    cutoff = lit(cutoff_str).cast(df.schema[time_col].dataType)
    return df.withColumn(
        SPLIT, when(column(time_col) <= cutoff, "train").otherwise("test")
    )


def group_split(
    df: DataFrame,
    group_cols: Sequence[str],
    train_fraction: float,
    rest: str = "test",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each group to a single split by hashing its key, independently of other rows."""
    random_value = uniform(seed, content_hash(seed, *group_cols))
    return df.withColumn(
        SPLIT, when(random_value < train_fraction, "train").otherwise(rest)
    )


def shuffle_epochs(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat the rows once per ``epoch`` in a new random order, indexed from 0 by ``place``.

    ``batch_no`` numbers batches across all epochs, so a batch can span an epoch boundary.
    """
    repeated = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    indexed = with_row_index(
        repeated, [random_bits(seed, "epoch", key), key], "place", by=["epoch"]
    )
    batch_no = expr(f"(epoch * {df.count()}L + place) DIV {batch_size}")
    return indexed.withColumn("batch_no", batch_no)


def oversample_to_size(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Oversample to exactly ``size`` rows, numbering each row's copies from 1 in ``copy_no``.

    If ``size`` is not a multiple of the row count, a random sample of rows gets one extra copy.
    """
    base_copies, n_extra = divmod(size, max(df.count(), 1))
    n_copies = lit(base_copies)
    if n_extra:
        n_copies += sample_condition(df, key, n_extra, seed).cast("int")
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies))
    return df.withColumn("copy_no", explode(copy_numbers))
