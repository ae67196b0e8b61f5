"""Expressions for tensors and scores stored in array columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    exp,
    forall,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gristline.functions.columns import is_finite


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), body)[0]


def length_or_zero(values: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def count_prefix_matches(
    values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count all elements that satisfy the predicate."""
    return array_size(F.filter(values, predicate))


def count_leading(
    values: Column, max_length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count leading matches by binary search. The predicate must hold only for an array prefix."""

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    steps = lit([2**bit for bit in range(max_length.bit_length(), -1, -1)])
    return aggregate(steps, lit(0), advance)


def tally(values: Column) -> Column:
    """Return each distinct ``value`` and its ``count`` by run-length encoding the sorted array.

    The array must not contain nulls.
    """

    def encode_runs(sorted_values: Column, bounds: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            return struct(
                sorted_values[end - 1].alias("value"), (end - bounds[i]).alias("count")
            )

        return transform(F.slice(bounds, 2, size(bounds)), encode_run)

    def count_sorted(sorted_values: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_values, i - 1).eqNullSafe(get(sorted_values, i))

        bounds = F.filter(sequence(lit(0), size(sorted_values)), is_boundary)
        return let(bounds, lambda run_bounds: encode_runs(sorted_values, run_bounds))

    return let(sort_array(values), count_sorted)


def total(values: Column) -> Column:
    """Return the sum of the elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product with ``weights``, ignoring elements beyond the last weight."""
    return sum((weight * values[i] for i, weight in enumerate(weights)), lit(0.0))


def is_finite_vector(values: Column, dim: int) -> Column:
    """Check whether the array consists of exactly ``dim`` finite numbers. Never returns null."""
    is_valid = (array_size(values) == dim) & forall(values, is_finite)
    return coalesce(is_valid, lit(False))


def rescale(values: Column, divisor: float) -> Column:
    """Divide each element by ``divisor`` and cast to float32, the storage type for tensors."""
    return transform(values, lambda value: (value / divisor).cast("float"))


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def softmax(logits: Column, temperature: float = 1.0) -> Column:
    """Convert logits to probabilities, subtracting the maximum logit first to avoid overflow."""
    logits = logits.cast("array<double>")

    def exponentiate(max_logit: Column) -> Column:
        return transform(logits, lambda logit: exp((logit - max_logit) / temperature))

    def normalize(weights: Column) -> Column:
        return let(
            total(weights), lambda exp_sum: transform(weights, lambda x: x / exp_sum)
        )

    return let(let(array_max(logits), exponentiate), normalize)


def kl_divergence(p: Column, q: Column, epsilon: float = 1e-7) -> Column:
    """Return the sum of ``p * ln(p / q)``, clipping probabilities to at least ``epsilon``."""

    def kl_term(p_i: Column, q_i: Column) -> Column:
        p_i = greatest(p_i, lit(epsilon))
        q_i = greatest(q_i, lit(epsilon))
        return p_i * log(p_i / q_i)

    return total(zip_with(p, q, kl_term))


def one_hot(index: Column, dim: int) -> Column:
    """One-hot encode a zero-based index as ``dim`` elements; all zeros if null or out of range."""
    zero = lit(0)
    encoded = concat(
        array_repeat(zero, index.cast("int")),
        array(lit(1)),
        array_repeat(zero, (dim - 1 - index).cast("int")),
    )
    return when(index.between(0, dim - 1), encoded).otherwise(array_repeat(zero, dim))


def pad_or_truncate(ids: Column, length: int, pad_id: int = 0) -> Column:
    """Right-pad or truncate the ids to ``length``."""
    return F.slice(concat(ids, array_repeat(lit(pad_id), length)), 1, length)


def attention_mask(n_tokens: Column, length: int) -> Column:
    """Return a mask with 1 for the first ``n_tokens`` positions and 0 for padding."""
    return pad_or_truncate(array_repeat(lit(1), least(n_tokens, lit(length))), length)
