"""Heuristic quality rules, applied as a cascade that stops at a document's first broken rule.

A sample tells each rule's cost and which documents it rejects, and the rules then run in the order
of rejections per cost. The order decides how fast a verdict is reached, never which. Everything is
a native expression on one row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gristline.functions.arrays import let
from gristline.functions.text import null_to_empty
from gristline.llm.tasks import with_fields
from gristline.sources.tables import repartition_small_scan

# A measure counts something in a text, given the text and its words.
Metric = Callable[[Column, Column], Column]
MetricResolver = Callable[[Metric], Column]

_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_INLINE_WHITESPACE = r"[\x20\x09\x0B-\x0D]"
_SAMPLE_FRACTION = 0.1


def regex_count_metric(pattern: str) -> Metric:
    """The measure that counts a regular expression's matches."""
    return lambda text, words: regexp_count(text, lit(pattern))


def n_words(text: Column, words: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return size(words)


def word_chars(text: Column, words: Column) -> Column:
    """The code points inside words."""
    return length(concat_ws("", words))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))


def n_lines(text: Column, words: Column) -> Column:
    """The lines that hold a word."""
    return size(_non_blank_lines(text))


def n_dup_lines(text: Column, words: Column) -> Column:
    """The lines with a word that equal an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """The words inside any three in a row that occur twice or more, the first time included."""
    n_windows = size(words) - 2
    shifted = [
        F.slice(words, at + 1, n_windows).alias(name) for at, name in enumerate("abc")
    ]
    windows = arrays_zip(*shifted, sequence(lit(1), n_windows).alias("at"))

    def n_covered(ordered: Column) -> Column:
        def equals_previous(place: Column) -> Column:
            this = ordered[place]
            previous = ordered[place - 1]
            return (
                (this.b == previous.b) & (this.c == previous.c) & (this.a == previous.a)
            )

        def positions(place: Column) -> Column:
            starts = ordered[place].at, ordered[place - 1].at
            return array(*[start + step for start in starts for step in range(3)])

        repeats = F.filter(sequence(lit(1), n_windows - 1), equals_previous)
        return size(array_distinct(flatten(transform(repeats, positions))))

    return when(n_windows > 1, let(sort_array(windows), n_covered)).otherwise(0)


n_symbols = regex_count_metric("[#*$%&|<>]")
n_capitals = regex_count_metric(r"\p{Lu}")
n_letterless_words = regex_count_metric(
    rf"(?:\A|[\x20\x09-\x0D])[^\p{{L}}\x20\x09-\x0D]++(?!{_NON_WHITESPACE})"
)
n_bullet_lines = regex_count_metric(rf"(?:\A|\n){_INLINE_WHITESPACE}*+[-*•‣◦]")
n_ellipsis_lines = regex_count_metric(
    rf"[.…](?<=\.\.\.|…){_INLINE_WHITESPACE}*+(?:\n|\z)"
)


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose measure is outside these bounds, taken ``per`` another measure."""

    name: str
    measure: Metric
    per: Metric | None = None
    at_least: float = 0
    at_most: float = math.inf

    def rejects(self, measured: MetricResolver) -> Column:
        """Whether the rule is broken."""
        value = measured(self.measure)
        if self.per:
            # Most texts count nothing, and then need no second measure.
            per = measured(self.per)
            value = let(
                value, lambda n: when(n == 0, 0.0).otherwise(try_divide(n, per))
            )
        inside = let(value, lambda share: share.between(self.at_least, self.at_most))
        return coalesce(~inside, lit(False))


TOO_SHORT = Rule("too_short", n_words, at_least=50)
REPETITIVE = Rule("repetitive", n_repeat_words, per=n_words, at_most=0.5)

# Mostly the bounds published for MassiveText (Rae et al., 2021) and C4 (Raffel et al., 2020).
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("word_length", word_chars, per=n_words, at_least=3, at_most=10),
    Rule("symbols", n_symbols, per=n_words, at_most=0.1),
    Rule("letterless_words", n_letterless_words, per=n_words, at_most=0.2),
    Rule("repeated_lines", n_dup_lines, per=n_lines, at_most=0.5),
    Rule("capitals", n_capitals, per=word_chars, at_most=0.5),
    Rule("bullet_lines", n_bullet_lines, per=n_lines, at_most=0.9),
    Rule("ellipsis_lines", n_ellipsis_lines, per=n_lines, at_most=0.3),
    Rule("filler_text", regex_count_metric("[Ll]orem [Ii]psum"), at_most=0),
)


def _evaluate_with_metrics(
    reported: Mapping[str, Metric], body: Callable[[MetricResolver], Column]
) -> Column:
    """Evaluate ``body`` with the words and the reported measures found once, others on demand."""
    text = null_to_empty(col("text"))
    names = {measure: name for name, measure in reported.items()}

    def with_words(words: Column) -> Column:
        def with_known(known: Column) -> Column:
            return body(
                lambda each: known[names[each]] if each in names else each(text, words)
            )

        known = [
            measure(text, words).cast("long").alias(name)
            for measure, name in names.items()
        ]
        return let(struct(*known), with_known)

    return let(regexp_extract_all(text, lit(_NON_WHITESPACE + "+"), 0), with_words)


def order_by_benefit(
    costs: Sequence[float], verdicts: Sequence[Sequence[bool]]
) -> list[int]:
    """The rules' numbers, each next being the one that rejects most of what is left per cost.

    ``verdicts`` has a row per sampled document, which says for each rule whether it rejects it.
    Among equals the cheaper rule goes first.
    """
    order, waiting = [], list(range(len(costs)))
    while waiting:
        benefit = {at: sum(row[at] for row in verdicts) / costs[at] for at in waiting}
        best = max(waiting, key=lambda at: (benefit[at], -costs[at]))
        order.append(best)
        waiting.remove(best)
        verdicts = [row for row in verdicts if not row[best]]
    return order


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Mapping[str, Metric] | None = None,
    sample_size: int = 500,
) -> list[Rule]:
    """Order the rules by a trial on at most ``sample_size`` documents, timed in the executors."""

    def trial(measured: MetricResolver) -> Column:
        def clock(name: str) -> Column:
            return (
                reflect(lit("java.lang.System"), lit("nanoTime"))
                .cast("long")
                .alias(name)
            )

        def timed(rule: Rule) -> Column:
            return struct(
                clock("began"), rule.rejects(measured).alias("rejects"), clock("ended")
            )

        return array(*map(timed, rules))

    sample = documents.select("text").sample(_SAMPLE_FRACTION, seed=0)
    trials = [
        row[0]
        for row in sample.select(_evaluate_with_metrics(reported or {}, trial)).take(
            sample_size
        )
    ]
    costs = [
        1 + sum(row[at].ended - row[at].began for row in trials)
        for at in range(len(rules))
    ]
    verdicts = [[outcome.rejects for outcome in row] for row in trials]
    return [rules[at] for at in order_by_benefit(costs, verdicts)]


def _first_failed_rule(cascade: Sequence[Rule], measured: MetricResolver) -> Column:
    broken = [when(rule.rejects(measured), rule.name) for rule in cascade]
    return coalesce(*broken, lit(None).cast("string"))


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Mapping[str, Metric] | None = None,
    sample_size: int = 500,
) -> DataFrame:
    """Add ``rejected_by``, a rule that the text breaks or else null, and the reported measures.

    Which of several broken rules is named depends on the cascade's order. A null or empty text has
    no words, and so is too short. Each row is judged alone, whatever its id and other columns.
    """
    reported = reported or {}
    cascade = plan_cascade(documents, rules, reported, sample_size)

    def findings(measured: MetricResolver) -> Column:
        values = [measured(measure).alias(name) for name, measure in reported.items()]
        return struct(
            *values, _first_failed_rule(cascade, measured).alias("rejected_by")
        )

    return with_fields(
        repartition_small_scan(documents), _evaluate_with_metrics(reported, findings)
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> DataFrame:
    """The rows, unchanged, whose text breaks no rule."""
    cascade = plan_cascade(documents, rules, sample_size=sample_size)
    broken = _evaluate_with_metrics(
        {}, lambda measured: _first_failed_rule(cascade, measured)
    )
    return documents.filter(broken.isNull())
