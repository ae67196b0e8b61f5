"""Test the quality rules and their evaluation order."""

import re

from pyspark.sql.functions import raise_error, size, when

from gristline.llm import quality
from gristline.llm.jobs import REPORTED_METRICS
from gristline.llm.quality import (
    Rule,
    assess_quality,
    filter_by_quality,
    order_by_benefit,
    plan_cascade,
)
from tests.llm.conftest import preserves_extra_columns, random_text
from tests.support import physical_plan, records, values

LINES = [random_text(n, 10) for n in range(10)]

# Synthetic texts, each built to violate only the named rule. A reason of None means it passes.
EXPECTED_REJECTION_REASONS = {
    None: "too_short",
    random_text(0, 49): "too_short",
    random_text(0, 50): None,
    random_text(0, 150_000): None,
    f"{random_text(0, 25)} {random_text(1, 50)} {random_text(0, 25)}": None,
    f"{random_text(0, 25)} {random_text(1, 49)} {random_text(0, 25)}": "repetitive",
    random_text(0, 60).replace(" ", "lengthened "): "word_length",
    random_text(0, 60).replace(" ", "# ", 7): "symbols",
    random_text(0, 60).replace(" ", "# ", 6): None,
    random_text(0, 60).replace(" ", " 12 ", 16): "letterless_words",
    "\n".join([random_text(0, 60), *["Menu"] * 5]): "repeated_lines",
    random_text(0, 60).upper(): "capitals",
    "\n".join(f" - {line}" for line in LINES): "bullet_lines",
    "\n".join(LINES).replace("\n", "... \n", 4): "ellipsis_lines",
    "Lorem ipsum " + random_text(0, 60): "filler_text",
}


def test_reports_expected_rejection_reasons(corpus):
    assessed = assess_quality(corpus(list(EXPECTED_REJECTION_REASONS)))
    reasons = values(assessed, "rejected_by", "doc_id")
    assert (
        reasons[0] is not None
        and reasons[1:] == list(EXPECTED_REJECTION_REASONS.values())[1:]
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(assessed))


def test_passing_rows_are_unchanged(corpus):
    rows = [
        *enumerate(EXPECTED_REJECTION_REASONS),
        (None, random_text(0, 50)),
        (2, random_text(0, 50)),
    ]
    actual = records(filter_by_quality(corpus(rows)))
    assert [(r["doc_id"], r["text"]) for r in actual] == [
        r for r in rows if not EXPECTED_REJECTION_REASONS[r[1]]
    ]
    assert preserves_extra_columns(actual)


def test_metrics_match_hand_computed_values(corpus):
    lines = "é😀 <#>\n\n\né😀 <#>\né😀 <#> "
    texts = [None, " \n \n", "a b c", "a a a a", "a b c d a b c", lines, "a\xa0b"]
    metrics = assess_quality(corpus(texts), reported=REPORTED_METRICS).orderBy("doc_id")
    assert list(map(tuple, metrics.select(*REPORTED_METRICS).collect())) == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (3, 3, 0, 0, 0),
        (4, 4, 0, 0, 4),
        (7, 7, 0, 0, 6),
        (6, 15, 9, 1, 6),
        (1, 3, 0, 0, 0),
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = [[True, True, False, False]] * 6 + [[False, False, True, False]] * 2
    assert order_by_benefit([2, 1, 3, 1], rejections) == [1, 2, 3, 0]


def test_cascade_plan_puts_cheap_selective_rule_first(corpus):
    expensive_rule = Rule("costly", quality.n_repeat_words, at_least=10**6)
    noop_rule = Rule("idle", quality.n_words)
    cheap_rule = Rule("cheap", quality.n_words, at_least=10**6)
    documents = corpus([random_text(n, 2_000) for n in range(300)])
    assert (
        plan_cascade(documents, [noop_rule, expensive_rule, cheap_rule])[0]
        is cheap_rule
    )


def test_rules_short_circuit_after_rejection(corpus):
    def raise_on_short_text(text, words):
        return when(size(words) < 50, raise_error("evaluated")).otherwise(0)

    rules = [quality.TOO_SHORT, Rule("fragile", raise_on_short_text)]
    assert (
        filter_by_quality(
            corpus(["short", random_text(0, 50)]), rules, sample_size=0
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(corpus):
    assert assess_quality(corpus([])).collect() == []
