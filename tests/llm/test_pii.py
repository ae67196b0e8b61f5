"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import random
import re

import pytest

from gristline.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii, redact
from tests.llm.conftest import EDGE_CASE_TEXTS, preserves_extra_columns
from tests.support import physical_plan, records, values


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_recognizers_match_reference_patterns(corpus):
    rng = random.Random(0)
    parts = [
        *"@.+-_ ()a1é😀\n٣",
        "25",
        "256",
        "007",
        "a@b.c",
        "10.0.0.1",
        "4111111111111111",
    ]
    parts += ["+1 (555) 010-9999", "0" * 30, " order ", " card "]
    fuzz_texts = ["".join(rng.choices(parts, k=25)) for _ in range(1_500)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "x@y.zz " * 200,
        *fuzz_texts,
    ]
    documents = corpus([*enumerate(texts), (None, "a@b.cc"), (None, "a@b.cc")])
    actual = records(detect_pii(documents, HIGH_CONFIDENCE_RECOGNIZERS))
    assert len(actual) == len(texts) + 2 and preserves_extra_columns(
        actual, but="spans"
    )
    for row in actual:
        assert [
            (s["kind"], s["start"], s["end"]) for s in row["spans"]
        ] == reference_spans(row["text"])


MASKING_CASES = {
    None: None,
    "": "",
    "\ufeff😀 to a@b.example\ufeff, é 10.0.0.1": "\ufeff😀 to [EMAIL]\ufeff, é [IP]",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "+1 (555) 010-9999@b.example.": "[PHONE].",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": "[IBAN], GB83WEST12345698765432",
    "BE68 5390 0754 7034 TO ME": "[IBAN] TO ME",
    "123-45-6789 and 666-45-6789": "[SSN] and 666-45-6789",
    "order 123-45-6789": "order 123-45-6789",
    "routing 123456780, routing 123456789": "routing [ROUTING_NUMBER], routing 123456789",
    "123456780": "123456780",
    "Call (555) 010-9999": "Call [LOCAL_NUMBER]",
    "(555) 010-9999": "(555) 010-9999",
    'api_key = "0a1b2c3d4e5f60718293a4b5"': 'api_key = "[SECRET]"',
    "commit 0a1b2c3d4e5f60718293a4b5": "commit 0a1b2c3d4e5f60718293a4b5",
    "2001:db8::ff00:42 at 12:30:45:10": "[IPV6] at 12:30:45:10",
}


def test_redaction_uses_checksums_and_context(corpus):
    redacted = redact(corpus(list(MASKING_CASES)))
    assert values(redacted, "text", "doc_id") == list(MASKING_CASES.values())
    assert preserves_extra_columns(records(redacted))
    assert not re.search("Python|Arrow|Pandas", physical_plan(redacted))


def test_context_words_adjust_score(corpus):
    texts = [
        "10.0.0.1",
        "host 10.0.0.1",
        "10.0.0.1 is the version",
        f"host{' ' * 50}10.0.0.1",
    ]
    spans_per_doc = values(detect_pii(corpus(texts)), "spans", "doc_id")
    assert [spans[0]["score"] for spans in spans_per_doc] == pytest.approx(
        [0.75, 1, 0.55, 0.75]
    )


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(corpus):
    runs = [
        "1" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 300_000 + "1" * 20,
    ]
    texts = [*runs, "x@" + "a." * 200_000 + "a", "é a@b.cc " * 40_000]
    redacted = values(redact(corpus(texts)), "text", "doc_id")
    assert redacted == [*runs, "[EMAIL]", "é [EMAIL] " * 40_000]


def test_empty_input_returns_no_rows(corpus):
    assert detect_pii(corpus([])).collect() == []
