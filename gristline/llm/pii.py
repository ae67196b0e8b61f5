"""Finding and masking personal data, with native expressions on one row at a time.

A recognizer's regular expression proposes spans, its validator (a checksum, where the kind has
one) confirms them, and words nearby raise or lower their score. The patterns are possessive and
only start where a match can, so that they take linear time and no stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from gristline.functions.arrays import let
from gristline.functions.text import null_to_empty
from gristline.sources.tables import repartition_small_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN, CONTEXT_LOSS = 0.3, 0.2

# Words that mark a nearby number as something other than personal data.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "checksum",
    "commit",
)

_PREFILTER_SKIP_PATTERN = "[^0-9@+:]++"
_SCAN_BLOCK_SIZE = 64
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, ""), lambda digit, at: term(digit.cast("int"), at))
    return aggregate(terms, lit(0), lambda total, each: total + each)


def passes_luhn(match: Column) -> Column:
    """Whether there are 13 to 19 digits with a payment card's check digit."""

    def term(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    total = _weighted_sum(reverse(_extract_digits(match)), term)
    return length(_extract_digits(match)).between(13, 19) & (total % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """Whether an international bank account number leaves the remainder 1 (ISO 7064)."""

    def step(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return (length(rotated) >= 15) & (aggregate(split(rotated, ""), lit(0), step) == 1)


def passes_routing_sum(match: Column) -> Column:
    """Whether a US bank's routing number, weighted by 3, 7 and 1, sums to a multiple of ten."""
    weights = array(lit(3), lit(7), lit(1))
    return _weighted_sum(match, lambda digit, at: digit * weights[at % 3]) % 10 == 0


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _has_eight_groups(match: Column) -> Column:
    group = "[0-9A-Fa-f]{1,4}"
    shortened = match.rlike(f"^{group}(:{group}){{1,6}}::({group}(:{group}){{0,4}})?$")
    is_short = regexp_count(match, lit(group)) < 8
    return match.rlike(f"^{group}(:{group}){{7}}$") | (shortened & is_short)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match that ``confirms`` accepts has the given score, and more near a ``context`` word. The
    ``clue`` saves the search: it is a pattern that the text's digits and its characters ``@+:``,
    strung together, contain if there is any match.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    confirms: Callable[[Column], Column] | None = None
    clue: str = ""


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")
_NETWORK_WORDS = ("ip", "host", "address", "client", "login")

# These score so high that no context takes a confirmed match below ``MIN_SCORE``.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        _NETWORK_WORDS,
        _has_valid_octets,
        clue="[0-9]{4}",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
        passes_luhn,
        clue="[0-9]{13}",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _PHONE_WORDS,
        lambda match: length(_extract_digits(match)).between(9, 15),
        clue=r"\+[0-9]{9}",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3}"
        r"|[A-Z]{1,3})?\b",
        0.8,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
        clue="[0-9]{2}",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,8}(?![\w:])",
        0.6,
        _NETWORK_WORDS,
        _has_eight_groups,
        clue=":[0-9]{0,4}:[0-9]{0,4}:",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("ssn", "social security", "taxpayer"),
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        clue="[0-9]{9}",
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.3,
        ("routing", "aba", "bank"),
        passes_routing_sum,
        clue="[0-9]{9}",
    ),
    Recognizer(
        "local_number",
        r"(?<![\w+.(-])(?<![0-9]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{3,4}[\x20.-]?[0-9]{4}(?![\w-])",
        0.3,
        _PHONE_WORDS,
        clue="[0-9]{9}",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        ("token", "key", "apikey", "secret", "password", "bearer", "credential"),
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        clue="[0-9]",
    ),
)


def _prefix_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """0, and then what an associative ``step`` makes of each prefix of some integers.

    Appending to an array copies it, so the values are scanned in short blocks, and so are the
    blocks' totals.
    """

    def scan(items: Column, start: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda seen, item: concat(seen, array(step(element_at(seen, -1), item))),
        )

    def in_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def across(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), step))
        return let(
            scan(totals, lit(0)),
            lambda carried: transform(
                blocks,
                lambda block, at: F.slice(
                    scan(block, carried[at]), 2, _SCAN_BLOCK_SIZE
                ),
            ),
        )

    return concat(array(lit(0)), flatten(let(let(values, in_blocks), across)))


def _has_context_word(nearby: Column, words: Sequence[str]) -> Column:
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
    return nearby.rlike(pattern).cast("int") if words else lit(0)


def _find_candidates(text: Column, recognizer: Recognizer) -> Column:
    """Each match's ``length``, the ``gap`` since the last one, and a ``score`` if confirmed."""

    def describe(matches: Column, gaps: Column) -> Column:
        def proposal(match: Column, at: Column) -> Column:
            reach = lit(CONTEXT_CHARS)
            nearby = concat_ws(" ", right(gaps[at], reach), left(gaps[at + 1], reach))
            gain = CONTEXT_GAIN * _has_context_word(nearby, recognizer.context)
            loss = CONTEXT_LOSS * _has_context_word(nearby, NEGATIVE_CONTEXT_WORDS)
            score = least(F.round(recognizer.score + gain - loss, 6), lit(1.0))
            if recognizer.confirms:
                score = when(recognizer.confirms(match), score)
            return struct(
                lit(recognizer.kind).alias("kind"),
                length(gaps[at]).alias("gap"),
                length(match).alias("length"),
                score.alias("score"),
            )

        return transform(matches, proposal)

    def with_gaps(matches: Column) -> Column:
        described = let(
            split(text, recognizer.pattern), lambda gaps: describe(matches, gaps)
        )
        return when(size(matches) > 0, described)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), with_gaps)


def _resolve_spans(proposals: Column) -> Column:
    def spans(ends: Column) -> Column:
        return transform(
            proposals,
            lambda each, at: struct(
                each.kind.alias("kind"),
                (ends[at] + each.gap).alias("start"),
                ends[at + 1].alias("end"),
                each.score.alias("score"),
            ),
        )

    advances = transform(proposals, lambda each: each.gap + each.length)
    return let(_prefix_scan(advances, lambda total, advance: total + advance), spans)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The ``kind``, ``start``, ``end`` and ``score`` of each finding, by recognizer and start.

    Positions count code points from 0, and the end is exclusive. The matches of one kind are
    leftmost and don't overlap, and one that isn't confirmed is dropped whole. Spans of different
    kinds may overlap. A null text has none.
    """
    text = null_to_empty(text)

    def proposed(clues: Column) -> Column:
        searches = [
            when(clues.rlike(each.clue), _find_candidates(text, each))
            for each in recognizers
        ]
        return F.filter(array(*searches), lambda proposals: proposals.isNotNull())

    spans = flatten(
        transform(
            let(regexp_replace(text, _PREFILTER_SKIP_PATTERN, ""), proposed),
            _resolve_spans,
        )
    )
    return F.filter(spans, lambda span: span.score >= min_score)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` for each span. Spans that overlap take the name of the first."""

    def rebuilt(ordered: Column, reached: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # In UTF-32 a position is found at once. The decoder swallows one leading mark.
            data = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), data), "UTF-32")

        def part(span: Column, at: Column) -> Column:
            label = concat(lit("["), upper(span.kind), lit("]"))
            ahead = between(reached[at], span.start)
            return when(span.start >= reached[at], concat(ahead, label))

        rest = between(element_at(reached, -1), length(text))
        return concat_ws("", transform(ordered, part), rest)

    def replaced(ordered: Column) -> Column:
        reach = _prefix_scan(
            ordered["end"], lambda reached, end: greatest(reached, end)
        )
        encoded = encode(text, "UTF-32")
        changed = let(
            reach, lambda ends: let(encoded, lambda wide: rebuilt(ordered, ends, wide))
        )
        return when(size(ordered) > 0, changed).otherwise(text)

    def sortable(span: Column) -> Column:
        fields = {
            "start": span.start,
            "longest": -span.end,
            "kind": span.kind,
            "end": span.end,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return let(sort_array(transform(spans, sortable)), replaced)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, the ``personal_spans`` of the text, to every row, repeated or without id."""
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return repartition_small_scan(documents).withColumn("spans", spans)


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask the personal data in ``text``. All rows stay, and a null text stays null."""
    text = col("text")
    spans = find_pii_spans(text, recognizers, min_score)
    return repartition_small_scan(documents).withColumn("text", mask_spans(text, spans))
