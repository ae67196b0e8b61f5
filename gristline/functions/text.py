"""Text tokenization and matching. Null text is treated as an empty string throughout."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    transform,
)

from gristline.functions.arrays import let

LETTER = r"\p{L}"
LETTER_RUN = LETTER + "+"
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

_ASCII_WORD = "[a-zA-Z']+"
# Anything but spaces, tabs, line feeds and ASCII punctuation other than the apostrophe.
_UNPUNCTUATED_RUN = r"[^ \t\n!-&(-/:-@\[-`{-~]+"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_words(text: Column) -> Column:
    """Extract runs of ASCII letters and apostrophes, preserving case."""
    return _extract_matches(text, _ASCII_WORD)


def letter_tokens(text: Column) -> Column:
    """Extract runs of Unicode letters, preserving case."""
    return _extract_matches(text, LETTER_RUN)


def has_min_words(text: Column, n: int) -> Column:
    """Check whether the text has at least ``n`` words delimited by Unicode whitespace."""
    return null_to_empty(text).rlike(
        rf"\A(?:\p{{IsWhite_Space}}*+\P{{IsWhite_Space}}++){{{n}}}"
    )


def terms(text: Column) -> Column:
    """Extract lowercased runs of two or more Unicode letters, digits or underscores."""
    return _extract_matches(lower(text), WORD_CHARACTER + "{2,}")


def unpunctuated_words(text: Column) -> Column:
    """Lowercase and split on spaces, tabs, line feeds and ASCII punctuation except apostrophes."""
    return _extract_matches(lower(text), _UNPUNCTUATED_RUN)


def ngrams(tokens: Column, max_n: int) -> Column:
    """Return all n-grams of 1 to ``max_n`` tokens, joined by single spaces."""
    if max_n == 1:
        return tokens

    def to_ngrams(words: Column, n: int) -> Column:
        def join(first: Column, i: Column) -> Column:
            rest = [
                part for offset in range(1, n) for part in (lit(" "), words[i + offset])
            ]
            return concat(first, *rest)

        return transform(
            F.slice(words, 1, greatest(size(words) - (n - 1), lit(0))), join
        )

    return let(
        tokens,
        lambda words: concat(
            words, *[to_ngrams(words, n) for n in range(2, max_n + 1)]
        ),
    )


def md5_word_id(word: Column, n_buckets: int) -> Column:
    """Map the word's full MD5 digest to an id in ``[1, n_buckets)``. 0 is reserved for padding."""

    def reduce_digest(digest: Column) -> Column:
        remainder = lit(0).cast("bigint")
        for start in range(1, 33, 8):
            chunk = conv(digest.substr(start, 8), 16, 10).cast("bigint")
            remainder = (remainder * 2**32 + chunk) % (n_buckets - 1)
        return remainder

    return (let(md5(word), reduce_digest) + 1).cast("int")


def mentions(text: Column, *keywords: str, whole_word: bool = False) -> Column:
    """Check whether the lowercased text contains any keyword, matching substrings by default."""
    lower_text = lower(null_to_empty(text))
    if whole_word:
        alternatives = "|".join(map(re.escape, keywords))
        return lower_text.rlike(
            f"(?<!{WORD_CHARACTER})(?:{alternatives})(?!{WORD_CHARACTER})"
        )
    return reduce(or_, [lower_text.contains(keyword) for keyword in keywords])


def contains_in_order(text: Column, first: str, second: str) -> Column:
    """Check whether any line of the lowercased text contains ``first`` before ``second``."""
    # The atomic group commits to each line's first match, keeping the search linear in text length.
    pattern = f"(?dm)^(?>.*?{re.escape(first)}).*?{re.escape(second)}"
    return lower(null_to_empty(text)).rlike(pattern)
