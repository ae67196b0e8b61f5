"""Fixtures and helpers for small test corpora. All texts are synthetic."""

import os
import random

import pytest

# Covers null, empty and blank texts, non-Latin scripts, control characters and Unicode whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "Don't  stop.\r\n\r\n  I'll pay $12,345.60!?",
    "Größe café é İstanbul ΟΔΟΣ. 中文文本，没有空格。 😀👍🏽",
    "no\u00a0 break\u2003 \u3000 wide\u0085 next \u2028\n\x1c \x00 nul\ufeff",
    "a  <|endoftext|> b<|endoftext|>.<|startoftext|>  c",
    "trailing spaces   ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    rank row rows block bucket node root key band size count label ids others tie nth length spans
    digest word _salt _range""".split()


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate reproducible text from random words of a few syllables each."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def corpus(table):
    """Return a factory that builds a documents DataFrame from texts or (id, text) pairs.

    The DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def build_corpus(rows):
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        extra_ddl = "".join(
            f", `{name}` string" for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
        )
        extended_rows = [(*row, *CONFLICTING_COLUMN_NAMES, None) for row in rows]
        return table(f"doc_id long, text string{extra_ddl}", extended_rows)

    return build_corpus


def preserves_extra_columns(rows: list[dict], but: str = "") -> bool:
    """Return whether the conflicting columns added by ``corpus``, except ``but``, are unchanged."""
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name != but
    )
