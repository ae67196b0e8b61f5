"""Test license detection against brute-force matching of every template and passage."""

import math
import random
import re

import pytest

from gristline.llm.license_notices import common_notices
from gristline.llm.licenses import find_licenses
from tests.llm.conftest import EDGE_CASE_TEXTS, preserves_extra_columns, random_text
from tests.support import records, values


def shingles(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text, notices):
    doc_shingles, best_scores = shingles(text), {}
    for name, template in notices:
        targets, window_size = set(shingles(template)), math.ceil(
            1.5 * len(shingles(template))
        )
        for i in (i for i, shingle in enumerate(doc_shingles) if shingle in targets):
            containment = len(
                targets.intersection(doc_shingles[i : i + window_size])
            ) / len(targets)
            best_scores[name] = max(best_scores.get(name, 0), containment)
    return {
        name: containment
        for name, containment in best_scores.items()
        if containment >= 0.8
    }


def test_detected_licenses_match_brute_force(corpus):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    synthetic_notices = [
        (f"own-{n}", random_text(n, n, 300)) for n in (3, 9, 40, 150, 700)
    ]
    notices = [*common_notices(), *synthetic_notices, ("echo", "to and fro " * 9)]
    for seed, (_, template) in enumerate([*notices, *synthetic_notices * 30]):
        words = template.split()
        for _ in range(rng.randrange(len(words) // 9 + 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_text(
                pos, rng.randrange(9)
            ).split()
        texts.append(
            f"{random_text(seed, seed % 70)} {' '.join(words)} {random_text(seed, 30)}"
        )

    actual = records(find_licenses(corpus(texts), notices))
    assert len(actual) == len(texts) and preserves_extra_columns(actual)
    for row in actual:
        scores = {match["license"]: match["containment"] for match in row["licenses"]}
        assert scores == brute_force_license_matches(row["text"], notices)
    assert 80 < sum(bool(row["licenses"]) for row in actual) < len(texts) - 30


def test_common_statements_match_only_expected_licenses(corpus):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "# RELEASED UNDER\n# THE MIT LICENSE": ["MIT"],
        "It is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "See the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "All rights reserved. CC BY-SA 3.0": [
            "LicenseRef-all-rights-reserved",
            "CC-BY-SA-3.0",
        ],
        "At MIT a license reserved all their rights.": [],
    }
    actual = values(find_licenses(corpus(list(cases))), "licenses", "doc_id")
    assert [[match["license"] for match in matches] for matches in actual] == list(
        cases.values()
    )


def test_locates_notice_at_end_of_long_text(corpus):
    text = "é😀 " + random_text(0, 200_000) + " (All rights reserved)"
    for row in records(find_licenses(corpus([(None, text), (1, text), (1, text)]))):
        (match,) = row["licenses"]
        assert text[match["start"] : match["end"]] == "All rights reserved"


def test_empty_input_returns_no_rows_and_empty_templates_raise(corpus):
    assert find_licenses(corpus([])).collect() == []
    with pytest.raises(ValueError, match="templates"):
        find_licenses(corpus([]), [])
