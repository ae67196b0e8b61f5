"""Test the trigram model against a dictionary-based implementation of the smoothing formula."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gristline.llm.language_model import (
    TrigramModel,
    _merge_trigram_counts,
    _pack_by_shard,
    _unpack_payloads,
)
from gristline.llm.lexicon import Lexicon
from gristline.llm.smoothing import HEAPS_FACTOR, HEAPS_POWER, VALUE_STEP
from gristline.llm.tasks import make_record_batch
from tests.llm.conftest import EDGE_CASE_TEXTS, random_text
from tests.support import NO_BROADCASTS, assert_same_rows, records, settings

END_TOKEN = b""


class ReferenceModel:
    def __init__(self, texts):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.grams[*context[start:], word] += 1
                    self.contexts[context[start:]] += 1
        self.words = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    @staticmethod
    def events(text):
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        return [
            (tuple(tokens[max(0, i - 2) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def chance(self, context, word):
        if not context:
            return (self.grams[word,] + 1) / (self.contexts[()] + len(self.words) + 1)
        prior_weight = (
            HEAPS_FACTOR * max(1, min(self.grams[w,] for w in context)) ** HEAPS_POWER
        )
        smoothed = self.grams[*context, word] + prior_weight * self.chance(
            context[1:], word
        )
        return smoothed / (self.contexts[context] + prior_weight)


def phrased(seed):
    """Generate text from recurring phrases so that words depend on their preceding context."""
    rng = random.Random(seed)
    return (
        " ".join(random_text(rng.randrange(40), 4, 60) for _ in range(10))
        + f" Rare{seed}"
    )


ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            random_text(0, 30_000),
            *map(phrased, range(120)),
        ]
    ),
    *[(31, phrased(12))] * 2,
    (None, phrased(500)),
]


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(map(phrased, range(30)))
    for context, _ in [
        *reference.events(phrased(3)),
        *reference.events("unknown ba words"),
    ]:
        total = sum(
            reference.chance(context, word) for word in [*reference.words, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_scores_match_reference_and_reloaded_model(spark, corpus, out):
    documents = corpus(ROWS)
    model, scores = TrigramModel.fit_and_score(
        documents, col("doc_id") % 4 != 1, out, 2_000
    )
    reference = ReferenceModel(text for i, text in ROWS if i is not None and i % 4 != 1)
    assert model.n_tokens == reference.contexts[()] and model.n_shards > 15

    actual = records(scores)
    assert Counter(row["doc_id"] for row in actual) == Counter(i for i, _ in ROWS)
    for row in actual:
        events = reference.events(dict(ROWS)[row["doc_id"]])
        assert row["n_tokens"] == len(events)
        assert row["n_known"] == sum(reference.grams[word,] > 0 for _, word in events)
        unigram_score = sum(
            math.log10(reference.chance((), word)) for _, word in events
        )
        assert row["unigram_score"] == pytest.approx(unigram_score)
        exact_score = sum(math.log10(reference.chance(*event)) for event in events)
        assert abs(row["score"] - exact_score) <= len(events) * VALUE_STEP / 2

    held_out = [row for row in actual if not row["learned"] and row["n_tokens"] == 42]
    assert len(held_out) > 25 and all(
        row["score"] > row["unigram_score"] for row in held_out
    )
    assert_same_rows(
        TrigramModel.load(spark, out).score(documents), scores.drop("learned")
    )


def test_scores_are_independent_of_shard_count(corpus, tmp_path):
    documents = corpus(ROWS[19:60])
    model_dir = tmp_path / "a model"
    baseline = TrigramModel.fit(documents)
    sharded = TrigramModel.fit(documents, str(model_dir), 5)
    sizes = [path.stat().st_size for path in model_dir.rglob("*.trie")]
    assert len(sizes) == sharded.n_shards and 0 in sizes
    assert_same_rows(
        baseline.score(corpus(ROWS[50:])), sharded.score(corpus(ROWS[50:]))
    )


def test_hot_bigram_does_not_skew_shards(corpus, tmp_path):
    texts = [
        " ".join(f"w{doc_id}_{i} of the" for i in range(50)) for doc_id in range(400)
    ]
    TrigramModel.fit(corpus(texts), str(tmp_path), 3_000)
    sizes = sorted(path.stat().st_size for path in tmp_path.rglob("*.trie"))
    assert len(sizes) > 15 and sizes[-1] < 1.5 * sizes[0]


@pytest.mark.parametrize("large", [2**31 - 1, 2**31, 2**40])
def test_large_ids_and_counts_merge_without_overflow(large):
    rows = np.array([[large, 2, 3, large], [1, large, large, 4], [large, 2, 3, large]])
    part, _ = _unpack_payloads(
        make_record_batch(_pack_by_shard(list(rows.T), np.zeros(3, np.int32)))
    )
    assert _merge_trigram_counts([part, part]).T.tolist() == [
        [1, large, large, 8],
        [large, 2, 3, 4 * large],
    ]


def test_rare_word_ids_are_resolved_by_join(spark, corpus, out):
    texts = corpus(ROWS).select(col("doc_id").alias("label"), "text")
    lexicon = Lexicon.count(texts.filter("label % 2 = 0"), out)
    with settings(spark, NO_BROADCASTS):
        joined = lexicon.encode(texts, n_common=7)
    assert_same_rows(joined.drop("row"), lexicon.encode(texts).drop("row"))


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_empty_training_set_yields_zero_scores(corpus, texts):
    model, scores = TrigramModel.fit_and_score(corpus(texts), lit(False))
    assert model.n_tokens == 0
    actual = scores.select("n_known", "unigram_score", "score").collect()
    assert list(map(tuple, actual)) == [(0, 0, 0)] * len(texts)
