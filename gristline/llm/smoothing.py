"""Smoothing, quantisation and shard assignment for the trigram model.

**Smoothing.** A context h is interpolated with its lower-order context h', down to add-one unigrams:
``P(w | h) = (c(hw) + s(h) P(w | h')) / (c(h) + s(h))``. As in Witten-Bell smoothing, s(h) is the
number of distinct words that may follow h. It is estimated by Heaps' law from the count of the
rarest word in h, so any task can compute it locally. No n-gram is pruned.

**One value per n-gram.** A context's backoff weight ``s(h) / (c(h) + s(h))`` is charged to the
token that completes the context rather than to the next one (Heafield, Koehn and Lavie, 2012). A
text's total score is unchanged, but each token needs only the value of its longest matching n-gram.
Apart from word counts, that value depends only on n-grams that end in the same bigram.

**Sharding.** Trigrams are therefore partitioned by their last two words, which spreads even the most
frequent word evenly. Trigrams ending in a hot pair, whose count is available to every task, are
partitioned by all three words.

Trigrams are passed as three arrays in reverse order: the word, the previous word, and the one
before that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gristline.llm.elias_fano import Trie
from gristline.llm.hashing import GOLDEN, FingerprintTable, mix_bits
from gristline.llm.lexicon import END, Frequencies
from gristline.llm.ragged import cache_sized_slices, parent_indices, run_offsets

# Heaps' law: n tokens contain about ``factor * n ** power`` distinct words.
HEAPS_FACTOR, HEAPS_POWER = 2.0, 0.8

# Log10 values are quantised to 12 bits, in steps of 0.01 from -28. The maximum error is 0.005.
VALUE_BITS = 12
VALUE_STEP = 0.01
LEAST_VALUE = -28


def hash_pairs(word: np.ndarray, prev: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each pair of ids."""
    return mix_bits(word.astype(np.uint64) * GOLDEN + prev.astype(np.uint64))


def _prior_strength(counts: np.ndarray) -> np.ndarray:
    return HEAPS_FACTOR * np.maximum(counts, 1) ** HEAPS_POWER


def _backoff_weight(count: np.ndarray, strength: np.ndarray) -> np.ndarray:
    return strength / (count + strength)


def _quantise(values: np.ndarray) -> np.ndarray:
    levels = np.rint((np.log10(values) - LEAST_VALUE) / VALUE_STEP)
    return np.clip(levels, 0, 2**VALUE_BITS - 1).astype(np.int64)


class Smoothing:
    """Computes n-gram values and shard hashes from the word and hot-pair counts all tasks share."""

    def __init__(
        self, summary: tuple, hot_pairs: np.ndarray, hot_counts: np.ndarray
    ) -> None:
        self._words = Frequencies(*summary)
        # Most pairs aren't hot, and a low load factor lets most of those lookups end in one probe.
        self._hot = FingerprintTable.with_room(len(hot_pairs) + 2**10, np.int64)
        self._hot.put(hot_pairs.view(np.uint64), hot_counts)

    def shard_hashes(self, trigrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the hash that assigns each trigram to a shard."""
        result = np.empty(len(trigrams[0]), np.uint64)
        for chunk in cache_sized_slices(len(result)):
            word, prev, prev2 = (ids[chunk] for ids in trigrams)
            hashes = hash_pairs(word, prev)
            hot = np.flatnonzero(self._hot.get(hashes) > 0)
            hashes[hot] = hash_pairs(hashes[hot], prev2[hot])
            result[chunk] = hashes
        return result

    def encode_shard(self, trigram_counts: np.ndarray) -> np.ndarray:
        """Encode a trie of quantised values from sorted, distinct trigrams and their counts."""
        word, prev, prev2, n_trigram = trigram_counts
        pair_offsets = run_offsets(word, prev)
        pair_indices = parent_indices(np.diff(pair_offsets))
        pair_starts = pair_offsets[:-1]
        hot_counts = self._hot.get(hash_pairs(word[pair_starts], prev[pair_starts]))
        n_pair = np.maximum(np.add.reduceat(n_trigram, pair_starts), hot_counts)
        bigram, weight, prev_strength = self._bigrams(
            word[pair_starts], prev[pair_starts], n_pair
        )
        strength = np.minimum(
            _prior_strength(self._words.count(prev2)), prev_strength[pair_indices]
        )
        trigram = bigram[pair_indices] + weight[pair_indices] * n_trigram / strength
        values = [_quantise(bigram)[pair_indices], _quantise(trigram)]
        return Trie.encode([word, prev, prev2], values, VALUE_BITS)

    def values(self, shard: Trie | None, trigrams: Sequence[np.ndarray]) -> np.ndarray:
        """Look up the quantised value of each trigram's longest matching suffix, given its shard."""
        values = shard.deepest(trigrams) if shard else np.full(len(trigrams[0]), -1)
        misses = np.flatnonzero(values < 0)
        word = trigrams[0][misses]
        prev = trigrams[1][misses]
        # The end token has the same count as the start-of-text context, so it is charged that backoff.
        n_word = self._words.count(word)
        unigram = self._words.chance(n_word) * _backoff_weight(
            n_word, _prior_strength(n_word)
        )
        values[misses] = _quantise(unigram)
        # A hot pair is missing from a shard if none of its trigrams were assigned to that shard.
        n_pair = self._hot.get(hash_pairs(word, prev))
        hot = np.flatnonzero(n_pair)
        values[misses[hot]] = _quantise(
            self._bigrams(word[hot], prev[hot], n_pair[hot])[0]
        )
        return values

    def _bigrams(
        self, word: np.ndarray, prev: np.ndarray, n_pair: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bigram's value, the weight of a trigram ending in it, and s(h) for ``prev``."""
        n_word = self._words.count(word)
        n_prev = self._words.count(prev)
        word_strength = _prior_strength(n_word)
        prev_strength = _prior_strength(n_prev)
        pair_backoff = _backoff_weight(n_pair, np.minimum(word_strength, prev_strength))
        total_backoff = _backoff_weight(n_word, word_strength) * np.where(
            word == END, 1, pair_backoff
        )
        value = (n_pair / prev_strength + self._words.chance(n_word)) * total_backoff
        # The first word of a text has only the start-of-text marker as its context.
        weight = np.where(
            prev == END, 0, total_backoff / _backoff_weight(n_prev, prev_strength)
        )
        return value, weight, prev_strength
