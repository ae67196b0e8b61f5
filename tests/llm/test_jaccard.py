"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gristline.llm.components import find_component_roots
from gristline.llm.crowds import OUTLIER_GROUP, classify_by_bounds
from gristline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_clusters,
)
from tests.llm.conftest import EDGE_CASE_TEXTS, preserves_extra_columns, random_text
from tests.support import NO_BROADCASTS, records, settings


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows():
    chain_words = random_text(3, 400).split()
    long_text = random_text(4, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(100 + n, 60) for n in range(20)),
        *(apply_random_edits(random_text(1, 200), n, n % 5) for n in range(120)),
        *[random_text(2, 80), apply_random_edits(random_text(1, 200), 1, 1)] * 20,
        *(
            random_text(9, 300) + " " + apply_random_edits(random_text(n % 2, 90), n, 1)
            for n in range(70)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(290, 0, -8)),
        *(random_text(5, 70) + " " + random_text(200 + n, 15) for n in range(30)),
        # A template, plus pages that are near-duplicates of it but not of each other.
        random_text(10, 104),
        *(random_text(10, 104) + " " + random_text(300 + n, 16) for n in range(90)),
        *(long_text, apply_random_edits(long_text, 0, 100)),
        # Threshold boundary: a text with ten shingles, then prefixes sharing eight and seven.
        *(" ".join(random_text(6, 14).split()[:n]) for n in (14, 12, 11)),
        random_text(2, 80).upper(),
    ]
    duplicate_id_rows = [(20, texts[20]), (20, texts[20]), (21, random_text(7, 30))]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, random_text(2, 80)),
        (None, random_text(8, 30)),
    ]


def brute_force_clusters(rows, shingle_size=5):
    """Return each row's (id, cluster id, link count), and the row indices in each row's cluster."""
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
        }
        for w in words
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            n_links.update([a, b])
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], cluster_ids[i], n_links[i]) for i, row in enumerate(rows)
    ], clusters


@pytest.mark.parametrize("part_sets", [1_024, 20])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, part_sets):
    rows = make_near_duplicate_rows()
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    with settings(
        spark, {**NO_BROADCASTS, **small_batch_conf} if part_sets == 20 else {}
    ):
        actual = find_similarity_clusters(
            corpus(rows), SimilarityConfig(part_sets=part_sets)
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows)[0])


@pytest.mark.parametrize("part_sets", [1_024, 20])
def test_drop_near_duplicates_keeps_one_row_per_cluster(corpus, part_sets):
    rows = make_near_duplicate_rows()
    expected, clusters = brute_force_clusters(rows)
    deduplicated = records(
        drop_near_duplicates(corpus(rows), SimilarityConfig(part_sets=part_sets))
    )
    expected_ids = Counter(
        expected[first_index][1] for first_index in set(map(min, clusters))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == expected_ids
    assert {(row["doc_id"], row["text"]) for row in deduplicated} <= set(rows)
    assert preserves_extra_columns(deduplicated)


@pytest.mark.parametrize("count_links, n_core", [(True, 9), (False, 11)])
def test_classify_by_bounds_separates_core_outlier_and_isolated_sets(
    table, count_links, n_core
):
    def make_variant(node, n_edits):
        return (
            node,
            7,
            [*range(n_edits, 100), *range(-100 * node - n_edits, -100 * node)],
        )

    sets = [
        make_variant(node, n)
        for node, n in enumerate([0] + [5] * 7 + [8, 9, 11, 12, 20, 21])
    ]
    classified_df = classify_by_bounds(
        table("node int, crowd long, shingles array<long>", sets), 0.8, count_links
    )
    assert sorted(classified_df.collect()) == [
        *((node, 7, False) for node in range(n_core)),
        *((node, OUTLIER_GROUP, False) for node in (11, 12)),
        (13, None, True),
    ]


@pytest.mark.parametrize("n_compared", [5, 40, 205])
def test_pairs_are_pruned_when_posterior_is_below_tolerance(n_compared):
    def compute_posterior(n_matches):
        grid = np.linspace(0, 1, 200_001)
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = SimilarityConfig(tolerance=1e-3).matches_needed(n_compared)
    assert compute_posterior(min_matches - 1) < 1e-3 <= compute_posterior(min_matches)


def test_finds_connected_components_of_shuffled_chains(table):
    nodes = random.Random(0).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    roots_df = find_component_roots(
        table("a long, b long", [*edges, *edges[:5], (7, 7)])
    )
    assert sorted(map(tuple, roots_df.collect())) == sorted(expected)


def test_empty_corpus_returns_no_rows(corpus):
    assert find_similarity_clusters(corpus([])).collect() == []
