"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from labellens.llm import jaccard
from labellens.llm.jaccard import (
    JaccardSettings,
    choose_prefix_match_count,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_zipf_words,
    make_documents,
    find_connected_components,
    add_dirty_data,
    words_of,
)
from tests.support import assert_same_rows


def make_shingles(text, width):
    words = words_of(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets, settings):
    pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = [(a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs if x and y]
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection >= settings.ratio * union
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts by repeatedly making small edits to an earlier cluster member."""
    rng, texts = Random(seed), []
    for length in (3, 6, 12, 25, 60, 60, 150, 400):
        cluster = [generate_zipf_words(rng, length, 40)]
        for _ in range(25):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(2 + length // 30)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randrange(3)] = generate_zipf_words(
                    rng, rng.randrange(3), 40
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Ä", "ä"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(4, 0.85, max_matches=1),
        JaccardSettings(1, 0.6),
        JaccardSettings(2, 1),
    ],
    ids=str,
)
def test_groups_and_pairs_match_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(jaccard, "PROBES_PER_TASK", 5)
    texts = generate_near_duplicates(settings.width)
    docs_df = make_documents(spark, texts)
    shingle_sets = [make_shingles(text, settings.width) for text in texts]
    edges = all_links(shingle_sets, settings)
    component_ids = find_connected_components(
        range(len(shingle_sets)), [edge[:2] for edge in edges]
    )
    assert_same_rows(
        find_similar_groups(docs_df, settings),
        [
            (i, len(shingles), component_ids[i])
            for i, shingles in enumerate(shingle_sets)
        ],
    )

    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(docs_df, settings)
    assert_same_rows(members_df, enumerate(canonical_ids))
    assert_same_rows(
        pairs_df,
        [
            (a, b, similarity)
            for a, b, similarity in edges
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_similarity_threshold_is_inclusive_with_dirty_data(spark):
    def make_sequential_text(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    texts = [
        make_sequential_text("a", 20),
        make_sequential_text("a", 17),
        make_sequential_text("b", 20),
        make_sequential_text("b", 16),
        None,
    ]
    texts += [make_sequential_text("c", 40_000), make_sequential_text("c", 34_000)]
    groups_df = find_similar_groups(
        add_dirty_data(make_documents(spark, texts)), JaccardSettings(1, 0.85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_prefix_extends_over_short_posting_lists_and_stops_before_long_ones():
    settings = JaccardSettings(threshold=0.8)
    assert (
        choose_prefix_match_count(np.array([2] * 90), settings) == settings.max_matches
    )
    assert choose_prefix_match_count(np.array([2] * 13 + [5000] * 77), settings) == 3
    assert choose_prefix_match_count(np.array([7]), settings) == 1
