"""Test the Kneser-Ney and suffix-tree models against recursive reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log, log10
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from labellens.llm import suffix_tree
from labellens.llm.kneser_ney import discounts, fit_kneser_ney
from labellens.llm.suffix_tree import TreeSettings, score_texts
from labellens.llm.words import spaced_words
from labellens.sources.workspace import workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_zipf_words,
    make_documents,
    add_dirty_data,
    words_of,
)
from tests.support import assert_same_rows, session_settings

START, END = "start mark", "end mark"


def extract_ngrams(text, context_size, lower=False):
    tokens = [*[START] * context_size, *words_of(text, lower), END]
    return [
        (tuple(tokens[i - context_size : i]), tokens[i])
        for i in range(context_size, len(tokens))
    ]


def generate_phrase_texts(seed, count):
    """Generate texts that mix fixed phrases with random words, so longer contexts are predictive."""
    rng = Random(seed)
    phrases = [generate_zipf_words(rng, 5, 12) for _ in range(6)]
    parts = (
        rng.choice(phrases) + generate_zipf_words(rng, rng.randrange(9), 400)
        for _ in range(count * 5)
    )
    return [
        " ".join(word for _ in range(5) for word in next(parts)) for _ in range(count)
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order - 1)
        )
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for context_size in reversed(range(order)):
            for (context, word), count in counts.items():
                self.followers[context][word] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[context_size] = (
                0,
                *discounts([counts_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            counts = Counter((context[1:], word) for context, word in counts)

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discount = self.discounts[len(context)]
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discount[min(counts[word], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 1, 1]) == discounts([100, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [1, 3])
def test_kneser_ney_scores_match_reference(spark, order):
    texts = [*generate_phrase_texts(1, 120), *EDGE_CASE_TEXTS]
    reference = ReferenceKneserNey(texts[:80], order)
    context = extract_ngrams(texts[0], order - 1)[4][0]
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) == pytest.approx(1)
    expected = [
        (
            doc_id,
            len(ngrams),
            sum(log(reference.probability(*ngram)) for ngram in ngrams),
        )
        for doc_id, ngrams in enumerate(
            extract_ngrams(text, order - 1) for text in texts
        )
    ]
    docs = make_documents(spark, texts)
    with workspace(spark) as work:
        training_df = docs.filter("doc_id < 80").selectExpr("1 AS label", "text")
        assert_same_rows(
            fit_kneser_ney(training_df, spaced_words, order, work).score(docs), expected
        )


class ReferenceContextTree:
    def __init__(self, texts, settings):
        self.followers = defaultdict(Counter)
        self.discount = settings.discount
        for text in texts:
            for context, word in extract_ngrams(text, settings.max_depth, lower=True):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.root = self.followers[()]
        min_count = max(settings.min_share * self.root.total(), 2)
        self.states = {
            context[start:]
            for context, counts in self.followers.items()
            if context
            and counts.total() >= min_count
            and self.divergence(context) >= settings.min_divergence
            for start in range(len(context))
        }

    def probability(self, context, word, held_out_count=0):
        if not context:
            return (self.root[word] - held_out_count + 1) / (
                self.root.total() - held_out_count + len(self.root) + 1
            )
        counts = self.followers[context] - Counter({word: held_out_count})
        backoff = (
            self.discount
            * len(counts)
            * self.probability(context[1:], word, held_out_count)
        )
        return (max(counts[word] - self.discount, 0) + backoff) / counts.total()

    def divergence(self, context):
        counts = self.followers[context]
        gains = (
            n
            * log(self.probability(context, w, 1) / self.probability(context[1:], w, 1))
            for w, n in counts.items()
        )
        return sum(gains) / counts.total()

    def longest_state(self, context):
        return (
            context
            if context in self.states or not context
            else self.longest_state(context[1:])
        )


def test_each_token_is_scored_in_its_longest_retained_context(spark):
    texts = [*generate_phrase_texts(2, 150), "W1 w2", *EDGE_CASE_TEXTS]
    settings = TreeSettings(min_share=0.002)
    tree = ReferenceContextTree(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], settings
    )
    assert {len(state) for state in tree.states} == {1, 2, 3}
    expected = [
        (
            doc_id,
            len(ngrams),
            sum(word in tree.root for _, word in ngrams),
            tree.root.total(),
            sum(log10(tree.probability((), word)) for _, word in ngrams),
            sum(
                log10(tree.probability(tree.longest_state(context), word))
                for context, word in ngrams
            ),
        )
        for doc_id, ngrams in enumerate(
            extract_ngrams(text, 3, lower=True) for text in texts
        )
    ]
    docs = make_documents(spark, texts)
    is_training = expr("doc_id % 4 != 0")
    actual = sorted(score_texts(docs, is_training, settings).collect())
    assert_same_rows(actual, expected)
    assert sum(row.score for row in actual[::4]) > 0.9 * sum(
        row.base_score for row in actual[::4]
    )

    conf_overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, conf_overrides):
        assert (
            sorted(score_texts(add_dirty_data(docs), is_training, settings).collect())
            == actual
        )


@pytest.mark.parametrize(("depth", "per_pass"), [(1, 10**6), (3, 300_000)])
def test_context_seen_twice_is_a_candidate_in_large_corpus(
    spark, monkeypatch, depth, per_pass
):
    monkeypatch.setattr(
        "labellens.llm.suffix_tree._BYTES_PER_PASS", per_pass, raising=False
    )
    # The rare phrase is synthetic: it occurs twice in the training set and once in the held-out set.
    texts = [
        *["amber kettle sings softly"] * 3,
        *generate_phrase_texts(3, 1500),
        *EDGE_CASE_TEXTS,
    ]
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    tree = ReferenceContextTree(
        training_texts, TreeSettings(max_depth=depth, min_share=1e-6)
    )
    assert tree.root.total() > 50_000 and ("kettle",) in tree.states
    expected = [
        (
            doc_id,
            sum(
                log10(tree.probability(tree.longest_state(c), word))
                for c, word in ngrams
            ),
        )
        for doc_id, ngrams in enumerate(
            extract_ngrams(text, depth, lower=True) for text in texts[:200]
        )
    ]
    scores_df = score_texts(
        make_documents(spark, texts), expr("doc_id % 4 != 0"), TreeSettings(depth)
    )
    assert_same_rows(
        scores_df.filter("doc_id < 200").select("doc_id", "score"), expected
    )


def test_shared_entries_are_looked_up_once_across_passes(spark, monkeypatch):
    scans, map_blocks = [], suffix_tree.map_blocks

    def map_blocks_spy(*args):
        scans.append(args)
        return map_blocks(*args)

    monkeypatch.setattr(suffix_tree, "map_blocks", map_blocks_spy)
    monkeypatch.setattr(suffix_tree, "_BYTES_PER_PASS", 1)
    monkeypatch.setattr(suffix_tree, "MAX_SHARED_ENTRIES", 20)
    texts = [*generate_phrase_texts(4, 300), *EDGE_CASE_TEXTS]
    tree = ReferenceContextTree(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], TreeSettings()
    )
    expected = [
        (
            doc_id,
            sum(word in tree.root for _, word in ngrams),
            sum(log10(tree.probability((), word)) for _, word in ngrams),
            sum(
                log10(tree.probability(tree.longest_state(c), word))
                for c, word in ngrams
            ),
        )
        for doc_id, ngrams in enumerate(
            extract_ngrams(text, 3, lower=True) for text in texts
        )
    ]
    scores_df = score_texts(make_documents(spark, texts), expr("doc_id % 4 != 0"))
    assert_same_rows(
        scores_df.select("doc_id", "n_known", "base_score", "score"), expected
    )
    assert len(scans) == 2 + suffix_tree._MAX_PASSES


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_texts(make_documents(spark, ["a b", None]), lit(False))
    assert_same_rows(scores_df, [(0, 3, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0)])
