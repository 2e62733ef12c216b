"""Test term extraction, vocabulary fitting and TF-IDF weights against hand-computed values."""

from __future__ import annotations

from math import log, sqrt

import pytest

from labellens.operators.features import Tfidf, tfidf_transform
from labellens.operators.vocabulary import TermSettings, fit_vocabulary, with_terms
from labellens.queries import linear, linear_sql
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_by_key

TEXTS = [
    "The red fox, a red FOX!",
    "the red fox",
    "the red a fox dog",
    "the dog",
    "the dog x",
    "the",
]


def make_documents(spark, texts=TEXTS):
    return make_df(spark, [(text,) for text in texts], "comment_text string")


@pytest.mark.parametrize(
    ("text", "settings", "terms"),
    [
        ("Red, a fox", TermSettings(), ["red", "fox", "red fox"]),
        ("a ! b", TermSettings(), []),
        ("ne\N{COMBINING ACUTE ACCENT}e_1", TermSettings(), ["ne", "e_1", "ne e_1"]),
        ("Aa Bb", TermSettings(ngram_range=(1, 1), lowercase=False), ["Aa", "Bb"]),
        ("aa bb\ncc", TermSettings(ngram_range=(2, 3)), ["aa bb", "bb cc", "aa bb cc"]),
        ("aa", TermSettings(ngram_range=(2, 3)), []),
    ],
)
def test_term_extraction(spark, text, settings, terms):
    assert with_terms(make_documents(spark, [text]), settings).first().terms == terms


def test_vocabulary_filters_terms_by_document_frequency(spark):
    idf = log(7 / 4) + 1
    term_counts = {"dog": 3, "fox": 4, "red": 4, "red fox": 4, "the red": 3}
    expected = [
        (term, index, 3, tf, idf)
        for index, (term, tf) in enumerate(term_counts.items())
    ]
    assert_same_rows(fit_vocabulary(make_documents(spark)), expected)


def test_max_features_ranks_by_total_count_then_term(spark):
    vocabulary_df = fit_vocabulary(make_documents(spark), TermSettings(max_features=4))
    assert_same_rows(
        vocabulary_df.select("term"), [("dog",), ("fox",), ("red",), ("red fox",)]
    )


def test_large_vocabulary_is_capped_at_max_features(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vocabulary_df = linear.fit_vocabulary(spark, data_dir)
    assert vocabulary_df.count() == 50_000
    assert_matches_sql(vocabulary_df, linear_sql.VOCABULARY, data_dir)


@pytest.mark.parametrize("texts", [["one", "two", "three"], ["same"] * 5, [""] * 5])
def test_empty_vocabulary_raises(spark, texts):
    with pytest.raises(ValueError, match="vocabulary"):
        fit_vocabulary(make_documents(spark, texts))


def test_max_df_is_inclusive(spark):
    assert fit_vocabulary(make_documents(spark, ["kept"] * 19 + [""])).first().df == 19


def test_tfidf_weights_are_l2_normalized(spark):
    tfidf = Tfidf.from_vocabulary(fit_vocabulary(make_documents(spark)))
    vectors = collect_by_key(
        tfidf_transform(make_documents(spark), tfidf), "comment_text"
    )
    term_counts = {"fox": 2, "red": 2, "red fox": 2, "the red": 1}
    expected = {term: count / sqrt(13) for term, count in term_counts.items()}
    assert dict(vectors[TEXTS[0]].weights) == pytest.approx(expected)
    assert [weight for _, weight in vectors[TEXTS[2]].weights] == pytest.approx(
        [1 / sqrt(5)] * 5
    )
    assert vectors["the"].weights == []


def test_tfidf_transform_respects_term_settings(spark):
    settings = TermSettings(ngram_range=(2, 3), lowercase=False, min_df=1, max_df=1.0)
    documents_df = make_documents(
        spark, ["Aa bb cc", "", "cc", "Aa", "bb cc Aa"]
    ).coalesce(1)
    tfidf = Tfidf.from_vocabulary(fit_vocabulary(documents_df, settings), settings)
    for row in tfidf_transform(with_terms(documents_df, settings), tfidf).collect():
        assert sorted(term for term, _ in row.weights) == sorted(row.terms)
