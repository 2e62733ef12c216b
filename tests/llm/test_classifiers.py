"""Accuracy tests for the quality filter and toxicity scoring on unlabelled documents.

All texts are synthetic, with nonsense words as placeholders for abusive language.
"""

from __future__ import annotations

from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import lit

from labellens.llm.quality import QualitySettings, classify_quality
from labellens.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_zipf_words,
    make_documents,
    add_dirty_data,
)
from tests.support import make_df, collect_by_key

VOCABULARIES = {"plain": 30, "rich": 1000, None: 100}


def test_per_language_thresholds_reject_low_quality_text(spark):
    rng, rows = Random(1), []
    for lang, vocab_size in VOCABULARIES.items():
        rows += [
            (" ".join(generate_zipf_words(rng, 80, vocab_size, str(lang))), lang)
            for _ in range(300)
        ]
    clean_count = len(rows)
    rows += [(text.replace(" ", "$$$ "), lang) for text, lang in rows[::30]]
    rows += [(None, "plain"), (" ", "rich"), ("x " * 50_000, "other")]
    rows += [(rows[300][0] + " and", "plain"), (rows[0][0], "other")]
    docs_df = make_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    trusted_df = docs_df.filter(f"doc_id < {clean_count} AND doc_id % 3 != 0")
    settings = QualitySettings(order=2, min_documents=20)
    results = collect_by_key(
        classify_quality(add_dirty_data(docs_df), add_dirty_data(trusted_df), settings),
        "doc_id",
    )

    assert sorted(results) == list(range(len(rows)))
    assert results[0].threshold < results[600].threshold < results[300].threshold
    for start_id in (0, 300, 600):
        assert (
            sum(results[doc_id].kept for doc_id in range(start_id, start_id + 300, 3))
            >= 93
        )
    assert [results[doc_id].kept for doc_id in range(clean_count, len(rows))] == [
        False
    ] * 34 + [True]
    assert all(
        row.kept == (row.n_words > 0 and row.perplexity <= row.threshold)
        for row in results.values()
    )


def test_threshold_is_quantile_of_held_out_trusted_documents(spark):
    rng = Random(2)
    docs_df = make_documents(
        spark, [" ".join(generate_zipf_words(rng, 50)) for _ in range(200)]
    ).withColumn("lang", lit("xx"))
    results = classify_quality(
        docs_df, docs_df, QualitySettings(quantile=0.8)
    ).collect()
    # A trigram model nearly memorises its training texts, so high perplexity marks held-out ones.
    holdout_perplexities = sorted(
        row.perplexity for row in results if row.perplexity > 60
    )
    assert 80 < len(holdout_perplexities) < 120
    assert (
        1
        <= results[0].threshold
        / holdout_perplexities[ceil(0.8 * len(holdout_perplexities)) - 1]
        < 1.0011
    )


def test_keeps_all_non_blank_texts_without_trusted_documents(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn("lang", lit("xx"))
    results = sorted(classify_quality(docs_df, docs_df.limit(0)).collect())
    assert [(row.threshold, row.kept) for row in results] == [(None, False)] * 3 + [
        (None, True)
    ] * 3


def test_detects_toxicity_in_unseen_contexts_and_spellings(spark):
    rng, texts = Random(3), []
    for doc_id in range(800):
        words = generate_zipf_words(rng, rng.randrange(40, 200), 20_000)
        for position in rng.sample(
            range(len(words)), len(words) // 30 * (doc_id % 5 == 0)
        ):
            words[position] = f"grawlix{rng.randrange(5)}"
        texts.append(" ".join(words))
    texts += ["GRAWLIX1!! never### seen%%%", texts[701] * 400, *EDGE_CASE_TEXTS]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels_df = make_df(
        spark,
        [*label_rows, (0, 0), (1, 0), (2, None), (None, 1), (9999, 1)],
        "doc_id long, toxic int",
    )
    results = collect_by_key(
        score_toxicity(add_dirty_data(make_documents(spark, texts)), labels_df),
        "doc_id",
    )

    assert sorted(results) == list(range(len(texts)))
    assert all(0 <= row.score <= 1 for row in results.values())
    assert [i for i in range(600, len(texts)) if results[i].score >= 0.3] == list(
        range(600, 801, 5)
    )
    assert results[802][1:] == results[803][1:]
    sorted_by_ratio = sorted(
        results.values(),
        key=lambda row: row.toxic_log_likelihood - row.ordinary_log_likelihood,
    )
    assert [row.score for row in sorted_by_ratio] == pytest.approx(
        sorted(row.score for row in sorted_by_ratio)
    )


def test_detects_toxic_phrase_made_of_non_toxic_words(spark):
    rng = Random(4)
    suffixes = ["blip blop and", "blop and blip"]
    texts = [
        " ".join([*generate_zipf_words(rng, 20, 50), suffixes[doc_id % 2]])
        for doc_id in range(300)
    ]
    docs_df = make_documents(spark, texts)
    labels_df = docs_df.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 2 = 0) AS toxic"
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in score_toxicity(docs_df, labels_df).collect()
    )


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([(3, 0), (4, 0)], 1 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, share
):
    scores_df = score_toxicity(
        make_documents(spark, EDGE_CASE_TEXTS),
        make_df(spark, marks, "doc_id long, toxic int"),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [share] * len(EDGE_CASE_TEXTS)
    )
