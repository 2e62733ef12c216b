"""Test repeated span detection against a brute-force count of all sliding windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from labellens.llm.repeats import remove_spans, find_repeated_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_zipf_words,
    make_documents,
    add_dirty_data,
    words_of,
)
from tests.support import collect_by_key


def find_repeated_word_positions(texts, window):
    occurrences = [
        (doc_id, start, tuple(words[start : start + window]))
        for doc_id, words in enumerate(map(words_of, texts))
        for start in range(len(words) - window + 1)
    ]
    counts = Counter(ngram for *_, ngram in occurrences)
    return {
        (doc_id, start + offset)
        for doc_id, start, ngram in occurrences
        if counts[ngram] > 1
        for offset in range(window)
    }


@pytest.mark.parametrize(("window", "k"), [(9, 2), (9, 5), (9, 9), (35, None)])
def test_spans_match_brute_force_on_corpus_with_shared_phrases(
    spark, monkeypatch, window, k
):
    monkeypatch.setattr("labellens.llm.exchange.TEXT_BYTES_PER_SHARD", 5000)
    rng = Random(window + (k or 0))
    phrases = [
        generate_zipf_words(rng, rng.randrange(1, window + 9), 6) for _ in range(25)
    ]
    texts = [
        " ".join(sum(rng.choices(phrases, k=rng.randrange(7)), [])) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "z " * window,
        "y " * (window + 1),
        "p q " * window,
        " ".join(generate_zipf_words(rng, 30_000)),
    ]
    spans = find_repeated_spans(make_documents(spark, texts), window, k).collect()
    actual = [
        (doc_id, position)
        for doc_id, start, end in spans
        for position in range(start, end)
    ]
    assert sorted(actual) == sorted(find_repeated_word_positions(texts, window))
    assert not {(doc_id, start) for doc_id, start, _ in spans} & {
        (doc_id, end) for doc_id, _, end in spans
    }


def test_window_covered_by_partial_matches_from_different_documents_is_not_a_repeat(
    spark,
):
    texts = ["a b c d e f g h", "x a b c d e f y", "z c d e f g h w"]
    assert (
        find_repeated_spans(make_documents(spark, texts), window=7, k=3).collect() == []
    )


def test_remove_spans_preserves_whitespace_and_other_columns(spark):
    texts = [
        "Title\n\nsame old story\nEnd.\n",
        "same\told  story",
        " untouched\n",
        "Same old story",
        None,
    ]
    docs = add_dirty_data(make_documents(spark, texts))
    deduplicated_df = remove_spans(
        docs, find_repeated_spans(docs, window=3), count_as="n_removed"
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_removed",
    ]
    rows = [row for _, row in sorted(collect_by_key(deduplicated_df, "doc_id").items())]
    assert [row.text for row in rows] == ["Title\n\nEnd.\n", "", *texts[2:]]
    assert [row.n_removed for row in rows] == [3, 3, 0, 0, 0]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"clash"}


def test_rejects_k_larger_than_window(spark):
    with pytest.raises(ValueError, match="no more than a window"):
        find_repeated_spans(make_documents(spark, []), window=5, k=6)
