"""Test training cost: passes over the data and bytes collected to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from labellens import LabelSpec
from labellens.operators.descent import DescentOptimiser
from labellens.operators.features import Tfidf
from labellens.operators.logistic import SolverSettings, fit_classifiers
from labellens.queries import linear
from tests import brute_force
from tests.awkward import write_tables
from tests.support import LABELS, make_df, load_rows


def test_correlated_ngrams_converge_quickly_when_loss_dominates_penalty(spark):
    # Synthetic texts: fixed two-word phrases whose words occasionally appear alone.
    rng, num_phrases = np.random.default_rng(0), 40
    terms = [
        term for n in range(num_phrases) for term in (f"a{n}", f"b{n}", f"a{n} b{n}")
    ]
    phrase_mask = rng.random((30_000, num_phrases)) < 0.15
    word_masks = rng.random((2, *phrase_mask.shape)) < np.geomspace(
        1e-4, 0.05, num_phrases
    )
    term_mask = np.stack([*word_masks, phrase_mask], axis=2).reshape(
        len(phrase_mask), -1
    )
    counts = np.dstack(
        np.array([*word_masks, word_masks.all(axis=0)], float) + phrase_mask
    ).reshape(len(phrase_mask), -1)
    x = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    y = (rng.random(len(x)) < brute_force.sigmoid(x @ rng.normal(size=len(terms)))) * 1
    texts = [" ".join(np.compress(row, terms)) for row in term_mask]
    examples = make_df(
        spark, list(zip(texts, y.tolist())), "comment_text string, true_odd int"
    )

    (model,) = fit_classifiers(
        examples.selectExpr("*", "0 AS true_never"),
        Tfidf(pa.array(terms), np.ones(len(terms))),
        LabelSpec(("odd", "never")),
        settings=SolverSettings(max_passes=20),
    )
    actual = brute_force.sigmoid(x @ model.coefficients[0] + model.intercepts[0])
    expected = brute_force.predict_probabilities(
        x, brute_force.solve_newton_primal(x, y, False)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-3)


@pytest.fixture
def wordy_dir(tiny_dir, tmp_path):
    # Synthetic comments drawn from a 400-word vocabulary.
    rows = [
        {
            "id": str(n),
            "comment_text": " ".join(f"w{(n + offset) % 400}" for offset in range(10)),
            **{label: int(n % divisor == 0) for divisor, label in enumerate(LABELS, 2)},
        }
        for n in range(400)
    ]
    tables = {
        "labelled_comments": rows,
        "neural_results": load_rows(tiny_dir, "neural_results"),
    }
    return write_tables(tmp_path, tiny_dir, tables)


@pytest.fixture
def bytes_per_number(spark, monkeypatch):
    """Return a callable reporting the bytes collected so far per gradient or moment value."""
    byte_counts = []
    value_counts = []
    df_class = type(spark.range(0))
    original_to_arrow = df_class.toArrow
    original_advance = DescentOptimiser.advance

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if table.column_names == ["key", "total"]:
            byte_counts.append(table.nbytes)
        return table

    def spy_advance(optimiser, evaluation):
        value_counts.append(
            evaluation.gradient.size
            + (0 if evaluation.moments is None else evaluation.moments.size)
        )
        original_advance(optimiser, evaluation)

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    monkeypatch.setattr(DescentOptimiser, "advance", spy_advance)
    monkeypatch.setattr("labellens.operators.logistic._MIN_TASK_ENTRIES", 1)
    return lambda: sum(byte_counts) / sum(value_counts)


def test_full_study_collects_four_bytes_per_value(spark, wordy_dir, bytes_per_number):
    assert linear.full_study_run(spark, wordy_dir).count() == 4
    assert 4 <= bytes_per_number() < 5


def test_imbalance_mitigation_collects_four_bytes_per_value(
    spark, wordy_dir, bytes_per_number
):
    assert linear.imbalance_mitigation_run(spark, wordy_dir).count() == 18
    assert 4 <= bytes_per_number() < 5


def test_partial_misses_collect_four_bytes_per_value(
    spark, wordy_dir, bytes_per_number
):
    assert linear.balanced_partial_misses(spark, wordy_dir).count() == 10
    assert 4 <= bytes_per_number() < 5


def test_fit_balanced_collects_four_bytes_per_value(spark, wordy_dir, bytes_per_number):
    linear.fit_balanced(spark, wordy_dir)
    assert 4 <= bytes_per_number() < 5
