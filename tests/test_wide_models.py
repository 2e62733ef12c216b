"""Test that high-dimensional models converge while collecting little data to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from labellens import LabelSpec
from labellens.operators.descent import DescentOptimiser, ObjectiveEvaluation
from labellens.operators.features import Tfidf
from labellens.operators.logistic import SolverSettings, fit_classifiers
from labellens.operators.partials import to_scaled_float16, sum_partials, to_float64
from tests import brute_force
from tests.support import make_df, get_physical_plan, session_settings

SPEC = LabelSpec(("odd", "never"))


def make_examples(spark, term_mask: np.ndarray, y: np.ndarray):
    # Synthetic texts: row i contains word j if ``term_mask[i, j]`` is true.
    texts = [" ".join(f"w{n}" for n in np.flatnonzero(row)) for row in term_mask]
    df = make_df(
        spark, list(zip(texts, y.tolist())), "comment_text string, true_odd int"
    )
    return df.selectExpr("*", "0 AS true_never")


def make_numbered_tfidf(vocab_size: int) -> Tfidf:
    return Tfidf(pa.array([f"w{n}" for n in range(vocab_size)]), np.ones(vocab_size))


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.mark.parametrize("scale", [0, 1e-200, 1e-9, 1, 1e9, 1e200])
def test_scaled_float16_preserves_three_significant_digits(scale):
    values = scale * np.array([-1 + 1e-12, 1 / 3, 0, 1e-4, -1e-8])
    assert to_scaled_float16(values).itemsize == 2
    np.testing.assert_allclose(
        to_float64(to_scaled_float16(values)), values, rtol=2**-11
    )


def test_rejected_step_requests_high_precision_gradient():
    optimiser = DescentOptimiser(np.zeros(2), np.zeros((0, 1)), 1e-9)
    precision_flags = []
    for loss in (1.0, 2.0):
        optimiser.advance(ObjectiveEvaluation(loss, np.ones(2), np.zeros(0), 1.0, None))
        precision_flags.append(optimiser.wants_precision)
    assert precision_flags == [False, True]


def test_wide_model_converges_with_two_gradient_bytes_per_term(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vocab_size = 5_000
    byte_counts = []
    term_mask = rng.random((300, 30)) < 0.2
    y = (rng.random(300) < 0.2) * 1

    def spy_sum_partials(*args):
        totals = sum_partials(*args)
        byte_counts.append(sum(total.nbytes for total in totals.values()))
        return totals

    monkeypatch.setattr("labellens.operators.logistic.sum_partials", spy_sum_partials)
    monkeypatch.setattr("labellens.operators.logistic._MIN_TASK_ENTRIES", 1)
    examples = make_examples(spark, term_mask, y).repartition(8)
    settings = SolverSettings(tolerance=1e-15)
    (model,) = fit_classifiers(
        examples, make_numbered_tfidf(vocab_size), SPEC, [True], settings
    )
    assert np.median(byte_counts) < 2.01 * vocab_size
    params = np.append(model.coefficients[0, :30], model.intercepts[0])
    np.testing.assert_allclose(
        params,
        brute_force.solve_newton_dual(l2_normalize_rows(term_mask), y, True),
        atol=1e-5,
    )


def test_nearly_separable_classes_converge_within_pass_limit(spark):
    rng = np.random.default_rng(0)
    num_rows = 1_000
    vocab_size = 3_000
    term_mask = rng.random((num_rows, vocab_size)) < np.geomspace(0.5, 15, num_rows)[
        :, None
    ] / range(1, vocab_size + 1)
    x = l2_normalize_rows(term_mask)
    y = (rng.random(num_rows) < 0.05) * 1
    examples = make_examples(spark, term_mask, y)
    settings = SolverSettings(c=1_000, max_passes=82)
    (model,) = fit_classifiers(
        examples.coalesce(1), make_numbered_tfidf(vocab_size), SPEC, [True], settings
    )
    actual = brute_force.sigmoid(x @ model.coefficients[0] + model.intercepts[0])
    expected = brute_force.predict_probabilities(
        x, brute_force.solve_newton_dual(x, y, True, settings.c)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-3)


@pytest.mark.parametrize(("partitions", "two_levels"), [(8, False), (33, True)])
def test_tree_aggregation_depth_depends_on_task_count(
    spark, monkeypatch, partitions, two_levels
):
    plans, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow
    rng = np.random.default_rng(0)

    def spy_to_arrow(df):
        plans.append(get_physical_plan(df))
        return original_to_arrow(df)

    examples = make_examples(spark, rng.random((300, 30)) < 0.2, np.arange(300) % 2)
    examples = examples.repartition(partitions)
    settings = SolverSettings(tolerance=0.05)
    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    monkeypatch.setattr("labellens.operators.logistic._MIN_TASK_ENTRIES", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        fit_classifiers(examples, make_numbered_tfidf(30), SPEC, [True], settings)
    assert {plan.count("Exchange hashpartitioning(key") for plan in plans} == {
        1 + two_levels
    }
