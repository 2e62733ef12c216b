"""Test ROC AUC and threshold search against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from labellens import LabelSpec
from labellens.operators import ranking
from labellens.operators.score_counts import (
    explode_label_scores,
    cumulative_confusion_counts,
)
from labellens.operators.thresholds import threshold_report
from labellens.queries import evaluation, thresholds
from tests import brute_force
from tests.support import LABELS, assert_same_rows, make_df, collect_by_key, load_rows

SPEC = LabelSpec(("a", "b"))
SCHEMA = "true_a int, prob_a double, true_b int, prob_b double"


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_scores_by_model_and_label(
    data_dir: str, table: str
) -> dict[tuple[str, str], np.ndarray]:
    """Return true labels and scores per (model, label), skipping rows with an invalid score."""
    groups: dict[tuple[str, str], list] = {}
    for row in load_rows(data_dir, table):
        scores = [row[f"prob_{label}"] for label in LABELS]
        if all(score is not None and 0 <= score <= 1 for score in scores):
            for label, score in zip(LABELS, scores):
                groups.setdefault((row["model"], label), []).append(
                    (row[f"true_{label}"], score)
                )
    return {key: np.array(pairs).T for key, pairs in groups.items()}


def test_approx_auc_is_within_error_bound_even_for_clustered_scores(spark, data_dir):
    groups = load_scores_by_model_and_label(data_dir, "validation_scores")
    for model, _ in list(groups):
        groups[model, "micro"] = np.hstack([groups[model, label] for label in LABELS])
    actual = collect_by_key(
        evaluation.approx_roc_auc(spark, data_dir), "model", "label"
    )
    assert set(actual) == set(groups)
    for key, (y, scores) in groups.items():
        row, negative_count = actual[key], sum(y == 0)
        assert (row.positive_count, row.negative_count) == (y.sum(), negative_count)
        error_bound = 0.005 + 1 / max(negative_count, 1)
        assert row.roc_auc == pytest.approx(brute_force.auc(y, scores), abs=error_bound)


def test_approx_best_thresholds_are_within_f1_error_bound(spark, data_dir):
    groups = load_scores_by_model_and_label(data_dir, "tuning_scores")
    actual = collect_by_key(
        thresholds.approx_best_thresholds(spark, data_dir), "model", "label"
    )
    assert set(actual) == set(groups)
    for key, (y, scores) in groups.items():
        row = actual[key]
        best_f1 = max(
            brute_force.f1(y, scores >= threshold)
            for threshold in np.clip([*scores, 1], 0.01, 0.99)
        )
        assert (row.row_count, row.positive_count) == (len(y), y.sum())
        assert 0.01 <= row.selected_threshold <= 0.99
        assert row.f1 == pytest.approx(
            brute_force.f1(y, scores >= row.selected_threshold)
        )
        assert row.f1 >= best_f1 - 0.005 - 1 / max(y.sum(), 1)


@pytest.mark.parametrize(
    ("truth", "scores", "threshold", "f1"),
    [
        ([1, 0, 0, 1], [0.2, 0.4, 0.6, 0.8], 0.2, 2 / 3),
        ([1, 0, 0, 1], [0.3001, 0.3002, 0.3003, 0.3004], 0.3001, 2 / 3),
        ([0, 1, 0, 0, 1], [0.3001, 0.3002, 0.3003, 0.3004, 0.8], 0.3002, 2 / 3),
        ([0, 1], [0.001, 0.005], 0.01, 0.0),
        ([0, 1], [0.995, 0.999], 0.99, 2 / 3),
        ([0, 1, 1], [-0.0, 0.0, 5e-324], 0.01, 0.0),
    ],
    ids=[
        "tie",
        "tie in one bin",
        "tie across bins",
        "clipped up",
        "clipped down",
        "zeros",
    ],
)
def test_selects_lowest_optimal_threshold_before_clipping(
    spark, truth, scores, threshold, f1
):
    scored = make_df(spark, zip(truth, scores, truth, scores), SCHEMA)
    report = threshold_report(scored, SPEC, by=()).select(
        "selected_threshold", "tuned_f1"
    )
    assert_same_rows(report, [(threshold, f1)] * 2)


@pytest.mark.parametrize(
    "window_rows", [100_000, 10], ids=["whole bins", "banded bins"]
)
def test_threshold_search_is_exact_for_dense_bins(spark, monkeypatch, window_rows):
    monkeypatch.setattr("labellens.operators.thresholds._MAX_WINDOW_ROWS", window_rows)
    rng = np.random.default_rng(1)
    y = (rng.random((2, 6_000)) < 0.3).astype(int)
    scores = brute_force.sigmoid((y + rng.normal(size=y.shape)) * [[0.1], [1]])
    scores[1] = scores[1].round(3)
    scored = make_df(
        spark,
        zip(*(column.tolist() for column in (y[0], scores[0], y[1], scores[1]))),
        SCHEMA,
    )
    report = collect_by_key(threshold_report(scored, SPEC, by=()), "label")
    auc = collect_by_key(ranking.roc_auc(scored, SPEC, by=()), "label")
    for label, y_true, y_score in zip(SPEC.labels, y, scores):
        assert report[label].selected_threshold == brute_force.best_threshold(
            y_true, y_score
        )
        assert auc[label].roc_auc == pytest.approx(
            brute_force.auc(y_true, y_score), abs=1e-12
        )


@pytest.mark.parametrize(
    "edges", [[], [-1.0], [0.0, 0.5], [0.1, 0.25, 0.3, 0.9, 1.0, 7.0]]
)
def test_cumulative_counts_are_independent_of_band_edges(spark, edges):
    rng = np.random.default_rng(2)
    y = rng.integers(2, size=200)
    scores = rng.integers(11, size=200) / 10
    scored = make_df(
        spark, [(a, b, a, b) for a, b in zip(y.tolist(), scores.tolist())], SCHEMA
    )
    actual = cumulative_confusion_counts(
        explode_label_scores(scored, SPEC, ()), ["label_index"], edges
    )
    expected = [
        (
            label_index,
            threshold,
            int(sum(y[scores >= threshold])),
            int(sum(1 - y[scores >= threshold])),
            int(sum(y[scores < threshold])),
        )
        for label_index in (0, 1)
        for threshold in set(scores.tolist())
    ]
    assert_same_rows(actual, expected)


def test_auc_is_invariant_to_strictly_increasing_score_transform(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(2, size=300).tolist()
    scores = rng.integers(-20, 20, size=300).tolist()
    scored = make_df(
        spark, [(a, float(b), a, 2.0**b) for a, b in zip(y, scores)], SCHEMA
    )
    first, second = ranking.roc_auc(scored.repartition(7), SPEC, by=()).collect()
    assert first.roc_auc == second.roc_auc


def test_many_small_models_with_boundary_scores_match_brute_force(spark):
    rng = np.random.default_rng(4)
    boundaries = np.array([0.0, 0.005, 0.01, 0.3, 0.5, 0.99, 0.995, 1.0])
    values = np.clip(
        boundaries[:, None] + [-1e-5, -1e-16, 0, 1e-16, 1e-5], 0, 1
    ).ravel()
    models = {}
    for model_id in range(400):
        size = rng.integers(1, 25)
        model_values = rng.choice(values, rng.integers(1, 12))
        models[str(model_id)] = rng.integers(2, size=size), rng.choice(
            model_values, size
        )
    rows = [
        (model, y_true, score, 1 - y_true, score)
        for model, (y, scores) in models.items()
        for y_true, score in zip(y.tolist(), scores.tolist())
    ]
    scored = make_df(spark, rows, f"model string, {SCHEMA}")
    report = collect_by_key(threshold_report(scored, SPEC), "model", "label")
    auc = collect_by_key(ranking.roc_auc(scored, SPEC, pooled=True), "model", "label")
    for model, (y, scores) in models.items():
        row = report[model, "a"]
        best_threshold = brute_force.best_threshold(y, scores)
        assert row.selected_threshold == best_threshold
        assert row.tuned_f1 == brute_force.f1(y, scores >= best_threshold)
        assert row.default_f1 == brute_force.f1(y, scores >= 0.5)
        assert auc[model, "a"].roc_auc == pytest.approx(brute_force.auc(y, scores))
        assert auc[model, "micro"].roc_auc == 0.5
