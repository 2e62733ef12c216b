"""Test metrics and error reports against hand-calculated values for an eight-row dataset."""

from __future__ import annotations

import pytest

from labellens import LabelSpec
from labellens.operators import comparison, error_texts, errors, metrics, ranking
from labellens.operators.predictions import add_predictions, union_model_scores
from labellens.operators.thresholds import threshold_report
from tests.support import assert_same_rows, make_df, collect_by_key

SPEC = LabelSpec(("toxic", "insult", "threat"), parent="toxic", rare=("threat",))

# Edge cases: `threat` has no positives, some scores tie, and row 4 is exactly at the threshold.
ROWS = [
    (1, 0, 0, 0, 0.1, 0.1, 0.1),
    (2, 0, 0, 0, 0.6, 0.2, 0.1),
    (3, 1, 0, 0, 0.9, 0.1, 0.1),
    (4, 1, 0, 0, 0.5, 0.3, 0.1),
    (5, 1, 1, 0, 0.8, 0.7, 0.1),
    (6, 1, 1, 0, 0.8, 0.3, 0.6),
    (7, 1, 1, 0, 0.2, 0.2, 0.1),
    (8, 0, 1, 0, 0.2, 0.9, 0.1),
]


@pytest.fixture(scope="module")
def scored(spark):
    label_fields = ", ".join(f"{name} int" for name in SPEC.per_label("true"))
    probability_fields = ", ".join(f"{name} double" for name in SPEC.per_label("prob"))
    return make_df(spark, ROWS, f"id int, {label_fields}, {probability_fields}")


@pytest.fixture(scope="module")
def decided(scored):
    return union_model_scores(
        {
            "above": add_predictions(scored, SPEC, strict=True),
            "from": add_predictions(scored, SPEC),
        }
    )


@pytest.fixture(scope="module")
def outcomes(decided):
    return metrics.count_outcomes(decided, SPEC)


def test_confusion_counts(outcomes):
    counts = collect_by_key(metrics.confusion_counts(outcomes, SPEC), "model", "label")
    assert counts["above", "toxic"][2:] == (3, 1, 2, 2)
    assert counts["from", "toxic"][2:] == (4, 1, 1, 2)
    assert counts["from", "insult"][2:] == (2, 0, 2, 4)
    assert counts["from", "threat"][2:] == (0, 1, 0, 7)


def test_per_label_thresholds(scored):
    predictions = add_predictions(
        scored, SPEC, {"toxic": 0.2, "insult": 0.9, "threat": 1}
    )
    positive_counts = predictions.groupBy().sum(*SPEC.per_label("pred"))
    assert_same_rows(positive_counts, [(7, 1, 0)])


def test_overall_metrics(outcomes):
    assert_same_rows(
        metrics.overall_metrics(outcomes, SPEC),
        [
            ("above", 8, 5 / 8, 4 / 9, 2 / 3, 1 / 4, 1 / 2, 7 / 8),
            ("from", 8, 12 / 17, 22 / 45, 20 / 27, 5 / 24, 5 / 8, 1.0),
        ],
    )


def test_true_negative_row_scores_zero_in_samples_average(outcomes):
    report = collect_by_key(
        metrics.classification_report(outcomes, SPEC), "model", "label"
    )
    assert report["above", "samples avg"].f1 == pytest.approx(7 / 16)
    assert report["from", "samples avg"].f1 == pytest.approx(9 / 16)


def test_group_performance(outcomes):
    assert_same_rows(
        metrics.group_performance(outcomes, SPEC)
        .filter("model = 'above'")
        .drop("model"),
        [
            ("clean_comments", 2, 1 / 2, None, None, 0.0),
            ("single_label_comments", 3, 2 / 3, 2 / 3, 4 / 5, 1 / 3),
            ("multi_label_comments", 3, 1 / 3, 1 / 2, 3 / 5, 2 / 3),
        ],
    )


def test_partial_misses_and_cooccurrence_errors(outcomes):
    strict_outcomes = outcomes.filter("model = 'above'")
    assert_same_rows(
        errors.partial_misses(strict_outcomes, SPEC, by=()),
        [("insult", False, 3, 2, 1, 1 / 2), ("threat", True, 0, 0, 0, None)],
    )
    assert_same_rows(
        errors.cooccurrence_errors(strict_outcomes, SPEC),
        [("above", "toxic", "insult", 3, 1 / 3, 2 / 3, 1 / 3, 1)],
    )


def test_partial_misses_require_parent_label(outcomes):
    with pytest.raises(ValueError, match="parent"):
        errors.partial_misses(outcomes, LabelSpec(SPEC.labels))


def test_representative_errors_are_ranked_by_confidence(decided):
    examples = error_texts.representative_errors(decided, SPEC)
    false_negatives = examples.filter(
        "label = 'toxic' AND error_type = 'false_negative'"
    )
    assert_same_rows(
        false_negatives.select("model", "rank", "id"),
        [("above", 1, 7), ("above", 2, 4), ("from", 1, 7)],
    )


def test_macro_auc_is_null_when_any_label_auc_is_undefined(scored):
    auc = ranking.roc_auc(scored, SPEC, by=(), pooled=True)
    assert_same_rows(
        auc.select("label", "roc_auc"),
        [("toxic", 5 / 6), ("insult", 7 / 8), ("threat", None), ("micro", 49 / 54)],
    )
    assert_same_rows(ranking.auc_averages(auc, by=()), [(49 / 54, None)])


def test_best_thresholds(scored):
    report = threshold_report(scored, SPEC, by=()).select(
        "label", "selected_threshold", "tuned_f1"
    )
    assert_same_rows(
        report, [("toxic", 0.2, 5 / 6), ("insult", 0.2, 4 / 5), ("threat", 0.1, 0.0)]
    )


def test_known_models_rank_before_unknown_models(spark):
    names = ["baseline", "distilbert", "Baseline", "a"]
    ranked = comparison.rank_models(
        make_df(spark, [(name,) for name in names[::-1]], "model string")
    )
    assert_same_rows(ranked, zip(names, range(1, 5)))


def test_error_reports_support_many_labels(spark):
    spec = LabelSpec(tuple(f"label{index}" for index in range(36)))
    column_exprs = [
        expr
        for index, label in enumerate(spec.labels)
        for expr in (f"int(id > {index}) AS true_{label}", f"id * 0D AS prob_{label}")
    ]
    predictions = add_predictions(
        spark.range(37).selectExpr("id", "'silent' AS model", *column_exprs), spec
    )
    assert error_texts.representative_errors(predictions, spec, k=1).count() == 36
    pair_errors = errors.cooccurrence_errors(
        metrics.count_outcomes(predictions, spec), spec
    )
    assert_same_rows(
        pair_errors.select(
            "label_a", "label_b", "true_cooccurrence_count", "both_labels_missed_rate"
        ),
        [(a, b, 36 - spec.labels.index(b), 1.0) for a, b in spec.pairs],
    )
