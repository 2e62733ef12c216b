"""Query tests on small synthetic tables with hand-computed expected values."""

from __future__ import annotations

from datetime import timedelta
from itertools import count
from math import exp, nan

import pytest

from labellens.operators.results import KINDS
from labellens.queries import corpus, errors, linear, neural, results, thresholds
from tests.awkward import START, write_tables
from tests.brute_force import assign_split
from tests.support import LABELS, assert_same_rows, collect_by_key

RARE_LABELS = ("severe_toxic", "threat", "identity_hate")


def make_comment(comment_id, text, *labels):
    return {"id": comment_id, "comment_text": text} | {
        label: int(label in labels) for label in LABELS
    }


def score(score_id, model, comment_id, *labels, **label_probs):
    true_labels = {f"true_{label}": int(label in labels) for label in LABELS}
    probabilities = {f"prob_{label}": label_probs.get(label, 0.0) for label in LABELS}
    return (
        {"score_id": score_id, "model": model, "id": comment_id}
        | true_labels
        | probabilities
    )


def output(output_id, comment_id, hour, logits):
    produced_at = START + timedelta(hours=hour)
    return {
        "output_id": output_id,
        "model": "n",
        "id": comment_id,
        "produced_at": produced_at,
        "logits": logits,
    }


def make_result_row(result_id, study_id, model, kind, item, **fields):
    return {
        "result_id": result_id,
        "study_id": study_id,
        "model": model,
        "kind": kind,
        "item": item,
    } | fields


TABLES = {
    "labelled_comments": [
        make_comment("a", " red\n fox", "toxic", "threat"),
        make_comment("a", "zebra " * 20, "toxic"),
        make_comment("b", "red " * 16),
        make_comment("c", "Blue fox", "toxic", "threat", "insult"),
        make_comment("d", None, "toxic"),
        make_comment("e", "x", "insult"),
    ],
    "validation_scores": [
        score(1, "baseline", "a", "toxic", "threat", toxic=0.9, threat=0.3),
        score(2, "baseline", "b", toxic=0.5),
        score(3, "baseline", "c", "toxic", toxic=0.4),
        score(4, "m", "a", "toxic", "threat", toxic=0.2, threat=0.1),
        score(5, "m", "a", "toxic", "threat", toxic=0.8, threat=0.2),
        score(6, "m", "b", toxic=0.1),
        score(7, "m", "c", "toxic", toxic=nan),
        score(8, "m", "z", threat=0.7),
    ],
    "tuning_scores": [
        score(1, "baseline", "s", "toxic", "threat", toxic=0.4, threat=0.25),
        score(2, "baseline", "t", toxic=0.2, threat=0.1),
    ],
    "neural_logits": [
        *[output(1, "a", 2, [0, -1, -1, -1, -1, -1])] * 2,
        output(2, "a", 1, [5] * 6),
        output(3, None, 0, [1e30, -1e30, 0, 0, 0, 0]),
        output(4, "b", 0, [1] * 5),
        output(5, "d", 0, [1] * 6),
    ],
    "linear_results": [
        *(
            make_result_row(result_id, 1, "other", kind, "all")
            for result_id, kind in enumerate(KINDS)
        ),
        make_result_row(10, 1, "baseline", "per_label", "threat", recall=0.1),
        make_result_row(11, 1, "baseline", "per_label", "threat", recall=0.2),
        make_result_row(12, 1, "distilbert", "per_label", "threat", recall=0.3),
        make_result_row(
            13, 2, "baseline", "partial_miss", "severe_toxic", partial_miss_rate=0.6
        ),
        make_result_row(
            14, 2, "Baseline", "partial_miss", "threat", partial_miss_rate=0.7
        ),
    ],
    "neural_results": [
        *(
            make_result_row(result_id, 1, "other", kind, "all", run_mode="final")
            for result_id, kind in enumerate(KINDS)
        ),
        make_result_row(
            5, 1, "distilbert", "per_label", "threat", recall=0.4, run_mode="final"
        ),
        make_result_row(
            6, 1, "distilbert", "per_label", "threat", recall=0.5, run_mode="debug"
        ),
        make_result_row(7, 3, "distilbert", "overall", "all", run_mode="debug"),
    ],
}

NULL_METRICS = (None, None, None)
UNTRAINED = [
    ("threshold_tuned", 2, *NULL_METRICS),
    ("class_weight_balanced", 3, *NULL_METRICS),
]
NEURAL_FILES = "neural_overall, neural_per_label, neural_group, neural_partial_miss"

EXPECTED = {
    corpus.label_distribution: [
        ("toxic", 3, 0.6, 1),
        ("threat", 2, 0.4, 2),
        ("insult", 2, 0.4, 3),
        ("severe_toxic", 0, 0.0, 4),
        ("obscene", 0, 0.0, 5),
        ("identity_hate", 0, 0.0, 6),
    ],
    corpus.label_count_summary: [
        ("clean_comments_all_labels_0", 1, 0.2),
        ("toxic_comments_at_least_one_label", 4, 0.8),
        ("single_label_toxic_comments", 2, 0.4),
        ("multi_label_toxic_comments", 2, 0.4),
    ],
    corpus.cooccurrence_matrix: [
        ("toxic", 3, 0, 0, 2, 1, 0),
        ("threat", 2, 0, 0, 2, 1, 0),
        ("insult", 1, 0, 0, 1, 2, 0),
        *(
            (label, 0, 0, 0, 0, 0, 0)
            for label in ("severe_toxic", "obscene", "identity_hate")
        ),
    ],
    errors.label_set_confusion: [
        ("baseline", "toxic, threat", "toxic", 1, 1.0, False),
        ("baseline", "", "toxic", 1, 1.0, False),
        ("baseline", "toxic", "", 1, 1.0, False),
        ("m", "toxic, threat", "", 1, 0.5, False),
        ("m", "toxic, threat", "toxic", 1, 0.5, False),
        ("m", "", "", 1, 0.5, True),
        ("m", "", "threat", 1, 0.5, False),
    ],
    errors.errors_by_text_length: [
        ("baseline", "0-15", 2, 0.0, 0, 2, 0.5),
        ("baseline", "16-31", 1, 0.0, 1, 0, 0.0),
        ("m", "0-15", 2, 0.0, 0, 3, 0.4),
        ("m", "16-31", 1, 1.0, 0, 0, 0.0),
        ("m", "unknown", 1, 0.0, 1, 0, 0.0),
    ],
    errors.errors_against_baseline: [
        ("m", "toxic", 2, 1, 0, 1, 0),
        ("m", "threat", 2, 1, 1, 0, 0),
        *(
            ("m", label, 2, 2, 0, 0, 0)
            for label in LABELS
            if label not in ("toxic", "threat")
        ),
    ],
    errors.shared_errors: [("a", "threat", 2, 0, 2, 0.25)],
    errors.error_terms: [
        ("toxic", "false_negative", 1, "blue", 1, 1, 0.5),
        ("toxic", "false_negative", 2, "blue fox", 1, 1, 0.5),
    ],
    thresholds.apply_thresholds: [
        (1, "baseline", "a", True, 1, 0, 0, 1, 0, 0, 1),
        (2, "baseline", "b", True, 1, 0, 0, 0, 0, 0, 0),
        (3, "baseline", "c", True, 1, 0, 0, 0, 0, 0, 1),
        (4, "m", "a", False, 0, 0, 0, 0, 0, 0, 0),
        (5, "m", "a", False, 1, 0, 0, 0, 0, 0, 0),
        (6, "m", "b", False, 0, 0, 0, 0, 0, 0, 0),
        (8, "m", "z", False, 0, 0, 0, 1, 0, 0, 0),
    ],
    thresholds.tuned_per_label_comparison: [
        ("baseline", "default", "toxic", 0.5, 0.5, 0.5, 0.5, 1, 1),
        ("baseline", "tuned", "toxic", 0.4, 2 / 3, 1.0, 0.8, 1, 0),
        ("baseline", "default", "threat", 0.5, 0.0, 0.0, 0.0, 0, 1),
        ("baseline", "tuned", "threat", 0.25, 1.0, 1.0, 1.0, 0, 0),
        *(
            ("m", variant, "toxic", 0.5, 1.0, 0.5, 2 / 3, 0, 1)
            for variant in ("default", "tuned")
        ),
        *(
            ("m", variant, "threat", 0.5, 0.0, 0.0, 0.0, 1, 2)
            for variant in ("default", "tuned")
        ),
        *(
            (
                model,
                variant,
                label,
                0.01 if (model, variant) == ("baseline", "tuned") else 0.5,
                0.0,
                0.0,
                0.0,
                0,
                0,
            )
            for model in ("baseline", "m")
            for variant in ("default", "tuned")
            for label in LABELS
            if label not in ("toxic", "threat")
        ),
    ],
    thresholds.tuned_group_comparison: [
        ("baseline", "default", "single_label", 1, 0.0, 0.0, 0.0, 1.0),
        ("baseline", "default", "multi_label", 1, 0.0, 0.5, 2 / 3, 1.0),
        ("baseline", "tuned", "single_label", 1, 1.0, 1.0, 1.0, 0.0),
        ("baseline", "tuned", "multi_label", 1, 1.0, 1.0, 1.0, 0.0),
        ("m", "default", "multi_label", 2, 0.0, 0.25, 0.4, 1.0),
        ("m", "tuned", "multi_label", 2, 0.0, 0.25, 0.4, 1.0),
    ],
    thresholds.tuned_partial_miss_comparison: [
        (
            model,
            variant,
            label,
            *((1, missed, float(missed)) if label == "threat" else (0, 0, None)),
        )
        for model, variant, missed in [
            ("baseline", "default", 1),
            ("baseline", "tuned", 0),
            ("m", "default", 1),
            ("m", "tuned", 1),
        ]
        for label in RARE_LABELS
    ],
    neural.alignment_audit: [("n", 6, 1, 1, 1, 1, 1, 1, 3)],
    results.rare_recall_pivot: [
        (1, "baseline", 1, None, None, 0.2),
        *((1, *row) for row in UNTRAINED),
        (1, "distilbert", 4, None, None, 0.4),
    ],
    results.partial_miss_pivot: [
        (2, "baseline", 1, None, 0.6, None),
        *((2, *row) for row in UNTRAINED),
        (2, "distilbert", 4, *NULL_METRICS),
    ],
    results.result_file_check: [
        (1, 8, "", True),
        (
            2,
            1,
            f"linear_overall, linear_per_label, linear_group, {NEURAL_FILES}",
            False,
        ),
        (3, 0, f"{NEURAL_FILES.replace('neural', 'linear')}, {NEURAL_FILES}", False),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tiny_dir) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), tiny_dir, TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_label_pairs_are_ranked_by_count_then_label_order(spark, data_dir):
    ranked = corpus.pairwise_cooccurrence(spark, data_dir).sort("rank").collect()
    assert ranked[:4] == [
        ("toxic + threat", 2, 1),
        ("toxic + insult", 1, 2),
        ("threat + insult", 1, 3),
        ("toxic + severe_toxic", 0, 4),
    ]
    assert ranked[-1] == ("insult + identity_hate", 0, 15)


def test_each_well_formed_output_is_scored_once(spark, data_dir):
    scores = collect_by_key(
        neural.logits_to_scored(spark, data_dir), "output_id", "label"
    )
    assert set(scores) == {
        (output_id, label) for output_id in (1, 2, 3, 5) for label in LABELS
    }
    assert scores[1, "toxic"][2:] == ("n", "a", 0.5, 1)
    assert scores[3, "toxic"][2:] == ("n", None, 1.0, 1)
    assert scores[3, "severe_toxic"][2:] == ("n", None, 0.0, 0)


def test_latest_output_is_joined_to_each_complete_row_by_id(spark, data_dir):
    true_negative, false_negative = (
        (true_label, 0, 1 / (1 + exp(1))) for true_label in (0, 1)
    )
    expected = [
        (
            "n",
            "a",
            1,
            "red fox",
            1,
            1,
            0.5,
            *true_negative * 2,
            *false_negative,
            *true_negative * 2,
        ),
        ("n", "a", 1, " ".join(["zebra"] * 20), 1, 1, 0.5, *true_negative * 5),
    ]
    assert_same_rows(neural.align_predictions(spark, data_dir), expected)


def test_dataset_shapes_and_class_weights_use_correct_splits(spark, tiny_dir, tmp_path):
    inner_train_id, tune_id, validation_id = (
        next(
            comment_id
            for comment_id in map(str, count())
            if split in assign_split(comment_id)
        )
        for split in ("inner_train", "tune", "validation")
    )
    rows = [
        *[make_comment(inner_train_id, "red fox", "toxic")] * 2,
        make_comment(inner_train_id, "red"),
        make_comment(inner_train_id, "grey"),
        make_comment(tune_id, "fox and fox and red"),
        make_comment(validation_id, "fox cub", "threat"),
    ]
    input_dir = write_tables(tmp_path, tiny_dir, {"labelled_comments": rows})
    # "red" reaches min_df=3 in the inner training split; "fox" only does with the tuning row.
    expected_shapes = [
        ("train", 5, 2, 7),
        ("validation", 1, 2, 1),
        ("inner_train", 4, 1, 3),
        ("tune", 1, 1, 1),
    ]
    assert_same_rows(linear.dataset_shape(spark, input_dir), expected_shapes)
    expected_weights = [("toxic", 0, 3, 5 / 6), ("toxic", 1, 2, 1.25)]
    expected_weights += [
        row for label in LABELS[1:] for row in [(label, 0, 5, 0.5), (label, 1, 0, None)]
    ]
    assert_same_rows(linear.balanced_weights(spark, input_dir), expected_weights)
