"""Test model selection against the exact solution for each hyperparameter candidate."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from labellens import TOXIC_COMMENTS, cli
from labellens.plans.selection import Candidate, run_model_selection
from labellens.queries import linear
from labellens.queries.inputs import corpus
from tests import brute_force
from tests.support import collect_by_key, load_rows, read_report

# (max n-gram length, lowercase, max document frequency, inverse regularisation strength C)
CANDIDATE_SETTINGS = {
    "baseline": (2, True, 0.95, 1),
    "unigram": (1, True, 0.5, 1),
    "cased_trigram": (3, False, 0.95, 1),
    "weak_penalty": (2, True, 0.95, 4),
}


def test_candidate_metrics_match_reference_solver(spark, tiny_dir):
    dataset = brute_force.Corpus.of(
        load_rows(tiny_dir, "labelled_comments"), TOXIC_COMMENTS.required
    )
    train = dataset.part("inner_train")
    actual = collect_by_key(
        linear.model_selection_run(spark, tiny_dir), "candidate", "split"
    )
    best_candidate = max(
        CANDIDATE_SETTINGS, key=lambda name: actual[name, "tune"].micro_f1
    )
    assert len(actual) == 8
    for name, (max_ngram, lowercase, max_df, c) in CANDIDATE_SETTINGS.items():
        extract_terms = partial(
            brute_force.terms_of, longest=max_ngram, lower=lowercase
        )
        idf = brute_force.fit_idf(train.inputs, max_df=max_df, split=extract_terms)
        to_tfidf = partial(brute_force.tfidf_matrix, idf=idf, split=extract_terms)
        label_params = [
            brute_force.solve_newton_dual(to_tfidf(train.inputs), y, c=c)
            for y in train.truth.T
        ]
        for split in ("tune", "validation"):
            split_data = dataset.part(split)
            y_pred = np.column_stack(
                [
                    brute_force.predict_probabilities(to_tfidf(split_data.inputs), p)
                    > 0.5
                    for p in label_params
                ]
            )
            y_true = split_data.truth == 1
            tp, fp, fn = (
                int(mask.sum())
                for mask in (y_true & y_pred, ~y_true & y_pred, y_true & ~y_pred)
            )
            expected_metrics = (
                len(idf),
                len(split_data.ids),
                tp + fn,
                tp,
                fp,
                fn,
                2 * tp / max(2 * tp + fp + fn, 1),
            )
            assert actual[name, split][2:] == (
                *expected_metrics,
                name == best_candidate,
            )


def test_cli_selects_first_best_candidate_on_tie(spark, small_dir, tmp_path):
    argv = [
        "select",
        "--corpus",
        f"{small_dir}/labelled_comments.parquet",
        "--output",
        str(tmp_path),
    ]
    for candidate in (
        "timid --c 0.01",
        "words --c 30 --ngram-range 1 1",
        "again --c 30 --ngram-range 1 1",
    ):
        argv += ["--candidate", candidate]
    cli.run_command(spark, cli.parse_args(argv))
    report = read_report(tmp_path, "model_selection")
    assert [row["candidate"] for row in report if row["is_selected"] == "true"] == [
        "words"
    ] * 2
    assert (
        load_rows(f"{tmp_path}/models/words", "saved_settings")[0]["solver"]["c"] == 30
    )


@pytest.mark.parametrize("names", [[], ["twin", "twin"], ["../outside"]])
def test_rejects_missing_duplicate_or_unsafe_candidate_names(
    spark, tiny_dir, tmp_path, names
):
    with pytest.raises(ValueError, match="name"):
        candidates = [Candidate(name) for name in names]
        run_model_selection(
            corpus(spark, tiny_dir), candidates, str(tmp_path), TOXIC_COMMENTS
        )
