"""Test the trained linear models against reference solutions from Newton's method."""

from __future__ import annotations

import numpy as np
import pytest

from labellens import TOXIC_COMMENTS, LabelSpec
from labellens.operators.descent import (
    ConvergenceError,
    DescentOptimiser,
    ObjectiveEvaluation,
)
from labellens.operators.features import Embedding
from labellens.operators.logistic import SolverSettings, fit_classifiers
from labellens.operators.partials import sum_partials
from labellens.operators.scoring import LinearModel, score
from labellens.operators.vocabulary import TermSettings
from labellens.plans import training
from labellens.queries import linear, neural
from labellens.queries.inputs import load_text_corpus
from labellens.sources.models import load_text_model
from labellens.sources.tables import read_table
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import Corpus
from tests.support import (
    LABELS,
    assert_confusion_counts_feasible,
    assert_same_rows,
    make_df,
    collect_by_key,
    load_rows,
)

# Maximum absolute difference between a predicted probability and the reference solution's.
PROBABILITY_TOLERANCE = 0.002


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_corpus(data_dir: str) -> Corpus:
    return Corpus.of(load_rows(data_dir, "labelled_comments"), TOXIC_COMMENTS.required)


@pytest.mark.parametrize("balanced", [False, True])
def test_coefficients_minimise_the_objective(spark, data_dir, balanced):
    train = load_reference_corpus(data_dir).part("train")
    idf = brute_force.fit_idf(train.inputs)
    x = brute_force.tfidf_matrix(train.inputs, idf)
    query = linear.fit_balanced if balanced else linear.fit_one_vs_rest
    actual = collect_by_key(query(spark, data_dir), "label", "term")
    assert len(actual) == len(LABELS) * (len(idf) + 1)
    for label, y in zip(LABELS, train.truth.T):
        params = np.array(
            [actual[label, term].coefficient for term in [*idf, "<intercept>"]]
        )
        if len(set(y)) == 1:
            assert params.tolist() == [0.0] * len(idf) + [None]
            continue
        min_loss = brute_force.compute_objective(
            x, y, balanced, brute_force.solve_newton_dual(x, y, balanced)
        )
        assert brute_force.compute_objective(x, y, balanced, params) == pytest.approx(
            min_loss, rel=1e-5
        )


def test_validation_probabilities_match_reference(spark, data_dir):
    corpus = load_reference_corpus(data_dir)
    validation = corpus.part("validation")
    rows = linear.validation_probabilities(spark, data_dir).collect()
    for model, balanced in [("baseline", False), ("class_weight_balanced", True)]:
        model_rows = [row for row in rows if row.model == model]
        assert_same_rows(
            [
                (row.id, row.comment_text, *(row[f"true_{name}"] for name in LABELS))
                for row in model_rows
            ],
            [
                (key, " ".join(text.split()), *y_true)
                for key, text, y_true in zip(
                    validation.ids, validation.inputs, validation.truth.tolist()
                )
            ],
        )
        texts = [row.comment_text for row in model_rows]
        expected = brute_force.predict_text_probabilities(
            corpus.part("train"), texts, balanced
        )
        actual = np.array(
            [[row[f"prob_{label}"] for label in LABELS] for row in model_rows]
        )
        assert np.abs(actual - expected).max() < PROBABILITY_TOLERANCE
        assert [[row[f"pred_{label}"] for label in LABELS] for row in model_rows] == (
            actual > 0.5
        ).tolist()


def test_thresholds_are_tuned_on_the_inner_split(spark, data_dir):
    corpus = load_reference_corpus(data_dir)
    tune = corpus.part("tune")
    expected_probs = brute_force.predict_text_probabilities(
        corpus.part("inner_train"), tune.inputs
    )
    report = collect_by_key(linear.fit_threshold_tuned(spark, data_dir), "label")
    for label, y, scores in zip(LABELS, tune.truth.T, expected_probs.T):
        row = report[label]
        best_threshold = brute_force.best_threshold(y, scores)
        assert (row.tune_count, row.positive_count) == (len(y), y.sum())
        assert row.selected_threshold == pytest.approx(
            best_threshold, abs=PROBABILITY_TOLERANCE
        )
        assert row.tuned_f1 == pytest.approx(
            brute_force.f1(y, scores >= best_threshold)
        )
        assert row.default_f1 == pytest.approx(brute_force.f1(y, scores >= 0.5))


def test_balanced_model_partial_misses(spark, data_dir):
    corpus = load_reference_corpus(data_dir)
    actual = collect_by_key(
        linear.balanced_partial_misses(spark, data_dir), "split", "specific_label"
    )
    assert len(actual) == 10
    for split in ("train", "validation"):
        subset = corpus.part(split)
        y_pred = (
            brute_force.predict_text_probabilities(
                corpus.part("train"), subset.inputs, True
            )
            >= 0.5
        )
        for index, label in enumerate(LABELS[1:], 1):
            has_both = (subset.truth[:, 0] & subset.truth[:, index]) == 1
            parent_detected = has_both & y_pred[:, 0]
            counts = [
                mask.sum()
                for mask in (
                    has_both,
                    parent_detected,
                    parent_detected & ~y_pred[:, index],
                )
            ]
            rate = counts[2] / counts[1] if counts[1] else None
            assert actual[split, label][2:] == (*counts, rate)


def assert_scorecard(
    actual_df, train: Corpus, validation: Corpus, expected_probs: np.ndarray, labels
) -> None:
    scorecard = collect_by_key(actual_df, "label")
    assert set(scorecard) == set(labels)
    for label, y, scores in zip(labels, validation.truth.T, expected_probs.T):
        row = scorecard[label]
        assert (
            row.train_count,
            row.validation_count,
            row.support,
        ) == (len(train.ids), len(y), y.sum())
        assert_confusion_counts_feasible(row, y, scores, 0.5, PROBABILITY_TOLERANCE)
        assert row.roc_auc == pytest.approx(brute_force.auc(y, scores), abs=0.002)


def test_baseline_on_corpus_with_different_schema(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(small_dir, "documents")}
    rated_docs = [
        {**row, "text": texts.get(row["doc_id"])}
        for row in load_rows(small_dir, "labels")
    ]
    corpus = Corpus.of(rated_docs, linear.RATED_DOCUMENTS.required)
    train = corpus.part("train")
    validation = corpus.part("validation")
    expected_probs = brute_force.predict_text_probabilities(train, validation.inputs)
    actual_df = linear.other_corpus_baseline(spark, small_dir)
    assert_scorecard(
        actual_df, train, validation, expected_probs, linear.RATED_DOCUMENTS.labels
    )


def test_classifier_head_on_frozen_embeddings(spark, small_dir):
    embeddings = {
        row["id"]: row["embedding"]
        for row in load_rows(small_dir, "comment_embeddings")
        if len(row["embedding"] or []) == 32
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    comments = load_rows(small_dir, "labelled_comments")
    joined = [
        {**row, "x": embeddings.get(row["id"])}
        for row in comments
        if None not in row.values()
    ]
    corpus = Corpus.of(joined, ["id", "x", *LABELS])
    train = corpus.part("train")
    validation = corpus.part("validation")
    label_params = [
        brute_force.solve_newton_dual(np.array(train.inputs), y) for y in train.truth.T
    ]
    expected_probs = np.column_stack(
        [
            brute_force.predict_probabilities(np.array(validation.inputs), p)
            for p in label_params
        ]
    )
    assert_scorecard(
        neural.fit_encoder_head(spark, small_dir),
        train,
        validation,
        expected_probs,
        LABELS,
    )


def test_validation_rows_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    rows = load_rows(tiny_dir, "labelled_comments")
    for row in rows:
        if brute_force.assign_split(row["id"])[0] == "validation":
            row |= {"comment_text": "leak leak lo dan", **dict.fromkeys(LABELS, 1)}
    modified_dir = write_tables(tmp_path, tiny_dir, {"labelled_comments": rows})
    before, after = (
        training.train_with_imbalance_mitigation(
            training.split_examples(
                read_table(spark, input_dir, "labelled_comments"), TOXIC_COMMENTS
            ),
            TOXIC_COMMENTS,
        )
        for input_dir in (tiny_dir, modified_dir)
    )
    assert before.tfidf.terms == after.tfidf.terms
    for name, model in before.models.items():
        np.testing.assert_allclose(
            model.coefficients, after.models[name].coefficients, atol=1e-9
        )
        np.testing.assert_allclose(
            model.thresholds, after.models[name].thresholds, atol=1e-9
        )


def test_constant_labels_and_empty_splits(spark, tiny_dir, tmp_path):
    rows = [
        {**row, "threat": 0, "insult": 1}
        for row in load_rows(tiny_dir, "labelled_comments")
        if brute_force.assign_split(row["id"])[1] == "inner_train"
    ]
    input_dir = write_tables(tmp_path, tiny_dir, {"labelled_comments": rows})
    constant_label_rows = (
        linear.fit_balanced(spark, input_dir)
        .filter("label IN ('threat', 'insult')")
        .collect()
    )
    assert {
        (row.term == "<intercept>", row.coefficient) for row in constant_label_rows
    } == {
        (True, None),
        (False, 0.0),
    }
    thresholds_df = linear.fit_threshold_tuned(spark, input_dir)
    assert_same_rows(
        thresholds_df, [(label, 0, 0, 0.5, *[0.0] * 6) for label in LABELS]
    )
    misses = collect_by_key(
        linear.balanced_partial_misses(spark, input_dir), "split", "specific_label"
    )
    assert misses["validation", "insult"][2:] == (0, 0, 0, None)
    assert misses["train", "insult"].partial_miss_rate == 0
    assert [
        row.validation_count for row in linear.baseline_run(spark, input_dir).collect()
    ] == [0] * 6
    assert [
        row.support
        for row in linear.imbalance_mitigation_run(spark, input_dir).collect()
    ] == [0] * 18


def test_heavily_duplicated_text_does_not_degrade_convergence_or_accuracy(
    spark, tiny_dir, tmp_path
):
    rows = load_rows(tiny_dir, "labelled_comments")
    duplicates = [{**row, "comment_text": rows[0]["comment_text"]} for row in rows * 4]
    input_dir = write_tables(
        tmp_path, tiny_dir, {"labelled_comments": rows + duplicates}
    )
    comments = read_table(spark, input_dir, "labelled_comments").repartition(3)
    settings = training.TrainingSettings(solver=SolverSettings(max_passes=15))
    examples = training.split_examples(comments, TOXIC_COMMENTS)
    trained = training.train_models(examples, TOXIC_COMMENTS, settings=settings)
    scored = trained.score_validation().collect()
    texts = [row.comment_text for row in scored]
    expected = brute_force.predict_text_probabilities(
        load_reference_corpus(input_dir).part("train"), texts
    )
    actual = [[row[f"prob_{label}"] for label in LABELS] for row in scored]
    assert np.abs(actual - expected).max() < PROBABILITY_TOLERANCE


@pytest.mark.parametrize("balanced", [False, True])
def test_default_stopping_criterion_is_accurate_on_large_dataset(
    spark, data_root, balanced
):
    data_dir = str(data_root / "sf0.1")
    term_settings = TermSettings(max_features=400)
    train = load_reference_corpus(data_dir).part("train")
    assert len(train.ids) > 15_000
    x = brute_force.tfidf_matrix(train.inputs, brute_force.fit_idf(train.inputs, 400))
    examples = training.split_examples(
        load_text_corpus(spark, data_dir), TOXIC_COMMENTS
    )
    name = "class_weight_balanced" if balanced else "baseline"
    settings = training.TrainingSettings(terms=term_settings)
    model = training.train_models(examples, TOXIC_COMMENTS, [name], settings).models[
        name
    ]
    for y, weights, intercept in zip(
        train.truth.T, model.coefficients, model.intercepts
    ):
        expected = brute_force.predict_probabilities(
            x, brute_force.solve_newton_primal(x, y, balanced)
        )
        assert (
            np.abs(brute_force.sigmoid(x @ weights + intercept) - expected).max()
            < PROBABILITY_TOLERANCE
        )


def test_optimiser_raises_when_loss_does_not_decrease():
    optimiser = DescentOptimiser(np.zeros(2), np.zeros((0, 1)), 1e-9)
    gradient = np.ones(2)
    optimiser.advance(ObjectiveEvaluation(1.0, gradient, np.zeros(0), 1.0, None))
    with pytest.raises(ConvergenceError, match="lowers the loss"):
        for _ in range(50):
            optimiser.advance(
                ObjectiveEvaluation(2.0, gradient, np.zeros(0), 1.0, None)
            )


class TestDenseRows:
    spec = LabelSpec(("noisy", "separable", "never", "always"))

    @pytest.fixture
    def data(self, spark):
        rng = np.random.default_rng(3)
        x = (
            rng.random((300, 8))
            * (rng.random((300, 8)) < 0.5)
            * [1, 1, 30, 0.01, 1, 1, 1, 0]
        )
        noisy = rng.random(300) < brute_force.sigmoid(4 * x[:, 0] - 3)
        y = np.column_stack([noisy, x[:, 1] > 0.5, np.zeros(300), np.ones(300)]).astype(
            int
        )
        schema = ", ".join(
            ["embedding array<double>", *(f"true_{n} int" for n in self.spec.labels)]
        )
        rows = [(vector, *y_true) for vector, y_true in zip(x.tolist(), y.tolist())]
        return x, y, make_df(spark, rows, schema).repartition(5)

    @pytest.mark.parametrize("c", [0.1, 10.0])
    def test_converges_to_optimum_with_tight_tolerance(self, data, c):
        x, y, examples = data
        settings = SolverSettings(c=c, tolerance=1e-15)
        models = fit_classifiers(
            examples, Embedding(8), self.spec, [False, True], settings
        )
        for balanced, model in enumerate(models):
            for index in range(2):
                params = np.append(model.coefficients[index], model.intercepts[index])
                expected = brute_force.solve_newton_dual(
                    x, y[:, index], bool(balanced), c
                )
                np.testing.assert_allclose(params, expected, atol=1e-5)
        scored = score(examples, Embedding(8), {"m": models[1]}, self.spec)
        constant_labels_df = scored.select(
            "prob_never", "pred_never", "prob_always", "pred_always"
        )
        assert_same_rows(constant_labels_df.distinct(), [(0.0, 0, 1.0, 1)])

    def test_cache_eviction_before_each_pass_does_not_change_coefficients(
        self, spark, data, monkeypatch
    ):
        def evict_cache_and_sum_partials(*args):
            jsc = spark.sparkContext._jsc
            assert len(jsc.sc().getRDDStorageInfo()) == 1
            for rdd in jsc.getPersistentRDDs().values():
                storage_level = rdd.getStorageLevel()
                rdd.unpersist(True).persist(storage_level)
            assert len(jsc.sc().getRDDStorageInfo()) == 0
            return sum_partials(*args)

        (expected,) = fit_classifiers(data[2], Embedding(8), self.spec)
        monkeypatch.setattr(
            "labellens.operators.logistic.sum_partials", evict_cache_and_sum_partials
        )
        (actual,) = fit_classifiers(data[2], Embedding(8), self.spec)
        np.testing.assert_allclose(
            actual.coefficients, expected.coefficients, atol=1e-9
        )

    def test_raises_when_not_converged_within_max_passes(self, data):
        with pytest.raises(ConvergenceError, match="not converged after 2 passes"):
            fit_classifiers(
                data[2], Embedding(8), self.spec, settings=SolverSettings(max_passes=2)
            )

    def test_raises_on_empty_training_set(self, data):
        with pytest.raises(ValueError, match="no training rows"):
            fit_classifiers(data[2].filter("false"), Embedding(8), self.spec)

    def test_threshold_is_exclusive_only_for_strict_models(self, data):
        zero_params = np.zeros((4, 8)), np.zeros(4)
        models = {
            "strict": LinearModel(*zero_params, strict=True),
            "lenient": LinearModel(*zero_params),
        }
        scored = score(data[2], Embedding(8), models, self.spec)
        predictions = scored.select("model", "prob_noisy", "pred_noisy").distinct()
        assert_same_rows(predictions, [("strict", 0.5, 0), ("lenient", 0.5, 1)])


def test_join_fallback_for_large_model_matches_in_memory_scoring(spark, awkward_dir):
    comments = read_table(spark, awkward_dir, "labelled_comments")
    in_memory_model = load_text_model(spark, awkward_dir, TOXIC_COMMENTS)
    join_based_model = load_text_model(
        spark, awkward_dir, TOXIC_COMMENTS, max_bytes=100
    )
    assert in_memory_model.tfidf is not None and join_based_model.tfidf is None
    assert_same_rows(
        join_based_model.score(comments), in_memory_model.score(comments).collect()
    )


@pytest.mark.parametrize("max_bytes", [10**8, 100], ids=["loaded", "joined"])
def test_saved_model_preserves_tokenisation_settings(
    spark, tiny_dir, tmp_path, max_bytes
):
    settings = training.TrainingSettings(
        terms=TermSettings((1, 3), lowercase=False, min_df=2)
    )
    examples = training.split_examples(
        load_text_corpus(spark, tiny_dir), TOXIC_COMMENTS
    )
    trained = training.train_models(examples, TOXIC_COMMENTS, settings=settings)
    trained.save(str(tmp_path))
    saved_model = load_text_model(
        spark, f"{tmp_path}/models/baseline", TOXIC_COMMENTS, max_bytes
    )
    assert saved_model.settings == settings.terms
    assert_same_rows(
        saved_model.score(examples), trained.score(examples).drop("model").collect()
    )
