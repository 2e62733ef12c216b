"""Test that the driver receives one gradient per classifier per pass, regardless of task count."""

from __future__ import annotations

import numpy as np
import pytest

from labellens import TOXIC_COMMENTS
from labellens.operators.logistic import SolverSettings
from labellens.operators.partials import sum_partials
from labellens.plans import training
from labellens.plans.mitigation import run_imbalance_mitigation
from labellens.plans.selection import Candidate, run_model_selection
from labellens.plans.study import run_full_study
from labellens.queries import linear
from labellens.sources.tables import read_table
from tests.support import LABELS

# These tests only check per-pass driver traffic, so a few solver passes are enough.
LOOSE_SOLVER_SETTINGS = SolverSettings(tolerance=0.05)


@pytest.fixture
def corpus(spark):
    # Generate synthetic comments.
    text_expr = (
        "concat_ws(' w', 'text', id % 3, id % 7 + 10, id % 11 + 20) AS comment_text"
    )
    label_exprs = [
        f"int(id % {modulus} = 0) AS {label}" for modulus, label in enumerate(LABELS, 2)
    ]
    return spark.range(0, 400, 1, 8).selectExpr(
        "string(id) AS id", text_expr, *label_exprs
    )


@pytest.fixture
def arrays_per_key(spark, monkeypatch):
    """Record the maximum number of arrays per key collected to the driver in each pass."""
    max_counts = []
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if table.column_names == ["key", "total"]:
            max_counts.append(np.bincount(table["key"]).max())
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    monkeypatch.setattr("labellens.operators.logistic._MIN_TASK_ENTRIES", 1)
    return max_counts


def test_partial_sums_are_merged_on_executors_in_task_order(spark, arrays_per_key):
    partials = np.random.default_rng(0).normal(size=(12, 50))

    def compute_partials(batches):
        return {
            key: partials[batch["id"][0].as_py()] * key
            for batch in batches
            for key in (1, 3)
        }

    totals = sum_partials(spark.range(0, 12, 1, 12), 12, compute_partials)
    assert arrays_per_key == [1]
    assert {key: total.tolist() for key, total in totals.items()} == {
        key: sum(partials * key).tolist() for key in (1, 3)
    }


def test_model_selection(corpus, arrays_per_key, tmp_path):
    run_model_selection(
        corpus,
        [Candidate("rough", solver=LOOSE_SOLVER_SETTINGS)],
        str(tmp_path),
        TOXIC_COMMENTS,
    )
    assert set(arrays_per_key) == {1}


def test_full_study(spark, corpus, arrays_per_key, tiny_dir, tmp_path):
    neural_results_df = read_table(spark, tiny_dir, "neural_results")
    settings = training.TrainingSettings(solver=LOOSE_SOLVER_SETTINGS)
    run_full_study(corpus, neural_results_df, str(tmp_path), TOXIC_COMMENTS, settings)
    assert set(arrays_per_key) == {1}


def test_imbalance_mitigation(corpus, arrays_per_key, tmp_path):
    settings = training.TrainingSettings(solver=LOOSE_SOLVER_SETTINGS)
    run_imbalance_mitigation(corpus, str(tmp_path), TOXIC_COMMENTS, settings)
    assert set(arrays_per_key) == {1}


def test_balanced_partial_misses(spark, corpus, arrays_per_key, tmp_path):
    corpus.write.parquet(f"{tmp_path}/labelled_comments.parquet")
    assert linear.balanced_partial_misses(spark, str(tmp_path)).count() == 10
    assert set(arrays_per_key) == {1}


def test_balanced_coefficients(spark, corpus, arrays_per_key, tmp_path):
    corpus.write.parquet(f"{tmp_path}/labelled_comments.parquet")
    linear.fit_balanced(spark, str(tmp_path))
    assert set(arrays_per_key) == {1}
