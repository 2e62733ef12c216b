"""Test that long texts are vectorised in bounded chunks, regardless of Arrow batch size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from labellens import LabelSpec
from labellens.operators.features import Tfidf, tfidf_transform, with_entry_counts
from labellens.operators.logistic import fit_classifiers
from labellens.operators.scoring import score
from tests import brute_force


def test_long_texts_are_vectorised_in_bounded_chunks_without_truncation(spark):
    class SizeLimitedTfidf(Tfidf):
        def vectors(self, values):
            if len(values.flatten()) > 300_000:
                raise ValueError("Too many words at once")
            return super().vectors(values)

    spec = LabelSpec(("odd", "never"))
    tfidf = SizeLimitedTfidf(pa.array(["aa", "bb"]), np.ones(2))
    text_expr = "concat(repeat('aa ', 100 * id), repeat('bb ', 100 * (80 - id))) AS comment_text"
    label_exprs = "int(id % 2) AS true_odd", "0 AS true_never"
    examples = spark.range(0, 80, 1, 1).selectExpr("id", text_expr, *label_exprs)
    term_counts = np.column_stack([np.arange(80), 80 - np.arange(80)])
    x = term_counts / np.linalg.norm(term_counts, axis=1, keepdims=True)
    y = np.arange(80) % 2

    (model,) = fit_classifiers(examples, tfidf, spec)
    scored = score(examples, tfidf, {"only": model}, spec).select("prob_odd").collect()
    expected = brute_force.predict_probabilities(x, brute_force.solve_newton_dual(x, y))
    np.testing.assert_allclose([row.prob_odd for row in scored], expected, atol=1e-5)

    weight_rows = tfidf_transform(examples, tfidf).select("weights.weight").collect()
    np.testing.assert_allclose(
        [weight for row in weight_rows for weight in row.weight], x[x > 0]
    )
    count_rows = (
        with_entry_counts(examples, {"own": tfidf}).select("entry_counts.own").collect()
    )
    assert [row.own for row in count_rows] == (x > 0).sum(axis=1).tolist()
