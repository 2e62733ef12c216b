"""Test the attention encoder against a reference that loops over positions and heads."""

from __future__ import annotations

from collections import defaultdict
from math import erf, sqrt

import numpy as np

from labellens import cli
from labellens.queries import neural
from tests import brute_force
from tests.support import load_rows, read_report


def compute_reference_vector(token_vectors, units):
    def dense(block, name, x):
        return np.array(
            [unit["bias"] + np.dot(unit["weights"], x) for unit in units[block, name]]
        )

    def layer_norm(block, name, x):
        normalized = (x - x.mean()) / sqrt(x.var() + 1e-12)
        return np.array(
            [
                u["bias"] + u["weights"][0] * value
                for u, value in zip(units[block, name], normalized)
            ]
        )

    states = [
        layer_norm(0, "input_norm", v + unit["weights"])
        for v, unit in zip(token_vectors, units[0, "position"])
    ]
    for block in (1, 2):
        keys, values = (
            np.array([dense(block, name, x) for x in states])
            for name in ("key", "value")
        )
        next_states = []
        for x in states:
            head_outputs = []
            for head_slice in (slice(0, 8), slice(8, 16)):
                exp_scores = np.exp(
                    keys[:, head_slice] @ dense(block, "query", x)[head_slice] / sqrt(8)
                )
                head_outputs += list(
                    exp_scores @ values[:, head_slice] / exp_scores.sum()
                )
            y = layer_norm(
                block,
                "attention_norm",
                x + dense(block, "attention_output", head_outputs),
            )
            hidden = [t * (1 + erf(t / sqrt(2))) / 2 for t in dense(block, "hidden", y)]
            next_states.append(
                layer_norm(block, "output_norm", y + dense(block, "output", hidden))
            )
        states = next_states
    return states[0]


def test_embeddings_of_complete_rows_match_reference(spark, tiny_dir):
    units = defaultdict(list)
    vocabulary = load_rows(tiny_dir, "subword_vocab")
    for unit in sorted(
        load_rows(tiny_dir, "encoder_layers"), key=lambda unit: unit["unit"]
    ):
        units[unit["block"], unit["layer"]].append(
            unit | {"weights": np.array(unit["weights"])}
        )
    token_ids = {row["token"]: row["token_id"] for row in vocabulary}
    embeddings = {row["token_id"]: row["embedding"] for row in vocabulary}
    rows = [
        row
        for row in load_rows(tiny_dir, "labelled_comments")
        if None not in row.values()
    ]
    results = neural.embed_comments(spark, tiny_dir).collect()
    assert sorted(row.id for row in results) == sorted(row["id"] for row in rows)
    rows.sort(key=lambda row: len(row["comment_text"]))
    for row in [*rows[::15], rows[-1]]:
        ids = brute_force.encode_subwords(
            " ".join(row["comment_text"].split()), token_ids
        )
        expected = compute_reference_vector(
            [embeddings[token_id] for token_id in ids], units
        )
        assert (
            min(
                np.abs(result.embedding - expected).max()
                for result in results
                if result.id == row["id"]
            )
            < 1e-5
        )


def test_fit_head_does_not_fan_out_rows_with_duplicate_ids(spark, tiny_dir, tmp_path):
    common_args = [
        "--corpus",
        f"{tiny_dir}/labelled_comments.parquet",
        "--output",
        str(tmp_path),
    ]
    cli.run_command(spark, cli.parse_args(["embed", "--model", tiny_dir, *common_args]))
    cli.run_command(
        spark,
        cli.parse_args(
            [
                "fit-head",
                "--embeddings",
                f"{tmp_path}/embeddings.parquet",
                "--width",
                "16",
                *common_args,
            ]
        ),
    )
    metrics = read_report(tmp_path, "encoder_head_scorecard")[0]
    n_complete_rows = sum(
        None not in row.values() for row in load_rows(tiny_dir, "labelled_comments")
    )
    assert (
        int(metrics["train_count"]) + int(metrics["validation_count"])
        == n_complete_rows
    )
