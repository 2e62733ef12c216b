"""Test E8 lattice hashing against a brute-force pairwise comparison."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from labellens.llm import lattice
from labellens.llm.lattice import (
    E8_ROOTS,
    LatticeSettings,
    compute_cell_keys,
    near_copies,
    nearest_e8,
)
from tests.llm.corpora import find_connected_components
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id long, embedding array<float>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert E8_ROOTS.shape == (240, 8)
    assert (nearest.sum(1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert (nearest * 2 % 1 == 0).all()
    # A lattice point is nearest if and only if adding a root vector never reduces the distance.
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_multi_probe_has_high_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    vectors = units(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = units(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    neighbours = 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal
    probe_keys, neighbour_keys = (
        compute_cell_keys(x, np.zeros(2000, np.int64), LatticeSettings())
        for x in (vectors, neighbours)
    )
    collisions = probe_keys == neighbour_keys[..., :1]
    assert collisions.any((1, 2)).mean() > 0.998
    assert collisions[..., 0].any(1).mean() < 0.97
    assert (probe_keys == neighbour_keys[::-1, :, :1]).sum() < 3


@pytest.mark.parametrize(("tile", "noise"), [(7, 0.022), (256, 0.022), (7, 0.018)])
def test_link_counts_and_components_match_brute_force(spark, tile, noise):
    rng = np.random.default_rng(3)
    centres = units(rng.normal(size=(60, 32)))[rng.zipf(1.5, 400) % 60]
    chain = units(np.cumsum(rng.normal(0, 0.025, (30, 32)), 0) + centres[0][::-1])
    vectors = np.concatenate(
        [centres + rng.normal(0, noise, centres.shape), chain, centres[:50]]
    )
    vectors = rng.permutation(vectors * rng.choice([1, 4], (len(vectors), 1))).astype(
        np.float32
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (
        units(vectors.astype(float)) @ units(vectors.astype(float)).T >= 0.98
    ) & (labels == labels[:, None])
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = make_df(
        spark, zip(roots, vectors.tolist(), labels.tolist()), SCHEMA
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]
    assert_same_rows(
        near_copies(embeddings_df, LatticeSettings(tables=24, tile=tile)), expected
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_tiles = lattice._tiles
    member_counts = []

    def tiles_spy(*args):
        member_counts.append(original_tiles(*args).select(explode("members")).count())
        return original_tiles(*args)

    monkeypatch.setattr(lattice, "_tiles", tiles_spy)
    vectors = units(rng.normal(size=(1, 32))) + rng.normal(0, 0.005, (5000, 32))
    result_df = near_copies(
        make_df(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
        )
    )
    assert_same_rows(
        result_df, [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)]
    )
    assert member_counts[0] < 5000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (31, [1e30, 2e30], 1),
        (None, [1.0, 2.0], 1),
    ]
    conflicting_columns = {
        name: lit("clash")
        for name in ("cells", "copies", "space", "n_links", "first_id")
    }
    result_df = near_copies(
        make_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    assert_same_rows(result_df, [*singletons, (30, 1, 30, True), (31, 1, 30, False)])
