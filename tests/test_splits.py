"""Test hash-based splits, exact-size splits and the debug subset."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from labellens import TOXIC_COMMENTS
from labellens.operators import splits
from labellens.operators.splits import SplitSettings, debug_subset, holdout_split
from labellens.plans.training import split_examples
from labellens.queries import corpus, corpus_sql
from labellens.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, make_df


def examples(spark, ids):
    return make_df(
        spark, [(key, index) for index, key in enumerate(ids)], "id string, place int"
    )


def compute_exact_splits(ids: list[str], percent: int, seed: int) -> list[tuple]:
    def split_by_hash(keys: list[str], salt: str) -> tuple[list[str], list[str]]:
        sorted_keys = sorted(
            keys,
            key=lambda key: (
                hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:8],
                key,
            ),
        )
        holdout_size = -(-len(keys) * percent // 100)
        return sorted_keys[:holdout_size], sorted_keys[holdout_size:]

    validation, train = split_by_hash(ids, "outer")
    tune, inner_train = split_by_hash(train, "inner")
    return [
        *((key, "validation", None) for key in validation),
        *((key, "train", "tune") for key in tune),
        *((key, "train", "inner_train") for key in inner_train),
    ]


@pytest.mark.parametrize(
    "ids",
    [
        ["only"],
        ["same"] * 101,
        ["a", "b", "c"] * 40,
        [f"{n % 700}" for n in range(1_000)],
    ],
    ids=["one row", "one id", "three ids", "many ids"],
)
def test_exact_split_divides_duplicate_ids_and_preserves_all_rows(spark, ids):
    settings = SplitSettings(percent=30, seed=7, exact=True)
    rows = holdout_split(examples(spark, ids).repartition(5), settings).collect()
    assert_same_rows(
        [(r.id, r.split, r.inner_split) for r in rows], compute_exact_splits(ids, 30, 7)
    )
    assert sorted(row.place for row in rows) == list(range(len(ids)))


def test_exact_split_refines_boundary_to_single_hash(spark, monkeypatch):
    monkeypatch.setattr(splits, "_FEW_ROWS", 0)
    ids = [f"{n}" for n in range(20_000)]
    actual = holdout_split(
        examples(spark, ids).drop("place"), SplitSettings(exact=True)
    )
    assert_same_rows(actual, compute_exact_splits(ids, 20, 42))


def test_hash_split_is_stable_when_rows_are_added(spark):
    ids = [f"{n}" for n in range(4_000)]
    initial_rows = set(holdout_split(examples(spark, ids[:500])).collect())
    all_rows = set(holdout_split(examples(spark, ids).repartition(3)).collect())
    assert initial_rows <= all_rows
    sizes = Counter(row.inner_split for row in all_rows)
    assert sizes == pytest.approx(
        {None: 800, "tune": 640, "inner_train": 2_560}, rel=0.1
    )


def test_debug_subset_is_independent_of_partitioning(spark, awkward_dir):
    split_df = split_examples(
        read_table(spark, awkward_dir, "labelled_comments"), TOXIC_COMMENTS
    )
    sizes = {"train": 150, "validation": 7}
    sample = debug_subset(split_df, TOXIC_COMMENTS, sizes).collect()
    assert Counter(row.split for row in sample) == sizes
    assert_same_rows(
        debug_subset(split_df.repartition(40), TOXIC_COMMENTS, sizes), sample
    )


def test_debug_subset_downsamples_larger_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sample = corpus.debug_subset(spark, data_dir)
    assert sample.count() == 4_000
    assert_matches_sql(sample, corpus_sql.DEBUG_SUBSET, data_dir)
