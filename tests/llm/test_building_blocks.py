"""Tests for fingerprints, sketches, the sharded join and connected components."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labellens.llm import weights
from labellens.llm.arrays import BLOCK_BYTES, blocks, sizes_to_group_ids
from labellens.llm.components import connected_components
from labellens.llm.frames import (
    draw_stratified_sample,
    deduplicate_by_id,
    aggregate_for_skew_join,
)
from labellens.llm.summaries import BloomFilter, find_frequent_keys
from labellens.llm.words import plain_words, spaced_words, windows
from labellens.sources.workspace import workspace
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_zipf_words,
    make_documents,
    find_connected_components,
    add_dirty_data,
    words_of,
)
from tests.support import make_df, get_physical_plan, session_settings

TEXTS = st.lists(
    st.none() | st.text("abA é\n\t,_7😀\x00", max_size=90), min_size=1, max_size=8
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 7))
def test_word_and_ngram_fingerprints_are_one_to_one(texts, lower, width):
    expected = [words_of(text, lower) for text in texts]
    words = spaced_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert_one_to_one([word for tokens in expected for word in tokens], words.hashes)
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in expected
        for i in range(len(tokens) - width + 1)
    ]
    assert_one_to_one(ngrams, windows(words.hashes, words.offsets, width)[0])


@settings(deadline=None, database=None)
@given(TEXTS)
def test_plain_words_ignore_case_and_punctuation(texts):
    expected = [
        word for text in texts for word in re.findall(r"[^\W_]+", (text or "").lower())
    ]
    assert_one_to_one(expected, plain_words(pa.array(texts, pa.string())).hashes)


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i) for size in range(80) for i in range(size + 1)
    ]
    assert_one_to_one(
        variants * 2, spaced_words(pa.array([" ".join(variants)] * 2)).hashes
    )


def test_blocks_are_bounded_and_never_split_a_text():
    texts = ["x" * (BLOCK_BYTES // 4)] * 9 + ["y" * (2 * BLOCK_BYTES), None, ""]
    text_blocks = list(blocks([pa.record_batch({"text": texts})]))
    assert [
        text for block in text_blocks for text in block["text"].to_pylist()
    ] == texts
    assert max(map(len, text_blocks)) == 4


def test_frequent_keys_have_no_false_negatives_and_bounded_counts(spark):
    rng = Random(1)
    texts = [" ".join(generate_zipf_words(rng, 300)) for _ in range(100)]
    counts = Counter(spaced_words(pa.array(texts)).hashes.tolist())
    docs_df = make_documents(spark, texts)
    frequent_keys = find_frequent_keys(
        docs_df, lambda block: spaced_words(block["text"]).hashes, 0.005, shards=4
    )
    assert {key for key, count in counts.items() if count >= 150} <= set(
        frequent_keys.index
    )
    assert all(
        75 <= lower_bound <= counts[key] for key, lower_bound in frequent_keys.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    matched_indices = BloomFilter.of(
        spark.createDataFrame(pa.table({"key": keys[:1000]})), "key"
    ).passes(keys)
    assert matched_indices[:1000].tolist() == list(range(1000))
    assert len(matched_indices) < 1020


@pytest.mark.parametrize("shared_entries", [1, 50, 2**20])
def test_sum_weights_is_independent_of_shared_entry_limit(
    spark, monkeypatch, shared_entries
):
    monkeypatch.setattr(weights, "MAX_SHARED_ENTRIES", shared_entries)
    rng = Random(2)
    texts = [
        None,
        "unknown",
        *(" ".join(generate_zipf_words(rng, 60, 300)) for _ in range(40)),
    ]
    word_counts = Counter(word for text in texts[2:] for word in words_of(text))
    keys = spaced_words(pa.array([" ".join(word_counts)])).hashes
    model = pa.table(
        {
            "key": keys,
            "seen": list(word_counts.values()),
            "sum": [float(w[1:]) for w in word_counts],
        }
    )

    def build_lookups(block):
        words = spaced_words(block)
        return weights.NgramLookups(
            words.hashes, sizes_to_group_ids(words.counts), {"n": words.counts}
        )

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        docs_df = make_documents(spark, texts)
        actual = weights.sum_weights(
            docs_df, spark.createDataFrame(model), build_lookups, ["n", "sum"]
        ).collect()
    assert sorted(actual) == [
        (
            doc_id,
            len(words),
            sum(int(word[1:]) for word in words if word in word_counts),
        )
        for doc_id, words in enumerate(map(words_of, texts))
    ]


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = Random(3)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*pairwise(chain), *((700, leaf) for leaf in range(500, 900)), (990, 990)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark) as temp_workspace:
        actual = dict(
            connected_components(
                make_df(spark, edges, "a long, b long"), temp_workspace
            ).collect()
        )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark):
    deduplicated_df = deduplicate_by_id(
        add_dirty_data(make_documents(spark, ["b", None, "a"]))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (0, "b"),
        (1, None),
        (2, "a"),
    ]


def test_sample_is_bounded_distinct_and_disjoint_from_holdout(spark):
    texts = [f"{i % 400:0100d}" for i in range(800)]
    docs_df = make_documents(spark, texts)
    with workspace(spark) as temp_workspace:
        sample_df, holdout_df = draw_stratified_sample(
            docs_df, docs_df.selectExpr("doc_id", "1 AS label"), 10_000, temp_workspace
        )
        sampled_texts = [row.text for row in sample_df.collect()]
        holdout_ids = [row.doc_id for row in holdout_df.collect()]
    assert 70 <= len(sampled_texts) == len(set(sampled_texts)) <= 130
    assert sorted(holdout_ids) == [
        doc_id for doc_id, text in enumerate(texts) if text not in sampled_texts
    ]


def test_joining_aggregate_back_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, ["key"], lowest=F.min("value")), "key"
        )
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in get_physical_plan(joined_df)
