"""Test physical plans, skew handling, partitioning helpers and resource cleanup."""

from __future__ import annotations

import os
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labellens import LabelSpec, runtime
from labellens.functions.numeric import split_hash
from labellens.operators import predictions, splits
from labellens.operators.partials import sum_partials
from labellens.operators.relational import (
    join_skewed,
    broadcast_join_if_small,
    deduplicate_by_key,
    apply_bloom_filter,
)
from labellens.operators.score_counts import sample_row_band_edges
from labellens.queries import (
    corpus,
    errors,
    evaluation,
    linear,
    neural,
    results,
    thresholds,
)
from labellens.sources.tables import repartition_small_scan
from labellens.sources.workspace import workspace
from tests.support import assert_same_rows, make_df, get_physical_plan, session_settings

SHUFFLE_JOINS_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row[1]
        for row in df.selectExpr("spark_partition_id() p")
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows are duplicates with key 0, a few have null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 3001 END AS key"
    return spark.range(0, 40_000, 1, 32).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(4_000).selectExpr("int(id % 2000) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = join_skewed(facts, lookup, ["key"], how, min_hot_rows=100)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, facts.join(lookup, "key", how).collect())


def test_salting_reduces_partition_skew(spark, facts, lookup):
    with session_settings(spark, SHUFFLE_JOINS_ONLY):
        assert get_max_partition_fraction(facts.join(lookup, "key", "left")) > 0.5
        assert (
            get_max_partition_fraction(
                join_skewed(facts, lookup, ["key"], "left", min_hot_rows=100)
            )
            < 0.3
        )


def test_broadcasts_only_tables_within_row_limit(spark, facts, lookup):
    with session_settings(spark, SHUFFLE_JOINS_ONLY):
        broadcast_df, shuffled_df = (
            broadcast_join_if_small(facts, lookup, ["key"], max_rows=n)
            for n in (4_000, 3_999)
        )
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
        assert_same_rows(broadcast_df, shuffled_df.collect())


def test_deduplicate_keeps_latest_row_including_nulls(spark):
    df = make_df(
        spark, [(1, 1, "old"), (1, 2, None), (2, 1, "only")], "k int, n int, v string"
    )
    assert_same_rows(
        deduplicate_by_key(df, ["k"], ["n"]), [(1, 2, None), (2, 1, "only")]
    )


def test_bands_are_balanced_for_clustered_scores(spark):
    clustered_score_expr = "0.5D + id * 1e-13"
    scored = spark.range(50_000).selectExpr(
        "1 AS true_a",
        f"{clustered_score_expr} AS prob_a",
        "0 AS true_b",
        f"if(id % 3 = 0, 0.5D, {clustered_score_expr}) AS prob_b",
    )
    edges = sample_row_band_edges(scored, LabelSpec(("a", "b")))
    band_sizes = np.bincount(np.searchsorted(edges, 0.5 + np.arange(50_000) * 1e-13))
    assert band_sizes.max() < 50_000 / runtime.get_shuffle_partitions(spark)


@pytest.mark.parametrize("fan_in", [2, 100])
def test_tree_aggregation_is_independent_of_fan_in(spark, fan_in):
    def compute_partials(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return {0: np.array([len(ids), ids.sum()], float), 1: np.ones(1)}

    totals = sum_partials(spark.range(0, 1_000, 1, 20), 7, compute_partials, fan_in)
    assert {key: total.tolist() for key, total in totals.items()} == {
        0: [1_000, 499_500],
        1: [7],
    }


def test_scan_with_enough_files_is_not_repartitioned(spark, tmp_path):
    spark.range(0, 100, 1, runtime.get_core_count(spark)).write.parquet(
        f"{tmp_path}/table"
    )
    df = spark.read.parquet(f"{tmp_path}/table")
    assert repartition_small_scan(df) is df


@pytest.mark.parametrize(
    "query",
    [
        corpus.corpus_file_check,
        corpus.clean_comments,
        corpus.label_pairs,
        corpus.holdout_split,
        linear.ngram_terms,
        linear.tfidf_transform,
        linear.score_saved_model,
        neural.batch_infer,
    ],
    ids=lambda query: query.__name__,
)
def test_row_wise_queries_do_not_shuffle_by_key(spark, tiny_dir, query):
    assert set(
        re.findall(r"Exchange (\w+)", get_physical_plan(query(spark, tiny_dir)))
    ) <= {"RoundRobinPartitioning"}


def test_status_filter_does_not_reparse_files(spark, tiny_dir):
    status_df = corpus.corpus_file_check(spark, tiny_dir)
    accepted_df = status_df.filter("status = 'accepted'")
    assert get_physical_plan(accepted_df).count(
        "regexp_extract_all"
    ) == get_physical_plan(status_df).count("regexp_extract_all")


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    metrics_plan = get_physical_plan(evaluation.per_label_metrics(spark, tiny_dir))
    assert "GreaterThanOrEqual(prob_threat,0.0)" in metrics_plan
    assert not re.search(r"ReadSchema: .*(scored_at|score_id|\bid:)", metrics_plan)
    groups_plan = get_physical_plan(results.final_group_comparison(spark, tiny_dir))
    assert "EqualTo(kind,group)" in groups_plan and "hamming_loss" not in groups_plan


def test_score_windows_are_not_partitioned_by_model_alone(spark, tiny_dir):
    plan = get_physical_plan(evaluation.per_label_roc_auc(spark, tiny_dir))
    window_partition_keys = re.findall(r"windowspecdefinition\(([^)]*)score#", plan)
    assert window_partition_keys and all(
        "band#" in keys for keys in window_partition_keys
    )
    assert "Window" not in get_physical_plan(errors.shared_errors(spark, tiny_dir))


def test_precision_recall_curve_reuses_exchange_for_offsets(spark, tiny_dir):
    with session_settings(spark, SHUFFLE_JOINS_ONLY):
        plan = get_physical_plan(thresholds.precision_recall_curve(spark, tiny_dir))
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1


def make_fake_session(master: str, checkpoint_dir: str | None):
    configured_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: configured_dirs[0] if configured_dirs else None,
        setCheckpointDir=configured_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={runtime.CHECKPOINT_DIR: checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        runtime.get_shared_dir(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert os.path.isdir(runtime.get_shared_dir(make_fake_session("local[2]", None)))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
            runtime.get_shared_dir(make_fake_session(master, None))


def test_jobs_leave_no_persisted_rdds(spark, tiny_dir):
    linear.baseline_run(spark, tiny_dir)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("texts", [7, 30_000])
def test_debug_subset_limits_rows_ranked_in_single_task(spark, monkeypatch, texts):
    # A third of the rows share a hot id (150th in hash order), with repeated or all-distinct texts.
    hot_id = (
        spark.range(30_000).sort(expr(split_hash("id", "outer", 42))).take(150)[-1].id
    )
    examples = spark.range(0, 30_000, 1, 200).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS id",
        f"string(id % {texts}) AS comment_text",
        "0 true_a",
        "1 true_b",
        "'train' split",
    )
    original_lowest_rows = splits._lowest_rows
    captured_dfs = []
    monkeypatch.setattr(
        splits,
        "_lowest_rows",
        lambda *args: captured_dfs.append(original_lowest_rows(*args))
        or captured_dfs[0],
    )
    sample = splits.debug_subset(examples, LabelSpec(("a", "b")), {"train": 300})
    expected = examples.sort(
        expr(split_hash("id", "outer", 42)), "id", "comment_text"
    ).take(300)
    assert_same_rows(
        sample, [(*row, position) for position, row in enumerate(expected, 1)]
    )
    assert captured_dfs[0].count() <= 300 and "TakeOrdered" not in get_physical_plan(
        sample
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 400_000, 4)
    filtered_df = apply_bloom_filter(spark.range(400_000), keys_df, "id")
    assert (
        filtered_df.filter("id % 4 = 0").count() == 100_000 > 0.99 * filtered_df.count()
    )


def test_exports_prefilter_texts_and_join_once(spark, small_dir, monkeypatch):
    original_comment_texts = predictions.comment_texts
    captured_dfs = []
    monkeypatch.setattr(
        predictions,
        "comment_texts",
        lambda df: captured_dfs.append(df) or original_comment_texts(df),
    )
    slices_df = errors.error_slices(spark, small_dir)
    assert captured_dfs.pop().join(slices_df, "id", "left_anti").count() < 5
    for export_df in (slices_df, evaluation.prediction_table(spark, small_dir)):
        assert "Join" not in get_physical_plan(export_df)

    errors.errors_by_text_length(spark, small_dir)
    assert captured_dfs.pop().groupBy("id").count().filter("count = 1").count() < 5


def test_workspace_is_cleaned_up_on_job_failure(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with pytest.raises(ZeroDivisionError), workspace(spark) as job_workspace:
        tables = runtime.run_concurrently(
            spark, *[lambda: job_workspace.store(spark.range(9).distinct())] * 4
        )
        assert [table.count() for table in tables] == [9] * 4
        part_file = Path(tables[0].inputFiles()[0].removeprefix("file:"))
        assert part_file.exists()
        raise ZeroDivisionError
    assert not part_file.parents[1].exists() and part_file.parents[2].exists()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
