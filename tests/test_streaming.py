"""Test that streams match batch results despite out-of-order data, restarts and batch replays."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from labellens import TOXIC_COMMENTS
from labellens.queries import corpus, streams, streams_sql
from labellens.sources.models import MAX_MODEL_BYTES, load_text_model
from labellens.sources.tables import read_table, stream_parquet
from labellens.streaming import batches, daily_metrics, flags, ingest, partial_misses
from labellens.streaming.batches import read_appended
from labellens.streaming.snapshots import (
    MAX_RETAINED_SNAPSHOTS,
    SnapshotStore,
    read_latest_snapshot,
)
from tests.support import assert_matches_sql, assert_same_rows, session_settings


@pytest.fixture
def feed(spark, tmp_path: Path, monkeypatch) -> Callable:
    """Stream a shuffled table as three files, injecting a failure after batch 1 is written."""

    def start_with_failure(stream, output, handle, *args, **kwargs):
        def process_batch_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        return batches.start(stream, output, process_batch_then_fail, *args, **kwargs)

    def run_stream(table_path: str, module, start_query: Callable) -> str:
        table = pq.read_table(table_path)
        input_dir = tmp_path / "inbox"
        output_dir = f"{tmp_path}/output"
        input_dir.mkdir()
        row_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )

        def write_and_process_file(file_index: int) -> None:
            pq.write_table(
                table.take(row_indices[file_index]), input_dir / f"{file_index}.parquet"
            )
            stream_df = stream_parquet(spark, str(input_dir), max_files_per_batch=1)
            start_query(stream_df, output_dir).awaitTermination()

        write_and_process_file(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(module, "start", start_with_failure)
            write_and_process_file(1)
        write_and_process_file(2)
        return output_dir

    return run_stream


def test_streaming_corpus_ingest_matches_batch(spark, small_dir, feed):
    output_dir = feed(
        f"{small_dir}/corpus_files.parquet",
        ingest,
        lambda files, output_dir: ingest.start_corpus_ingest(
            files, output_dir, TOXIC_COMMENTS
        ),
    )
    actual = read_appended(spark, output_dir, ingest.CORPUS).drop(
        "batch", "comment_text"
    )
    assert_same_rows(actual, corpus.corpus_ingest(spark, small_dir).collect())
    rejected_files = (
        corpus.corpus_file_check(spark, small_dir)
        .filter("status != 'accepted'")
        .collect()
    )
    assert_same_rows(
        read_appended(spark, output_dir, ingest.REFUSED_FILES).drop("batch"),
        rejected_files,
    )
    expected_distribution = streams.stream_corpus_ingest(spark, small_dir).collect()
    assert_same_rows(
        read_latest_snapshot(spark, output_dir, ingest.LABEL_DISTRIBUTION),
        expected_distribution,
    )


@pytest.mark.parametrize(
    "max_bytes", [MAX_MODEL_BYTES, 10], ids=["loaded model", "joined model"]
)
def test_streaming_flags_match_sql(spark, tiny_dir, feed, max_bytes):
    model = load_text_model(spark, tiny_dir, TOXIC_COMMENTS, max_bytes=max_bytes)
    output_dir = feed(
        f"{tiny_dir}/labelled_comments.parquet",
        flags,
        lambda comments, output_dir: flags.start_flagging(comments, model, output_dir),
    )
    actual = read_appended(spark, output_dir, flags.FLAGS).drop("batch")
    assert_matches_sql(actual, streams_sql.COMMENT_FLAGS, tiny_dir)


def test_daily_metrics_use_utc_days_in_any_time_zone(spark, awkward_dir, feed):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        output_dir = feed(
            f"{awkward_dir}/validation_scores.parquet",
            daily_metrics,
            lambda scores, output_dir: daily_metrics.start_daily_metrics(
                scores, output_dir, TOXIC_COMMENTS
            ),
        )
    actual = read_latest_snapshot(spark, output_dir, daily_metrics.DAILY_METRICS)
    assert_matches_sql(actual, streams_sql.DAILY_LABEL_METRICS, awkward_dir)


def test_reruns_retract_superseded_predictions(spark, awkward_dir, feed):
    comments = read_table(spark, awkward_dir, "labelled_comments")
    output_dir = feed(
        f"{awkward_dir}/neural_logits.parquet",
        partial_misses,
        lambda logits, output_dir: partial_misses.start_partial_miss_tracking(
            logits, comments, output_dir, TOXIC_COMMENTS
        ),
    )
    actual = read_latest_snapshot(spark, output_dir, partial_misses.PARTIAL_MISSES)
    assert_matches_sql(actual, streams_sql.NEURAL_PARTIAL_MISSES, awkward_dir)


def test_state_size_does_not_grow_with_batch_count(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for file_index in range(MAX_RETAINED_SNAPSHOTS + 1):
        pq.write_table(
            pq.read_table(f"{awkward_dir}/neural_logits.parquet"),
            input_dir / f"{file_index}.parquet",
        )
    stream_df = stream_parquet(spark, str(input_dir), max_files_per_batch=1)
    comments = read_table(spark, awkward_dir, "labelled_comments")
    partial_misses.start_partial_miss_tracking(
        stream_df, comments, str(output_dir), TOXIC_COMMENTS
    ).awaitTermination()
    snapshot_sizes = [
        len(pq.read_table(path))
        for path in output_dir.glob("contributions.parquet/batch=*")
    ]
    assert snapshot_sizes == snapshot_sizes[:1] * MAX_RETAINED_SNAPSHOTS
    actual = read_latest_snapshot(spark, str(output_dir), partial_misses.PARTIAL_MISSES)
    assert_matches_sql(actual, streams_sql.NEURAL_PARTIAL_MISSES, awkward_dir)


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    snapshots = SnapshotStore(str(tmp_path), "table")
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, str(tmp_path), "table")
    snapshots.publish(spark.range(1), 9)
    with pytest.raises(PySparkException, match="stopped"):
        snapshots.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
            10,
        )
    assert read_latest_snapshot(spark, str(tmp_path), "table").count() == 1
    snapshots.publish(spark.range(2), 10)
    assert read_latest_snapshot(spark, str(tmp_path), "table").count() == 2
