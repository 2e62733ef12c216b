"""Queries that run a streaming job over a table and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.queries.inputs import (
    CORPUS,
    CORPUS_FILES,
    NEURAL_OUTPUTS,
    SPEC,
    VALIDATION_SCORES,
    corpus,
)
from labellens.runtime import make_unique_path
from labellens.sources.models import load_text_model
from labellens.sources.tables import stream_parquet, table_path
from labellens.streaming.batches import BATCH, read_appended
from labellens.streaming.daily_metrics import DAILY_METRICS, start_daily_metrics
from labellens.streaming.flags import FLAGS, start_flagging
from labellens.streaming.ingest import LABEL_DISTRIBUTION, start_corpus_ingest
from labellens.streaming.partial_misses import (
    PARTIAL_MISSES,
    start_partial_miss_tracking,
)
from labellens.streaming.snapshots import read_latest_snapshot


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table_name))


def stream_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest corpus files as they arrive and return the label distribution."""
    output_dir = make_unique_path(spark, "stream_ingest")
    start_corpus_ingest(
        _read_stream(spark, data_dir, CORPUS_FILES), output_dir, SPEC
    ).awaitTermination()
    return read_latest_snapshot(spark, output_dir, LABEL_DISTRIBUTION)


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming comments with the saved linear model and return the flags."""
    model = load_text_model(spark, data_dir, SPEC)
    output_dir = make_unique_path(spark, "stream_flags")
    start_flagging(
        _read_stream(spark, data_dir, CORPUS), model, output_dir
    ).awaitTermination()
    return read_appended(spark, output_dir, FLAGS).drop(BATCH)


def stream_daily_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily metrics per model and label from a stream of scores."""
    scores = _read_stream(spark, data_dir, VALIDATION_SCORES)
    output_dir = make_unique_path(spark, "stream_daily")
    start_daily_metrics(scores, output_dir, SPEC).awaitTermination()
    return read_latest_snapshot(spark, output_dir, DAILY_METRICS)


def stream_neural_partial_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute rare-label partial-miss rates from neural outputs, including reruns."""
    outputs = _read_stream(spark, data_dir, NEURAL_OUTPUTS)
    output_dir = make_unique_path(spark, "stream_misses")
    start_partial_miss_tracking(
        outputs, corpus(spark, data_dir), output_dir, SPEC
    ).awaitTermination()
    return read_latest_snapshot(spark, output_dir, PARTIAL_MISSES)
