"""Convert raw documents to token ids: filter by quality, remove near-duplicates, remove repeated
passages, drop documents contaminated with benchmark items, and tokenize the rest.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
``doc_id`` keeping the greatest text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from labellens.llm import decontamination, jaccard, pieces, quality, repeats
from labellens.llm.arrays import BLOCK_BYTES
from labellens.llm.frames import deduplicate_by_id
from labellens.llm.queries import load_default_vocabulary
from labellens.llm.words import WORD_PATTERN
from labellens.operators.relational import broadcast_join_if_small
from labellens.runtime import build_session, make_unique_path
from labellens.sources.tables import read_table, repartition_small_scan, table_path
from labellens.sources.workspace import workspace


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    accepted = broadcast_join_if_small(
        deduplicate_by_id(docs), rejected.select("doc_id"), ["doc_id"], "left_anti"
    )
    return accepted.select(*(f"`{name}`" for name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or low likelihood under a model of the high-quality documents."""
    high_quality_labels = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return _drop_rejected(
        docs,
        quality.classify_quality(
            repartition_small_scan(docs), high_quality_labels
        ).filter("NOT kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ``doc_id`` in each cluster.

    Documents are clustered by Jaccard similarity of 5-word shingles with a threshold of 0.8.
    Blank texts are retained.
    """
    clusters = jaccard.find_similar_groups(
        repartition_small_scan(docs), jaccard.JaccardSettings(width=5, threshold=0.8)
    )
    return _drop_rejected(docs, clusters.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word windows, drop texts with no words and recompute ``n_chars``."""
    cleaned_docs = repeats.remove_spans(
        docs, repeats.find_repeated_spans(repartition_small_scan(docs), window=35)
    )
    return cleaned_docs.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, even if re-parameterised. Retain blank texts."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs,
        decontamination.find_benchmark_matches(repartition_small_scan(docs), benchmark),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``ids`` and ``n_ids``. Null text yields null ids.

    Lowers the session's Arrow batch size to bound executor off-heap memory. The setting is not
    restored, because the result is evaluated lazily when it is written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES)
    return pieces.encode(
        deduplicate_by_id(repartition_small_scan(docs)), load_default_vocabulary()
    )


STAGES = [
    ("quality", filter_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet.

    Writes the ``tokens`` table under ``output``, which defaults to a unique path in the shared
    directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = STAGES
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        path = table_path(output or make_unique_path(spark, "corpus"), "tokens")
        encode(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the table of token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
