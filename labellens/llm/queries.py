"""Queries that run the training-data operators on a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    trim,
)

from labellens.llm import (
    decontamination,
    jaccard,
    lattice,
    main_text,
    pieces,
    quality,
    repeats,
    suffix_tree,
    toxicity,
)
from labellens.sources.tables import read_table, repartition_small_scan

PIECE_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def load_default_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity and flag documents to keep, training on those labelled high quality."""
    trusted_ids = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.classify_quality(_read_documents(spark, data_dir), trusted_ids)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with names and numbers changed."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and near-duplicate group (same label, cosine >= 0.98)."""
    return lattice.near_copies(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels is held out for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_labels
    ).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    settings = jaccard.JaccardSettings(width=4, threshold=0.85)
    return jaccard.find_similar_groups(_read_documents(spark, data_dir), settings)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    deduped = repeats.remove_spans(
        docs, repeats.find_repeated_spans(docs, window=35), "n_removed"
    )
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    word_count_sql = (
        "octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept != '')"
    )
    return deduped.withColumn("kept", normalized_text).selectExpr(
        "doc_id",
        f"n_removed + {word_count_sql} AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    scores = suffix_tree.score_texts(_read_documents(spark, data_dir), ~_is_held_out(7))
    return scores.select(
        "doc_id", _is_held_out(7).alias("held_out"), *scores.columns[1:]
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the text round-trips."""
    return pieces.encode(
        _read_documents(spark, data_dir), load_default_vocabulary(), verify=True
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with weights fit on markup-derived labels."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    weights = main_text.fit_weights(main_text.label_by_markup(pages))
    extracted = main_text.extract_main_text(pages, weights)
    return extracted.withColumn("n_chars", length("text").cast("long"))
