"""Ingest delivered CSV files into a typed corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators.profile import missing_values, count_row_patterns
from labellens.runtime import run_concurrently
from labellens.sources import deliveries
from labellens.sources.reports import write_reports
from labellens.sources.tables import write_table
from labellens.spec import LabelSpec


def _ingest_corpus(
    validated: deliveries.ValidatedDeliveries, output: str, spec: LabelSpec
) -> DataFrame:
    reports = {
        "refused_files": deliveries.refused_files(validated),
        "missing_values": missing_values(
            count_row_patterns(validated.records, spec), spec
        ),
    }
    corpus, _ = run_concurrently(
        validated.records.sparkSession,
        lambda: write_table(
            deliveries.get_accepted_records(validated, spec), output, "corpus"
        ),
        lambda: write_reports(reports, output),
    )
    return corpus


def run_corpus_ingest(files: DataFrame, output: str, spec: LabelSpec) -> DataFrame:
    """Write the complete records from accepted files to the ``corpus`` table and return it.

    Also writes ``refused_files``, with the rejection reasons, and ``missing_values``, which covers
    files with all required columns and is computed before incomplete records are dropped.
    """
    with deliveries.delivered_rows(files, spec) as validated:
        return _ingest_corpus(validated, output, spec)


def run_folder_ingest(
    spark: SparkSession, folder: str, output: str, spec: LabelSpec
) -> DataFrame:
    """Ingest ``.csv`` files of any size under ``folder``; see ``run_corpus_ingest``."""
    with deliveries.delivered_files(spark, [folder], spec) as validated:
        return _ingest_corpus(validated, output, spec)
