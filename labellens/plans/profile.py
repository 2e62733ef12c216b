"""Profile a labelled corpus before training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.functions.labels import weighted_count
from labellens.operators import profile
from labellens.operators.metrics import unpivot_metrics
from labellens.operators.prepare import (
    drop_incomplete_rows,
    corrupted_rows,
    validate_corpus,
)
from labellens.runtime import cached, checkpoint_concurrently
from labellens.sources.files import exists
from labellens.sources.reports import report_path, write_reports
from labellens.spec import LabelSpec

CORRUPTED_ROWS = "corrupted_rows"


@dataclass(frozen=True)
class CorpusProfile:
    """The results of profiling a corpus.

    Attributes:
        reports: The seven reports by name. The first column of each is its key.
        corrupted: The rows whose text is a spreadsheet error.
        size: A single-row DataFrame with the number of complete rows in ``n_rows``.
    """

    reports: dict[str, DataFrame]
    corrupted: DataFrame
    size: DataFrame

    def figures(self) -> DataFrame:
        """Unpivot all report metrics into ``(report, item, metric, value)``, excluding ranks."""
        corrupted_count = self.corrupted.agg(
            *columns(item=literal("all"), count="count(*)")
        )
        metric_dfs = []
        for name, report in {**self.reports, CORRUPTED_ROWS: corrupted_count}.items():
            keyed_df = report.drop("rank").withColumnRenamed(report.columns[0], "item")
            tagged_df = keyed_df.select(*columns(report=literal(name)), "*")
            metric_dfs.append(unpivot_metrics(tagged_df, ["report", "item"]))
        return reduce(DataFrame.union, metric_dfs)


def run_corpus_profile(
    corpus: DataFrame, output: str, spec: LabelSpec
) -> CorpusProfile:
    """Write the data quality and label reports from a single scan of the corpus.

    Corrupted and duplicate texts are reported but not removed.

    Raises:
        ValueError: If a required column is missing or a label is not 0 or 1; nothing is written.
    """
    with cached(profile.extract_text_metadata(corpus, spec)) as text_metadata:
        complete_rows = drop_incomplete_rows(text_metadata, spec)
        row_patterns, duplicates, length_stats, corrupted = checkpoint_concurrently(
            profile.count_row_patterns(text_metadata, spec),
            profile.duplicate_summary(complete_rows, spec),
            profile.text_length_stats(complete_rows),
            corrupted_rows(complete_rows, spec),
        )
    label_sets = validate_corpus(row_patterns, spec)
    reports = {
        "missing_values": profile.missing_values(row_patterns, spec),
        "duplicate_summary": duplicates,
        "text_length_stats": length_stats,
        "label_distribution": profile.label_distribution(label_sets, spec),
        "label_count_summary": profile.label_count_summary(label_sets, spec),
        "cooccurrence_matrix": profile.cooccurrence_matrix(label_sets, spec),
        "pairwise_cooccurrence": profile.pairwise_cooccurrence(label_sets, spec),
    }
    has_previous_report = exists(
        corpus.sparkSession, report_path(output, CORRUPTED_ROWS)
    )
    optional_reports = (
        {CORRUPTED_ROWS: corrupted}
        if has_previous_report or not corrupted.isEmpty()
        else {}
    )
    write_reports({**reports, **optional_reports}, output)
    return CorpusProfile(
        reports, corrupted, label_sets.agg(*columns(n_rows=weighted_count()))
    )
