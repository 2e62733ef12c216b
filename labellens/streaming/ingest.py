"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labellens.functions.expressions import columns, literal
from labellens.functions.numeric import divide_or_null
from labellens.operators.relational import aggregate_to_rows
from labellens.sources import deliveries
from labellens.spec import LabelSpec
from labellens.streaming.batches import append_batch, start
from labellens.streaming.snapshots import SnapshotStore

CORPUS = "corpus"
REFUSED_FILES = "refused_files"
LABEL_DISTRIBUTION = "label_distribution"


def _count_labels(records: DataFrame, spec: LabelSpec) -> DataFrame:
    label_aggregations = [
        {
            "label": literal(label),
            "record_count": "count(*)",
            "positive_count": f"count_if(`{label}` = 1)",
        }
        for label in spec.labels
    ]
    return aggregate_to_rows(records, label_aggregations)


def start_corpus_ingest(
    files: DataFrame, output: str, spec: LabelSpec, interval: str | None = None
) -> StreamingQuery:
    """Append accepted records to ``corpus`` and rejected files to ``refused_files``.

    ``label_distribution`` is updated incrementally from each micro-batch's counts, without
    rescanning the corpus. No watermark is set because late files must always be processed.
    """
    distribution_store = SnapshotStore(output, LABEL_DISTRIBUTION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with deliveries.validate_delivery_batch(batch_df, spec) as validated_batch:
            accepted_df = deliveries.get_accepted_records(validated_batch, spec)
            records = append_batch(accepted_df, output, CORPUS, batch_id)
            append_batch(
                deliveries.refused_files(validated_batch),
                output,
                REFUSED_FILES,
                batch_id,
            )
        totals_df = distribution_store.added_up(
            _count_labels(records, spec), ["label"], batch_id
        )
        rate_columns = columns(
            positive_rate=divide_or_null("positive_count", "record_count")
        )
        distribution_store.publish(totals_df.select("*", *rate_columns), batch_id)

    return start(files, output, process_batch, interval)
