"""Track daily classification metrics for each model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labellens.functions.expressions import columns
from labellens.operators.metrics import label_precision_recall_f1
from labellens.operators.predictions import add_predictions, filter_valid_scores
from labellens.runtime import cached
from labellens.spec import LabelSpec
from labellens.streaming.batches import start
from labellens.streaming.snapshots import SnapshotStore

DAILY_METRICS = "daily_label_metrics"

# The UTC date, regardless of the session time zone.
_SCORED_DATE_SQL = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def daily_label_metrics(scores: DataFrame, spec: LabelSpec) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per day, model and label.

    Accepts a batch or streaming DataFrame.
    """
    predictions = add_predictions(
        filter_valid_scores(scores, spec).filter("scored_at IS NOT NULL"), spec
    )
    predictions_with_day = predictions.select(
        "*", *columns(day=_SCORED_DATE_SQL, row_count="1")
    )
    return label_precision_recall_f1(
        predictions_with_day, spec, by=["day", "model"]
    ).drop("support", "comment_count")


def start_daily_metrics(
    scores: DataFrame, output: str, spec: LabelSpec, interval: str | None = None
) -> StreamingQuery:
    """Start a query that publishes a snapshot of ``daily_label_metrics`` for each micro-batch.

    There is no watermark, because late rows must still count towards their event date. The state
    is one row of counters per day and model, regardless of input volume.
    """
    snapshots = SnapshotStore(output, DAILY_METRICS)

    def publish_snapshot(metrics: DataFrame, batch_id: int) -> None:
        # State is only updated when a batch is computed, so compute it even if its snapshot exists.
        with cached(metrics):
            snapshots.publish(metrics, batch_id)

    return start(
        daily_label_metrics(scores, spec),
        output,
        publish_snapshot,
        interval,
        output_mode="complete",
    )
