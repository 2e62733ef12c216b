"""Flag comments as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labellens.operators.scoring import explode_predicted_labels
from labellens.sources.models import SavedTextModel
from labellens.sources.tables import repartition_small_scan
from labellens.streaming.batches import append_batch, start

FLAGS = "flags"


def start_flagging(
    comments: DataFrame, model: SavedTextModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``flags`` for each comment and label whose score meets the saved threshold.

    Args:
        comments: A streaming DataFrame with ``id`` and ``comment_text`` columns.
    """

    def flag_batch(batch_df: DataFrame, batch_id: int) -> None:
        flags_df = explode_predicted_labels(
            model.score(repartition_small_scan(batch_df)),
            model.linear.label_thresholds(),
            model.spec,
        )
        append_batch(flags_df, output, FLAGS, batch_id)

    return start(comments.select("id", "comment_text"), output, flag_batch, interval)
