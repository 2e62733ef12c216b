"""Track partial misses on rare labels over a stream of neural output upserts.

A rerun may arrive weeks late and must retract the contribution of the output it replaces, so the
stream stores the latest output for each model and comment. Only comments with both the parent label
and a rare label contribute, which bounds that state to a few percent of the corpus regardless of
the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labellens.functions.expressions import any_of, columns, literal, explode_records
from labellens.functions.labels import is_true
from labellens.functions.numeric import divide_or_null
from labellens.operators.alignment import (
    RECENCY_COLUMNS,
    get_latest_outputs,
    expand_logits,
)
from labellens.operators.prepare import to_examples, validate_corpus
from labellens.operators.relational import broadcast_join_if_small, deduplicate_by_key
from labellens.runtime import cached, checkpointed
from labellens.spec import LabelSpec
from labellens.streaming.batches import start
from labellens.streaming.snapshots import SnapshotStore

PARTIAL_MISSES = "partial_misses"

_CONTRIBUTIONS = "contributions"
_KEY = ("model", "id")


def _get_counter_columns(spec: LabelSpec) -> list[str]:
    return [
        f"{outcome}_{label}" for label in spec.rare for outcome in ("caught", "missed")
    ]


def _count_true_label_pairs(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count the corpus rows per id where the parent label co-occurs with each rare label."""
    count_exprs = {
        f"pairs_{label}": f"count_if({is_true(spec.parent)} AND {is_true(label)})"
        for label in spec.rare
    }
    return (
        to_examples(validate_corpus(corpus, spec), spec)
        .groupBy("id")
        .agg(*columns(**count_exprs))
    )


def _get_predictions(outputs_df: DataFrame, spec: LabelSpec) -> DataFrame:
    predictions_df = expand_logits(get_latest_outputs(outputs_df, spec), spec)
    return predictions_df.select(*_KEY, *RECENCY_COLUMNS, *spec.per_label("pred"))


def _has_label_pairs(spec: LabelSpec) -> str:
    return any_of(f"pairs_{label} > 0" for label in spec.rare)


def _compute_contributions(
    predictions_df: DataFrame, pairs_df: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Compute the caught and missed counts contributed by each of a batch's latest outputs.

    Outputs that cannot contribute share a null id, which only records that their model has matched
    a corpus row.
    """
    exprs = {"id": f"if({_has_label_pairs(spec)}, id, NULL)"}
    for label in spec.rare:
        exprs[f"caught_{label}"] = f"pairs_{label} * pred_{spec.parent}"
        exprs[f"missed_{label}"] = (
            f"pairs_{label} * pred_{spec.parent} * (1 - pred_{label})"
        )
    return broadcast_join_if_small(pairs_df, predictions_df, ["id"]).select(
        "model", *RECENCY_COLUMNS, *columns(**exprs)
    )


def _has_new_model(predictions_df: DataFrame, previous_df: DataFrame | None) -> bool:
    if previous_df is None:
        return True
    return (
        not predictions_df.select("model")
        .distinct()
        .subtract(previous_df.select("model").distinct())
        .isEmpty()
    )


def _build_report(contributions_df: DataFrame, spec: LabelSpec) -> DataFrame:
    sum_columns = columns(
        **{name: f"sum({name})" for name in _get_counter_columns(spec)}
    )
    label_metrics = explode_records(
        {
            "specific_label": literal(label),
            spec.caught_col: f"caught_{label}",
            "partial_miss_count": f"missed_{label}",
            "partial_miss_rate": divide_or_null(f"missed_{label}", f"caught_{label}"),
        }
        for label in spec.rare
    )
    return (
        contributions_df.groupBy("model")
        .agg(*sum_columns)
        .select("model", label_metrics)
    )


def start_partial_miss_tracking(
    outputs_df: DataFrame,
    corpus: DataFrame,
    output: str,
    spec: LabelSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the ``partial_misses`` snapshots. Restarts need the same corpus.

    Raises:
        ValueError: If the corpus is invalid, or the spec has no parent label or no rare labels.
    """
    if spec.parent is None or not spec.rare:
        raise ValueError("Tracking partial misses needs a parent label and rare labels")
    all_pairs_df = checkpointed(_count_true_label_pairs(corpus, spec))
    nonzero_pairs_df = checkpointed(all_pairs_df.filter(_has_label_pairs(spec)))
    state_store = SnapshotStore(output, _CONTRIBUTIONS)
    report_store = SnapshotStore(output, PARTIAL_MISSES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = state_store.before(batch_df.sparkSession, batch_id)
        with cached(_get_predictions(batch_df, spec)) as predictions_df:
            # Ids without label pairs are only needed for models that have no corpus match yet.
            pairs_df = (
                all_pairs_df
                if _has_new_model(predictions_df, previous_df)
                else nonzero_pairs_df
            )
            candidates_df = _compute_contributions(predictions_df, pairs_df, spec)
            candidates_df = (
                candidates_df
                if previous_df is None
                else candidates_df.unionByName(previous_df)
            )
            state_store.publish(
                deduplicate_by_key(candidates_df, _KEY, RECENCY_COLUMNS), batch_id
            )
        report_store.publish(
            _build_report(
                state_store.before(batch_df.sparkSession, batch_id + 1), spec
            ),
            batch_id,
        )

    return start(outputs_df, output, process_batch, interval)
