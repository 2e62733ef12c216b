"""Join the raw outputs of external models to the labelled corpus.

An output is ``(output_id, model, id, produced_at, logits)``. Outputs may be duplicated, malformed
or superseded by a rerun, and the results must not depend on arrival order.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal, explode_records
from labellens.functions.numeric import is_finite_vector, sigmoid
from labellens.operators.metrics import count_outcomes
from labellens.operators.prepare import with_clean_text
from labellens.operators.relational import join_skewed, deduplicate_by_key
from labellens.spec import DEFAULT_THRESHOLD, LabelSpec

# Ordering columns for deduplication: the row with the highest values is kept per id and model.
RECENCY_COLUMNS = ("produced_at", "output_id")


def _has_valid_logits(spec: LabelSpec) -> str:
    return is_finite_vector("logits", len(spec.labels))


def _meets_threshold(logit: str, threshold: float) -> str:
    if not 0 < threshold < 1:
        raise ValueError(f"A threshold must lie between 0 and 1, not {threshold}")
    return f"int({logit} >= {literal(log(threshold / (1 - threshold)))})"


def expand_logits(
    outputs: DataFrame, spec: LabelSpec, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace the ``logits`` array with ``logit_``, ``prob_`` and ``pred_<label>`` columns.

    A label is predicted when its probability is at least ``threshold``. The comparison uses the
    logit, because the probability of a logit just below 0 rounds to 0.5.
    """
    label_columns = {}
    for index, label in enumerate(spec.labels):
        logit = f"logits[{index}]"
        label_columns[f"logit_{label}"] = logit
        label_columns[f"prob_{label}"] = sigmoid(logit)
        label_columns[f"pred_{label}"] = _meets_threshold(logit, threshold)
    return outputs.select("*", *columns(**label_columns)).drop("logits")


def logits_to_scored(
    outputs: DataFrame, spec: LabelSpec, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a probability and a prediction per valid output and label, dropping duplicates."""
    # Fixed-width columns let Spark deduplicate by hash aggregation; an array would require a sort.
    logits = {
        f"logit_{label}": f"logits[{index}]" for index, label in enumerate(spec.labels)
    }
    valid_outputs = outputs.filter(_has_valid_logits(spec)).select(
        "output_id", "model", "id", *columns(**logits)
    )
    label_records = explode_records(
        {
            "label": literal(label),
            "prob": sigmoid(logit),
            "pred": _meets_threshold(logit, threshold),
        }
        for label, logit in zip(spec.labels, logits)
    )
    scored = valid_outputs.distinct().select("output_id", "model", "id", label_records)
    return scored.select("output_id", "label", "model", "id", "prob", "pred")


def get_latest_outputs(outputs: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return the latest valid output for each comment and model."""
    valid_outputs = outputs.filter(f"id IS NOT NULL AND {_has_valid_logits(spec)}")
    return deduplicate_by_key(
        valid_outputs.select("id", "model", *RECENCY_COLUMNS, "logits"),
        ["id", "model"],
        RECENCY_COLUMNS,
    )


def align_predictions(
    outputs: DataFrame,
    examples: DataFrame,
    spec: LabelSpec,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Join examples to each model's latest output by id, returning scored rows with cleaned text."""
    joined = join_skewed(
        with_clean_text(examples), get_latest_outputs(outputs, spec), ["id"]
    )
    return expand_logits(joined, spec, threshold)


def count_aligned_outcomes(
    outputs: DataFrame, examples: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Count the outcomes of ``align_predictions`` without shuffling text or duplicate rows.

    Examples are pre-aggregated by id and labels, which reduces a hot id to at most 2^L rows.
    """
    label_counts = examples.groupBy("id", *spec.per_label("true")).agg(
        *columns(row_count="count(*)")
    )
    return count_outcomes(
        expand_logits(get_latest_outputs(outputs, spec), spec).join(label_counts, "id"),
        spec,
    )


def audit_alignment(
    outputs: DataFrame, examples: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Count each model's received outputs by alignment status, along with its unscored examples."""
    reject_reason = f"CASE WHEN id IS NULL THEN 'no_id' WHEN NOT {_has_valid_logits(spec)} THEN 'bad_logits' END"
    per_comment = (
        outputs.groupBy("model", "id", *columns(fault=reject_reason))
        .agg(*columns(received="count(*)", different="count(DISTINCT output_id)"))
        .join(examples.groupBy("id").agg(*columns(matches="count(*)")), "id", "left")
    )
    return per_comment.groupBy("model").agg(
        *columns(
            received_count="sum(received)",
            redelivered_count="sum(received - different)",
            no_id_count="sum(if(fault = 'no_id', different, 0))",
            bad_logits_count="sum(if(fault = 'bad_logits', different, 0))",
            superseded_count="sum(if(fault IS NULL, different - 1, 0))",
            unmatched_count="count_if(fault IS NULL AND matches IS NULL)",
            aligned_count="count_if(fault IS NULL AND matches IS NOT NULL)",
            unscored_count=f"{examples.count()}L - sum(if(fault IS NULL, coalesce(matches, 0), 0))",
        )
    )
