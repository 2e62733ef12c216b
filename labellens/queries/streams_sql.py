"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    ALIGNED_LOGIT_CTES,
    RARE_LABELS,
    SCORE_CTES,
    confusion_counts_sql,
    per_label,
    precision_recall_f1_sql,
)
from labellens.queries.linear_sql import SAVED_MODEL_SCORES

COMMENT_FLAGS = f"""
SELECT id, label, probability, threshold
FROM (
    SELECT id, unnest([{per_label("'{label}'")}]) AS label,
        unnest([{per_label("prob_{label}")}]) AS probability
    FROM ({SAVED_MODEL_SCORES})
) JOIN saved_labels USING (label) WHERE probability >= threshold
"""

DAILY_LABEL_METRICS = f"""
WITH {SCORE_CTES},
dated AS (
    SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS day
    FROM cells WHERE scored_at IS NOT NULL
)
SELECT day, model, label, tp AS true_positive, fp AS false_positive, fn AS false_negative,
    tn AS true_negative, {precision_recall_f1_sql()}
FROM ({confusion_counts_sql("dated", "day, model, label")})
"""

NEURAL_PARTIAL_MISSES = f"""
WITH {ALIGNED_LOGIT_CTES}
SELECT own.model, own.label AS specific_label,
    count(*) FILTER (parent.y AND parent.p AND own.y) AS toxic_caught_count,
    count(*) FILTER (parent.y AND parent.p AND own.y AND NOT own.p) AS partial_miss_count,
    partial_miss_count / nullif(toxic_caught_count, 0) AS partial_miss_rate
FROM aligned_cells own JOIN aligned_cells parent USING (score_id)
WHERE own.label IN {RARE_LABELS} AND parent.label = 'toxic' GROUP BY own.model, own.label
"""
