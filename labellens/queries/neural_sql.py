"""DuckDB SQL equivalents of the neural input and output queries."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    ALIGNED_LOGIT_CTES,
    COMPLETE_ROWS_CTE,
    LABELS,
    HAS_VALID_LOGITS,
    overall_metrics_sql,
    per_label,
)

LABEL_VECTORS = f"""
WITH {COMPLETE_ROWS_CTE} SELECT id, split, clean_text AS text, [{LABELS}]::FLOAT[] AS labels FROM complete
"""

SCORED_LOGITS = f"""
SELECT output_id, label, model, id, 1 / (1 + exp(-logit::DOUBLE)) AS prob, (logit >= 0)::INT AS pred
FROM (
    SELECT *, unnest([{per_label("'{label}'")}]) AS label, unnest(logits) AS logit
    FROM (SELECT DISTINCT * FROM neural_logits WHERE {HAS_VALID_LOGITS})
)
"""

_LOGIT_PREDICTION_COLUMNS = per_label("""
    {label} AS true_{label}, (logits[{place}] >= 0)::INT AS pred_{label},
    1 / (1 + exp(-logits[{place}]::DOUBLE)) AS prob_{label}""")

ALIGNED_PREDICTIONS = f"""
WITH {ALIGNED_LOGIT_CTES} SELECT model, id, output_id, clean_text AS comment_text, {_LOGIT_PREDICTION_COLUMNS} FROM aligned
"""

ALIGNMENT_AUDIT = f"""
WITH {ALIGNED_LOGIT_CTES},
fates AS (
    SELECT model, CASE
        WHEN row_number() OVER (PARTITION BY output_id) > 1 THEN 'redelivered'
        WHEN id IS NULL THEN 'no_id'
        WHEN NOT {HAS_VALID_LOGITS} THEN 'bad_logits'
        WHEN output_id NOT IN (SELECT output_id FROM latest) THEN 'superseded'
        WHEN id NOT IN (SELECT id FROM complete) THEN 'unmatched'
        ELSE 'aligned' END AS fate
    FROM neural_logits
)
SELECT model, count(*) AS received_count,
    count(*) FILTER (fate = 'redelivered') AS redelivered_count,
    count(*) FILTER (fate = 'no_id') AS no_id_count,
    count(*) FILTER (fate = 'bad_logits') AS bad_logits_count,
    count(*) FILTER (fate = 'superseded') AS superseded_count,
    count(*) FILTER (fate = 'unmatched') AS unmatched_count,
    count(*) FILTER (fate = 'aligned') AS aligned_count,
    (SELECT count(*) FROM complete)
        - (SELECT count(*) FROM aligned WHERE aligned.model = fates.model) AS unscored_count
FROM fates GROUP BY model
"""

NEURAL_OVERALL = f"""
WITH {ALIGNED_LOGIT_CTES}
SELECT model, comment_count, micro_f1, macro_f1, weighted_f1, hamming_loss, exact_match_accuracy,
    macro_roc_auc
FROM ({overall_metrics_sql("aligned_cells", "logit")})
"""
