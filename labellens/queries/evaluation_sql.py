"""DuckDB reference SQL for the evaluation queries."""

from __future__ import annotations

from labellens.queries.errors_sql import GROUP_PERFORMANCE, PARTIAL_MISSES
from labellens.queries.inputs_sql import (
    ALIGNED_LOGIT_CTES,
    COMPLETE_ROWS_CTE,
    MODEL_ORDER,
    PREDICTION_COLUMNS,
    RARE_LABELS,
    SCORE_CTES,
    TEXT_CTES,
    roc_auc_sql,
    confusion_counts_sql,
    overall_metrics_sql,
    precision_recall_f1_sql,
    ratio,
    row_outcomes_sql,
)

PER_LABEL_METRICS = f"""
WITH {SCORE_CTES}
SELECT model, label, {precision_recall_f1_sql()},
    tp AS true_positive, fp AS false_positive, fn AS false_negative, tn AS true_negative,
    {ratio("fp", "fp + tn")} AS false_positive_rate,
    {ratio("fn", "fn + tp")} AS false_negative_rate,
    tp + fn AS positive_count_in_validation
FROM ({confusion_counts_sql("cells", "model, label")})
"""

PER_LABEL_ROC_AUC = f"WITH {SCORE_CTES} {roc_auc_sql('cells', 'model, label')}"

PER_LABEL_METRICS_EXTENDED = f"""
SELECT metrics.*, roc_auc
FROM ({PER_LABEL_METRICS}) metrics JOIN ({PER_LABEL_ROC_AUC}) USING (model, label)
"""

CLASSIFICATION_REPORT = f"""
WITH {SCORE_CTES},
by_label AS (
    SELECT model, label, {precision_recall_f1_sql()}, tp + fn AS support FROM ({confusion_counts_sql("cells", "model, label")})
),
by_row AS (SELECT model, {precision_recall_f1_sql()}, tp + fn AS support FROM ({row_outcomes_sql("cells", "model")}))
SELECT * FROM by_label
UNION ALL
SELECT model, 'micro avg', {precision_recall_f1_sql()}, tp + fn FROM ({confusion_counts_sql("cells", "model")})
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM by_label GROUP BY model
UNION ALL
SELECT model, 'weighted avg', {ratio('sum("precision" * support)', "sum(support)")},
    {ratio("sum(recall * support)", "sum(support)")}, {ratio("sum(f1 * support)", "sum(support)")},
    sum(support)::BIGINT
FROM by_label GROUP BY model
UNION ALL
SELECT model, 'samples avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM by_row GROUP BY model
"""

OVERALL_COMPARISON = f"""
WITH {SCORE_CTES}
SELECT model, row_number() OVER (ORDER BY {MODEL_ORDER})::INT AS model_rank, micro_f1, macro_f1,
    weighted_f1, hamming_loss, exact_match_accuracy, macro_roc_auc, average_predicted_labels
FROM ({overall_metrics_sql("cells")})
"""

PER_LABEL_COMPARISON = f"""
SELECT model, label, "precision", recall, f1, false_positive, false_negative
FROM ({PER_LABEL_METRICS})
"""

GROUP_COMPARISON = f"""
SELECT * REPLACE (replace("group", '_comments', '') AS "group")
FROM ({GROUP_PERFORMANCE}) WHERE "group" != 'clean_comments'
"""

PARTIAL_MISS_COMPARISON = f"""
SELECT * EXCLUDE (is_rare_label, true_pair_count) FROM ({PARTIAL_MISSES}) WHERE is_rare_label
"""

RARE_LABEL_METRICS = f"""
WITH {SCORE_CTES}, {ALIGNED_LOGIT_CTES},
both_sources AS (
    SELECT 'scores' AS source, model, label, y, p FROM cells
    UNION ALL SELECT 'logits', model, label, y, p FROM aligned_cells
)
SELECT source, model, label, tp + fn AS support, {precision_recall_f1_sql()},
    fp AS false_positive, fn AS false_negative
FROM ({confusion_counts_sql("both_sources", "source, model, label")}) WHERE label IN {RARE_LABELS}
"""

EXTENDED_OVERALL_METRICS = f"""
WITH {SCORE_CTES}
SELECT model, metric, value
FROM (
    SELECT *, exact_match_accuracy AS subset_accuracy_exact_match, roc_auc AS micro_roc_auc
    FROM ({overall_metrics_sql("cells")}) JOIN ({roc_auc_sql("cells", "model")}) USING (model)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (
    micro_f1, macro_f1, weighted_f1, hamming_loss, subset_accuracy_exact_match, micro_roc_auc,
    macro_roc_auc
))
"""

RUN_SUMMARY = f"""
WITH {COMPLETE_ROWS_CTE}, {SCORE_CTES}
SELECT 'dataset' AS section, 'all' AS model, 'all' AS label, 'n_rows' AS metric,
    count(*)::DOUBLE AS value
FROM complete
UNION ALL SELECT 'dataset', 'all', 'all', 'default_threshold', 0.5
UNION ALL
SELECT 'overall', model, 'all', metric, value FROM ({overall_metrics_sql("cells")})
UNPIVOT (value FOR metric IN (micro_f1, macro_f1, weighted_f1, hamming_loss))
UNION ALL
SELECT 'per_label', model, label, metric, value FROM ({PER_LABEL_METRICS})
UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (model, label))))
"""

PREDICTION_TABLE = f"""
WITH {SCORE_CTES}, {TEXT_CTES} SELECT score_id, {PREDICTION_COLUMNS} FROM scores LEFT JOIN texts USING (id)
"""
