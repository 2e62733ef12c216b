"""DuckDB SQL equivalents of the threshold queries."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    GROUP_METRIC_COLUMNS,
    RARE_LABELS,
    SCORE_CTES,
    confusion_counts_sql,
    unpivot_labels_sql,
    per_label,
    precision_recall_f1_sql,
    row_outcomes_sql,
    valid_scores_sql,
)

_PR_CURVE_CTES = f"""tuning AS ({valid_scores_sql("tuning_scores")}),
tuning_cells AS ({unpivot_labels_sql("tuning")}),
curve AS (
    SELECT DISTINCT model, label, prob AS threshold, {precision_recall_f1_sql()}
    FROM (
        SELECT model, label, prob, sum(y::INT) OVER reached AS tp, count(*) OVER reached - tp AS fp,
            sum(y::INT) OVER (PARTITION BY model, label) - tp AS fn
        FROM tuning_cells WINDOW reached AS (PARTITION BY model, label ORDER BY prob DESC)
    )
)"""

_SELECTED_THRESHOLD_CTES = f"""{_PR_CURVE_CTES},
selected AS (
    SELECT model, label,
        least(greatest(threshold, 0.01::DOUBLE), 0.99::DOUBLE) AS selected_threshold
    FROM curve QUALIFY row_number() OVER (PARTITION BY model, label ORDER BY f1 DESC, threshold) = 1
)"""

_THRESHOLD_VARIANT_CTES = f"""{SCORE_CTES}, {_SELECTED_THRESHOLD_CTES},
variants AS (
    SELECT score_id, model, id, label, y, prob, selected_threshold IS NOT NULL AS is_tuned,
        unnest(['default', 'tuned']) AS variant,
        unnest([0.5, coalesce(selected_threshold, 0.5)]) AS threshold
    FROM cells LEFT JOIN selected USING (model, label)
),
decided AS (SELECT *, prob >= threshold AS p FROM variants)"""

PRECISION_RECALL_CURVE = f"WITH {_PR_CURVE_CTES} SELECT * FROM curve"

THRESHOLD_REPORT = f"""
WITH {_SELECTED_THRESHOLD_CTES},
tuned_cells AS (
    SELECT * REPLACE (prob >= selected_threshold AS p)
    FROM tuning_cells JOIN selected USING (model, label)
)
SELECT model, label, selected_threshold, {precision_recall_f1_sql("d.tp", "d.fp", "d.fn", "default_")},
    {precision_recall_f1_sql("t.tp", "t.fp", "t.fn", "tuned_")}
FROM ({confusion_counts_sql("tuning_cells", "model, label")}) d
JOIN ({confusion_counts_sql("tuned_cells", "model, label, selected_threshold")}) t USING (model, label)
"""

TUNED_DECISIONS = f"""
WITH {_THRESHOLD_VARIANT_CTES}
SELECT score_id, model, id, is_tuned,
    {per_label("max(p::INT) FILTER (label = '{label}') AS pred_{label}")},
    (count(*) FILTER (p != (prob >= 0.5)))::INT AS num_changed_labels
FROM decided WHERE variant = 'tuned' GROUP BY score_id, model, id, is_tuned
"""

TUNED_PER_LABEL_COMPARISON = f"""
WITH {_THRESHOLD_VARIANT_CTES}
SELECT model, variant, label, threshold, {precision_recall_f1_sql()}, fp AS false_positive, fn AS false_negative
FROM ({confusion_counts_sql("decided", "model, variant, label, threshold")})
"""

TUNED_GROUP_COMPARISON = f"""
WITH {_THRESHOLD_VARIANT_CTES}
SELECT model, variant, if(tp + fn = 1, 'single_label', 'multi_label') AS "group", {GROUP_METRIC_COLUMNS}
FROM ({row_outcomes_sql("decided", "model, variant")}) WHERE tp + fn > 0
GROUP BY model, variant, "group"
"""

TUNED_PARTIAL_MISS_COMPARISON = f"""
WITH {_THRESHOLD_VARIANT_CTES}
SELECT own.model, variant, own.label AS specific_label,
    count(*) FILTER (parent.y AND parent.p AND own.y) AS toxic_caught_count,
    count(*) FILTER (parent.y AND parent.p AND own.y AND NOT own.p) AS partial_miss_count,
    partial_miss_count / nullif(toxic_caught_count, 0) AS partial_miss_rate
FROM decided own JOIN decided parent USING (score_id, variant)
WHERE own.label IN {RARE_LABELS} AND parent.label = 'toxic' GROUP BY own.model, variant, own.label
"""
