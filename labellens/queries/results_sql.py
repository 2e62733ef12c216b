"""DuckDB SQL equivalents of the queries on saved results."""

from __future__ import annotations

from labellens.queries.inputs_sql import LISTED_MODELS, MODEL_ORDER, RARE_LABELS

COMBINED_RESULTS = """
SELECT 'linear' AS source, * FROM linear_results
UNION ALL BY NAME
SELECT 'neural' AS source, * EXCLUDE run_mode FROM neural_results WHERE run_mode = 'final'
"""


def _deduplicate_results_sql(condition: str, key_cols: str) -> str:
    return f"""
    SELECT * FROM ({COMBINED_RESULTS}) WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY {key_cols} ORDER BY source = 'neural' DESC, result_id DESC
    ) = 1"""


def _results_by_kind_sql(kind: str) -> str:
    return _deduplicate_results_sql(f"kind = '{kind}'", "study_id, model, item")


RESULT_FILE_CHECK = """
WITH files AS (
    SELECT study_id, 'linear_' || kind AS name FROM linear_results
    UNION SELECT study_id, if(run_mode = 'final', 'neural_' || kind, '') FROM neural_results
),
absent AS (
    SELECT study_id, [wanted FOR wanted IN [
        'linear_overall', 'linear_per_label', 'linear_group', 'linear_partial_miss',
        'neural_overall', 'neural_per_label', 'neural_group', 'neural_partial_miss'
    ] IF NOT list_contains(present, wanted)] AS names
    FROM (SELECT study_id, list(name) AS present FROM files GROUP BY study_id)
)
SELECT study_id, (8 - len(names))::INT AS present_count,
    coalesce(array_to_string(names, ', '), '') AS missing_files, len(names) = 0 AS is_complete
FROM absent
"""

CURRENT_RESULTS = f"""
SELECT study_id, kind, model, item, * EXCLUDE (study_id, kind, model, item)
FROM ({_deduplicate_results_sql("true", "study_id, kind, model, item")})
"""

_RANKED_OVERALL = f"""
SELECT study_id, model,
    row_number() OVER (PARTITION BY study_id ORDER BY {MODEL_ORDER})::INT AS model_rank,
    micro_f1, macro_f1, weighted_f1, hamming_loss, exact_match_accuracy, macro_roc_auc
FROM ({_deduplicate_results_sql("kind = 'overall'", "study_id, model")})
"""

FINAL_OVERALL = f"""
{_RANKED_OVERALL} WHERE study_id IN (SELECT study_id FROM ({RESULT_FILE_CHECK}) WHERE is_complete)
"""

F1_BY_MODEL = (
    f"SELECT study_id, model, model_rank, micro_f1, macro_f1 FROM ({_RANKED_OVERALL})"
)

FINAL_PER_LABEL = f"""
SELECT study_id, model, item AS label, item IN {RARE_LABELS} AS is_rare_label, "precision", recall,
    f1, false_positive, false_negative
FROM ({_results_by_kind_sql("per_label")})
"""

FINAL_GROUPS = f"""
SELECT study_id, model, item AS "group", comment_count, exact_match_accuracy, micro_recall, micro_f1
FROM ({_results_by_kind_sql("group")})
"""

FINAL_PARTIAL_MISSES = f"""
SELECT study_id, model, item AS specific_label, toxic_caught_count, partial_miss_count,
    partial_miss_rate
FROM ({_results_by_kind_sql("partial_miss")})
"""


def _rare_label_pivot_sql(kind: str, metric_col: str) -> str:
    return f"""
WITH rare AS (SELECT * FROM ({_results_by_kind_sql(kind)}) WHERE item IN {RARE_LABELS}),
grid AS (
    SELECT study_id, unnest({LISTED_MODELS}) AS model, unnest([1, 2, 3, 4]) AS model_rank
    FROM (SELECT DISTINCT study_id FROM rare)
)
SELECT study_id, model, model_rank,
    max({metric_col}) FILTER (item = 'identity_hate') AS identity_hate,
    max({metric_col}) FILTER (item = 'severe_toxic') AS severe_toxic,
    max({metric_col}) FILTER (item = 'threat') AS threat
FROM grid LEFT JOIN rare USING (study_id, model) GROUP BY study_id, model, model_rank
"""


RARE_RECALL_PIVOT = _rare_label_pivot_sql("per_label", "recall")

PARTIAL_MISS_PIVOT = _rare_label_pivot_sql("partial_miss", "partial_miss_rate")

GAINS_OVER_BASELINE = f"""
WITH complete AS (
    SELECT * FROM ({CURRENT_RESULTS})
    WHERE study_id IN (SELECT study_id FROM ({RESULT_FILE_CHECK}) WHERE is_complete)
),
figures AS (
    SELECT * FROM (UNPIVOT complete ON micro_f1, macro_f1, recall, partial_miss_rate)
    WHERE isfinite(value) AND kind = CASE name
        WHEN 'recall' THEN 'per_label' WHEN 'partial_miss_rate' THEN 'partial_miss'
        ELSE 'overall' END
),
pairs AS (
    SELECT own.model, item, name, own.value, base.value AS baseline, own.value - base.value AS gap
    FROM figures own JOIN figures base USING (study_id, item, name)
    WHERE own.model != 'baseline' AND base.model = 'baseline'
)
SELECT model, item, name AS metric, count(*) AS study_count,
    avg(value) AS mean_value, avg(baseline) AS mean_baseline,
    avg(gap) AS mean_difference, stddev_samp(gap) AS std_difference,
    count(*) FILTER (if(name = 'partial_miss_rate', gap < 0, gap > 0)) AS better_count,
    count(*) FILTER (if(name = 'partial_miss_rate', gap > 0, gap < 0)) AS worse_count
FROM pairs GROUP BY model, item, name
"""
