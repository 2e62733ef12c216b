"""DuckDB reference SQL for the error analysis queries."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    GROUP_METRIC_COLUMNS,
    PREDICTION_COLUMNS,
    RARE_LABELS,
    SCORE_CTES,
    TERMS,
    TEXT_CTES,
    WORDS,
    per_label,
    ratio,
    row_outcomes_sql,
)

_LABEL_SETS = f"""
    concat_ws(', ', {per_label("if(true_{label} = 1, '{label}', NULL)")}) AS true_labels,
    concat_ws(', ', {per_label("if(prob_{label} >= 0.5, '{label}', NULL)")}) AS predicted_labels"""

_ERROR_TYPE = "if(y, 'false_negative', 'false_positive') AS error_type"

_LATEST_SCORE_CTES = f"""{SCORE_CTES},
latest AS (SELECT * FROM cells QUALIFY score_id = max(score_id) OVER (PARTITION BY model, id))"""

PARTIAL_MISSES = f"""
WITH {SCORE_CTES}
SELECT model, label AS specific_label, label IN {RARE_LABELS} AS is_rare_label,
    count(*) FILTER (true_toxic = 1 AND y) AS true_pair_count,
    count(*) FILTER (true_toxic = 1 AND y AND prob_toxic >= 0.5) AS toxic_caught_count,
    count(*) FILTER (true_toxic = 1 AND y AND prob_toxic >= 0.5 AND NOT p) AS partial_miss_count,
    partial_miss_count / nullif(toxic_caught_count, 0) AS partial_miss_rate
FROM cells WHERE label != 'toxic' GROUP BY model, label
"""

GROUP_PERFORMANCE = f"""
WITH {SCORE_CTES}
SELECT model,
    ['clean', 'single_label', 'multi_label'][least(tp + fn, 2) + 1] || '_comments' AS "group",
    {GROUP_METRIC_COLUMNS}
FROM ({row_outcomes_sql("cells", "model")}) GROUP BY model, "group"
"""

COOCCURRENCE_ERRORS = f"""
WITH {SCORE_CTES}
SELECT a.model, a.label AS label_a, b.label AS label_b, count(*) AS true_cooccurrence_count,
    avg((a.p AND b.p)::INT) AS both_labels_detected_rate,
    1 - both_labels_detected_rate AS at_least_one_label_missed_rate,
    avg((NOT a.p AND NOT b.p)::INT) AS both_labels_missed_rate,
    row_number() OVER (PARTITION BY a.model ORDER BY count(*) DESC, a.place, b.place)::INT AS rank
FROM cells a JOIN cells b ON a.score_id = b.score_id AND a.place < b.place
WHERE a.y AND b.y GROUP BY a.model, a.label, b.label, a.place, b.place
"""

LABEL_SET_CONFUSION = f"""
WITH {SCORE_CTES}
SELECT model, true_labels, predicted_labels, count(*) AS comment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY model, true_labels) AS share_of_true_set,
    true_labels = predicted_labels AS is_exact_match
FROM (SELECT model, {_LABEL_SETS} FROM scores) GROUP BY model, true_labels, predicted_labels
"""

PARTIAL_MISS_EXAMPLES = f"""
WITH {SCORE_CTES}, {TEXT_CTES}
SELECT model, label AS missed_label,
    row_number() OVER (PARTITION BY model, label ORDER BY prob, id, score_id)::INT AS rank,
    score_id, id, {_LABEL_SETS}, prob AS specific_label_probability, comment_text
FROM cells LEFT JOIN texts USING (id)
WHERE label != 'toxic' AND true_toxic = 1 AND prob_toxic >= 0.5 AND y AND NOT p QUALIFY rank <= 5
"""

REPRESENTATIVE_ERRORS = f"""
WITH {SCORE_CTES}, {TEXT_CTES}
SELECT model, label, {_ERROR_TYPE},
    row_number() OVER (PARTITION BY model, label, y ORDER BY if(y, prob, -prob), id, score_id)::INT
        AS rank,
    score_id, id, prob AS predicted_probability, {_LABEL_SETS}, comment_text
FROM cells LEFT JOIN texts USING (id) WHERE y != p QUALIFY rank <= 3
"""

ERROR_SLICES = f"""
WITH {SCORE_CTES}, {TEXT_CTES}
SELECT score_id, label, {_ERROR_TYPE}, {PREDICTION_COLUMNS}
FROM cells LEFT JOIN texts USING (id) WHERE y != p
"""

ERRORS_BY_TEXT_LENGTH = f"""
WITH {SCORE_CTES}, {TEXT_CTES},
lengths AS (SELECT id, len(regexp_extract_all(comment_text, '[^ ]+')) AS words FROM texts)
SELECT model,
    CASE WHEN words >= 128 THEN '128+' WHEN words >= 64 THEN '64-127' WHEN words >= 32 THEN '32-63'
        WHEN words >= 16 THEN '16-31' WHEN words >= 0 THEN '0-15' ELSE 'unknown' END AS length_band,
    count(*) AS comment_count, avg((fp + fn = 0)::INT) AS exact_match_accuracy,
    sum(fp)::BIGINT AS false_positive, sum(fn)::BIGINT AS false_negative,
    {ratio("2 * sum(tp)", "sum(2 * tp + fp + fn)")} AS micro_f1
FROM ({row_outcomes_sql("cells", "model, id")}) LEFT JOIN lengths USING (id) GROUP BY model, length_band
"""

ERROR_TERMS = f"""
WITH {SCORE_CTES}, {TEXT_CTES},
held AS (
    SELECT id, unnest(list_distinct({TERMS})) AS term FROM (SELECT id, {WORDS} AS words FROM texts)
),
per_id AS (
    SELECT id, label, y, count(*) AS at_risk, count(*) FILTER (y != p) AS wrong
    FROM cells SEMI JOIN texts USING (id) GROUP BY ALL
),
totals AS (SELECT label, y, sum(at_risk) AS r, sum(wrong) AS e FROM per_id GROUP BY ALL),
per_term AS (
    SELECT label, y, term, sum(at_risk)::BIGINT AS row_count, sum(wrong)::BIGINT AS error_count
    FROM per_id JOIN held USING (id) GROUP BY ALL
)
SELECT label, {_ERROR_TYPE},
    row_number() OVER (
        PARTITION BY label, y ORDER BY error_count * r - row_count * e DESC, term
    )::INT AS rank,
    term, row_count, error_count, (error_count * r - row_count * e) / r AS excess_errors
FROM per_term JOIN totals USING (label, y) WHERE error_count * r > row_count * e QUALIFY rank <= 20
"""

ERRORS_AGAINST_BASELINE = f"""
WITH {_LATEST_SCORE_CTES}
SELECT own.model, label, count(*) AS shared_count,
    count(*) FILTER (own.y = own.p AND base.y = base.p) AS both_right_count,
    count(*) FILTER (own.y != own.p AND base.y != base.p) AS both_wrong_count,
    count(*) FILTER (own.y = own.p AND base.y != base.p) AS repaired_count,
    count(*) FILTER (own.y != own.p AND base.y = base.p) AS broken_count
FROM latest own JOIN latest base USING (id, label)
WHERE own.model != 'baseline' AND base.model = 'baseline' GROUP BY ALL
"""

SHARED_ERRORS = f"""
WITH {_LATEST_SCORE_CTES}
SELECT id, label, count(*) AS model_count, count(*) FILTER (p AND NOT y) AS false_positive_count,
    count(*) FILTER (y AND NOT p) AS false_negative_count, avg(prob) AS mean_probability
FROM latest GROUP BY id, label HAVING count(*) >= 2 AND count(*) FILTER (y != p) > count(*) / 2
"""
