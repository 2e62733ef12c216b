"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from labellens.spec import TOXIC_COMMENTS


def per_label(template: str, separator: str = ", ") -> str:
    """Format a template with each ``{label}`` and its 1-based index ``{place}``, then join."""
    labels = enumerate(TOXIC_COMMENTS.labels, 1)
    return separator.join(
        template.format(label=label, place=index) for index, label in labels
    )


def clean_text_sql(text_expr: str) -> str:
    """Build an expression that collapses and trims whitespace."""
    return rf"trim(regexp_replace({text_expr}, '[\t-\r\x1c-\x1f\x85\p{{Z}}]+', ' ', 'g'), ' ')"


def id_hash_sql(salt: str) -> str:
    """Build the salted 32-bit id hash expression used to assign rows to splits."""
    return f"('0x' || md5('42:{salt}:' || id)[:8])::BIGINT"


def ratio(part: str, total: str) -> str:
    """Build a ``part / total`` expression that returns zero on division by zero."""
    return f"coalesce(({part}) / nullif({total}, 0), 0)"


def precision_recall_f1_sql(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", prefix: str = ""
) -> str:
    """Build the precision, recall and F1 column expressions."""
    return f"""
    {ratio(tp, f"{tp} + {fp}")} AS "{prefix}precision",
    {ratio(tp, f"{tp} + {fn}")} AS {prefix}recall,
    {ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")} AS {prefix}f1"""


def valid_scores_sql(table: str) -> str:
    """Build a query for score rows whose probabilities are all in [0, 1]."""
    # Parquet statistics exclude NaN, so DuckDB may optimise away a range filter that rejects NaN.
    in_range = per_label(
        "isfinite(prob_{label}) AND prob_{label} BETWEEN 0 AND 1", " AND "
    )
    return f"SELECT * FROM {table} WHERE {in_range}"


def unpivot_labels_sql(table: str) -> str:
    """Build a query that unpivots scores to one row per scored row and label.

    Includes the ground truth ``y``, probability ``prob`` and prediction ``p`` at threshold 0.5.
    """
    return per_label(
        "SELECT *, '{label}' AS label, {place} AS place, true_{label} = 1 AS y, "
        f"prob_{{label}} AS prob, prob_{{label}} >= 0.5 AS p FROM {table}",
        "\n    UNION ALL ",
    )


def confusion_counts_sql(table: str, group_cols: str) -> str:
    """Build a query for confusion counts per group from unpivoted predictions."""
    return f"""
    SELECT {group_cols},
        count(*) FILTER (y AND p) AS tp, count(*) FILTER (NOT y AND p) AS fp,
        count(*) FILTER (y AND NOT p) AS fn, count(*) FILTER (NOT y AND NOT p) AS tn
    FROM {table} GROUP BY ALL"""


def roc_auc_sql(table: str, group_cols: str, score_col: str = "prob") -> str:
    """Build a query for ROC AUC per group, using the sum of the positive rows' mid-ranks."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (y) AS positive_count, count(*) FILTER (NOT y) AS negative_count,
        (sum(mid_rank) FILTER (y) - positive_count * (positive_count + 1) / 2)
            / nullif(positive_count * negative_count, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
        FROM {table} WINDOW ranked AS (PARTITION BY {group_cols} ORDER BY {score_col})
    ) GROUP BY {group_cols}"""


LABELS = per_label("{label}")
RARE_LABELS = "('severe_toxic', 'threat', 'identity_hate')"
LISTED_MODELS = "['baseline', 'threshold_tuned', 'class_weight_balanced', 'distilbert']"
MODEL_ORDER = f"list_position({LISTED_MODELS}, model) NULLS LAST, model"

COMPLETE_ROWS_CTE = f"""complete AS (
    SELECT *, {clean_text_sql("comment_text")} AS clean_text,
        if({id_hash_sql("outer")} % 100 < 20, 'validation', 'train') AS split,
        if(split = 'train', if({id_hash_sql("inner")} % 100 < 20, 'tune', 'inner_train'), NULL)
            AS inner_split
    FROM labelled_comments WHERE COLUMNS(*) IS NOT NULL
)"""

TEXT_CTES = f"""{COMPLETE_ROWS_CTE},
texts AS (SELECT id, min(clean_text) AS comment_text FROM complete GROUP BY id)"""

WORDS = r"regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]{2,}')"
TERMS = (
    "words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]"
)

TRUE_COUNT = f"({per_label('(true_{label} = 1)::INT', ' + ')})"
PREDICTED_COUNT = f"({per_label('(prob_{label} >= 0.5)::INT', ' + ')})"

SCORE_CTES = f"""scores AS ({valid_scores_sql("validation_scores")}),
cells AS ({unpivot_labels_sql("scores")})"""

HAS_VALID_LOGITS = (
    "coalesce(len(logits) = 6 AND len([x FOR x IN logits IF isfinite(x)]) = 6, false)"
)

ALIGNED_LOGIT_CTES = f"""{COMPLETE_ROWS_CTE},
latest AS (
    SELECT * FROM neural_logits WHERE id IS NOT NULL AND {HAS_VALID_LOGITS}
    QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY produced_at DESC, output_id DESC) = 1
),
aligned AS MATERIALIZED (
    SELECT *, row_number() OVER () AS score_id FROM latest JOIN complete USING (id)
),
aligned_cells AS (
    SELECT model, score_id, unnest([{per_label("'{label}'")}]) AS label,
        unnest([{LABELS}]) = 1 AS y, unnest(logits) AS logit, logit >= 0 AS p
    FROM aligned
)"""


def overall_metrics_sql(table: str, score_col: str = "prob") -> str:
    """Build a query for each model's overall metrics from unpivoted predictions."""
    f1 = ratio("2 * tp", "2 * tp + fp + fn")
    return f"""
    SELECT * FROM (
        SELECT model,
            {ratio("2 * sum(tp)", "sum(2 * tp + fp + fn)")} AS micro_f1,
            avg({f1}) AS macro_f1,
            {ratio(f"sum({f1} * (tp + fn))", "sum(tp + fn)")} AS weighted_f1,
            sum(fp + fn) / sum(tp + fp + fn + tn) AS hamming_loss
        FROM ({confusion_counts_sql(table, "model, label")}) GROUP BY model
    ) JOIN (
        SELECT model, count(*) AS comment_count, avg(is_exact::INT) AS exact_match_accuracy,
            avg(predicted) AS average_predicted_labels
        FROM (
            SELECT model, bool_and(y = p) AS is_exact, sum(p::INT) AS predicted
            FROM {table} GROUP BY model, score_id
        ) GROUP BY model
    ) USING (model) JOIN (
        SELECT model, if(count(roc_auc) = count(*), avg(roc_auc), NULL) AS macro_roc_auc
        FROM ({roc_auc_sql(table, "model, label", score_col)}) GROUP BY model
    ) USING (model)"""


def row_outcomes_sql(table: str, group_cols: str) -> str:
    """Build a query for each scored row's confusion counts across all labels."""
    return confusion_counts_sql(table, f"{group_cols}, score_id")


GROUP_METRIC_COLUMNS = """
    count(*) AS comment_count,
    avg((fp + fn = 0)::INT) AS exact_match_accuracy,
    sum(tp) / nullif(sum(tp + fn), 0) AS micro_recall,
    if(sum(tp + fn) > 0, 2 * sum(tp) / sum(2 * tp + fp + fn), NULL) AS micro_f1,
    avg((fn > 0)::INT) AS false_negative_comment_rate"""

PREDICTION_COLUMNS = f"""
    model, id, comment_text,
    {per_label("true_{label}, (prob_{label} >= 0.5)::INT AS pred_{label}, prob_{label}")},
    {TRUE_COUNT} AS num_true_labels, {PREDICTED_COUNT} AS num_pred_labels,
    num_true_labels >= 2 AS is_true_multilabel, num_pred_labels >= 2 AS is_pred_multilabel"""
