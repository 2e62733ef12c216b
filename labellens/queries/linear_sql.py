"""DuckDB SQL equivalents of the feature and saved-model queries."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    COMPLETE_ROWS_CTE,
    LABELS,
    TERMS,
    WORDS,
    confusion_counts_sql,
    per_label,
    precision_recall_f1_sql,
)


def _term_counts_sql(source: str) -> str:
    return f"""documents_read AS MATERIALIZED (
    SELECT *, row_number() OVER () AS document, {WORDS} AS words, {TERMS} AS terms FROM {source}
),
term_counts AS (
    SELECT document, term, count(*) AS occurrences
    FROM (SELECT document, unnest(terms) AS term FROM documents_read) GROUP BY ALL
)"""


def _vocabulary(condition: str) -> str:
    doc_count_sql = f"(SELECT count(*) FROM documents_read WHERE {condition})"
    return f"""
    SELECT term, count(*) AS df, sum(occurrences)::BIGINT AS tf,
        ln((1 + {doc_count_sql}) / (1 + df)) + 1 AS idf
    FROM term_counts JOIN documents_read USING (document) WHERE {condition}
    GROUP BY term HAVING df BETWEEN 3 AND 0.95 * {doc_count_sql} ORDER BY tf DESC, term LIMIT 50000"""


_VOCABULARY_CTES = f"""{COMPLETE_ROWS_CTE}, {_term_counts_sql("complete")},
vocabulary AS ({_vocabulary("split = 'train'")})"""

NGRAM_TERMS = f"WITH {COMPLETE_ROWS_CTE}, {_term_counts_sql('complete')} SELECT id, terms FROM documents_read"

VOCABULARY = f"""
WITH {_VOCABULARY_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, tf, idf FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY_CTES},
products AS (
    SELECT document, term, occurrences * idf AS x FROM term_counts JOIN vocabulary USING (term)
)
SELECT id, split, term, x / sqrt(sum(x * x) OVER (PARTITION BY document)) AS weight
FROM documents_read LEFT JOIN products USING (document)
"""


def _matrix_shape_sql(split_col: str, split: str, vocabulary_cte: str) -> str:
    return f"""
SELECT '{split}' AS split, count(DISTINCT document) AS n_rows,
    (SELECT count(*) FROM {vocabulary_cte}) AS n_columns,
    count(*) FILTER (term IN (SELECT term FROM {vocabulary_cte})) AS n_nonzero
FROM documents_read d LEFT JOIN term_counts USING (document) WHERE d.{split_col} = '{split}'"""


DATASET_SHAPE = f"""
WITH {_VOCABULARY_CTES}, inner_vocabulary AS ({_vocabulary("inner_split = 'inner_train'")})
{_matrix_shape_sql("split", "train", "vocabulary")}
UNION ALL {_matrix_shape_sql("split", "validation", "vocabulary")}
UNION ALL {_matrix_shape_sql("inner_split", "inner_train", "inner_vocabulary")}
UNION ALL {_matrix_shape_sql("inner_split", "tune", "inner_vocabulary")}
"""

_CLASS_COUNTS = per_label(
    """
    SELECT '{label}' AS label, y, count(id) AS class_count
    FROM (VALUES (0), (1)) classes(y) LEFT JOIN complete ON {label} = y AND split = 'train'
    GROUP BY y""",
    " UNION ALL",
)

BALANCED_WEIGHTS = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT *, sum(class_count) OVER (PARTITION BY label) / nullif(2 * class_count, 0) AS weight
FROM ({_CLASS_COUNTS})
"""

_SAVED_PROBABILITIES = per_label(
    """
    1 / (1 + exp(-coalesce(product_{label}, 0)
        - (SELECT intercept FROM saved_labels WHERE label = '{label}'))) AS prob_{label}"""
)


def _saved_model_scores_sql(source: str) -> str:
    return f"""{_term_counts_sql(source)},
products AS (
    SELECT document, {per_label("sum(x * weight_{label}) / sqrt(sum(x * x)) AS product_{label}")}
    FROM (SELECT *, occurrences * idf AS x FROM term_counts JOIN saved_terms USING (term))
    GROUP BY document
),
scored AS (
    SELECT *, {_SAVED_PROBABILITIES} FROM documents_read LEFT JOIN products USING (document)
)"""


_SAVED_PREDICTIONS = per_label("""prob_{label},
    (prob_{label} >= (SELECT threshold FROM saved_labels WHERE label = '{label}'))::INT
        AS pred_{label}""")

SAVED_MODEL_SCORES = f"""
WITH {_saved_model_scores_sql("labelled_comments WHERE comment_text IS NOT NULL")}
SELECT id, {_SAVED_PREDICTIONS} FROM scored
"""

SAVED_MODEL_EVALUATION = f"""
WITH {COMPLETE_ROWS_CTE}, {_saved_model_scores_sql("complete")},
variants AS (
    SELECT 'default' AS variant, label, 0.5::DOUBLE AS threshold FROM saved_labels
    UNION ALL SELECT 'saved', label, threshold FROM saved_labels
),
cells AS (
    SELECT *, prob >= threshold AS p FROM variants LEFT JOIN (
        SELECT unnest([{per_label("'{label}'")}]) AS label, unnest([{LABELS}]) = 1 AS y,
            unnest([{per_label("prob_{label}")}]) AS prob
        FROM scored
    ) USING (label)
)
SELECT variant, label, threshold, tp AS true_positive, fp AS false_positive, fn AS false_negative,
    tn AS true_negative, {precision_recall_f1_sql()}
FROM ({confusion_counts_sql("cells", "variant, label, threshold")})
"""
