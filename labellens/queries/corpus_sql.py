"""DuckDB reference SQL for the corpus queries."""

from __future__ import annotations

from labellens.queries.inputs_sql import (
    COMPLETE_ROWS_CTE,
    LABELS,
    id_hash_sql,
    per_label,
)
from labellens.sources.corpus import MISSING_MARKERS

_LABEL_COUNT = per_label("{label}", " + ")

_LABEL_NAMES_CTE = (
    f"label_names(label, place) AS (VALUES {per_label('''('{label}', {place})''')})"
)

_TEXT_LENGTH_CTES = f"""{COMPLETE_ROWS_CTE},
measured AS (
    SELECT *, length(clean_text)::INT AS text_length,
        len(regexp_extract_all(clean_text, '[^ ]+'))::INT AS word_count
    FROM complete
)"""

_LABEL_PAIR_CTES = f"""{COMPLETE_ROWS_CTE}, {_LABEL_NAMES_CTE},
pairs AS (
    SELECT a.label AS label_a, b.label AS label_b, a.place AS place_a, b.place AS place_b
    FROM label_names a JOIN label_names b ON a.place < b.place
)"""

_BOTH_POSITIVE = f"[{LABELS}][place_a] = 1 AND [{LABELS}][place_b] = 1"

CORPUS_CSV_ROUND_TRIP = f"""
SELECT if(id IN {MISSING_MARKERS}, NULL, id) AS id,
    if(comment_text IN {MISSING_MARKERS}, NULL, comment_text) AS comment_text, {LABELS}
FROM labelled_comments
"""

MISSING_VALUES = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM labelled_comments)
ON COLUMNS(*) INTO NAME column_name VALUE missing_count
"""

CLEAN_COMMENTS = f"""
WITH {_TEXT_LENGTH_CTES}
SELECT id, comment_text AS comment_text_original, clean_text AS comment_text_clean, {LABELS},
    text_length, word_count, {_LABEL_COUNT} AS num_positive_labels,
    ['clean', 'single_label', 'multi_label'][least(num_positive_labels, 2) + 1] AS "group"
FROM measured
"""

CORRUPTED_ROWS = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT id, comment_text AS comment_text_original, {LABELS} FROM complete
WHERE clean_text IN ('#NAME?', '#VALUE!', '#REF!', '#DIV/0!', '#N/A', '#NULL!', '#NUM!')
"""

DUPLICATE_SUMMARY = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT 'duplicate_id' AS "check", count(*) - count(DISTINCT id) AS count FROM complete
UNION ALL
SELECT 'duplicate_comment_text_clean', count(*) - count(DISTINCT clean_text) FROM complete
"""

_SUMMARY_STAT_COLUMNS = ", ".join(
    f"""unnest([count({measure})::DOUBLE, avg({measure}), stddev_samp({measure}), min({measure}),
        quantile_cont({measure}, 0.25), quantile_cont({measure}, 0.5),
        quantile_cont({measure}, 0.75), max({measure})]) AS {measure}"""
    for measure in ("text_length", "word_count")
)

TEXT_LENGTH_STATS = f"""
WITH {_TEXT_LENGTH_CTES}
SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
    {_SUMMARY_STAT_COLUMNS}
FROM measured
"""

LABEL_DISTRIBUTION = f"""
WITH {COMPLETE_ROWS_CTE}, {_LABEL_NAMES_CTE}
SELECT label, count(*) FILTER ([{LABELS}][place] = 1) AS positive_count,
    positive_count / nullif(count(id), 0) AS positive_rate,
    row_number() OVER (ORDER BY positive_count DESC, place)::INT AS rank
FROM label_names LEFT JOIN complete ON true GROUP BY label, place
"""

LABEL_COUNT_SUMMARY = f"""
WITH {COMPLETE_ROWS_CTE},
categories(category, fewest, most) AS (VALUES
    ('clean_comments_all_labels_0', 0, 0), ('toxic_comments_at_least_one_label', 1, 6),
    ('single_label_toxic_comments', 1, 1), ('multi_label_toxic_comments', 2, 6)
)
SELECT category, count(id) AS count,
    count(id) / nullif((SELECT count(*) FROM complete), 0) AS percentage
FROM categories LEFT JOIN complete ON {_LABEL_COUNT} BETWEEN fewest AND most GROUP BY category
"""

COOCCURRENCE_MATRIX = f"""
WITH {COMPLETE_ROWS_CTE}, {_LABEL_NAMES_CTE}
SELECT label, {per_label("count(*) FILTER ({label} = 1) AS {label}")}
FROM label_names LEFT JOIN complete ON [{LABELS}][place] = 1 GROUP BY label
"""

PAIRWISE_COOCCURRENCE = f"""
WITH {_LABEL_PAIR_CTES}
SELECT label_a || ' + ' || label_b AS label_pair, count(id) AS cooccurrence_count,
    row_number() OVER (ORDER BY count(id) DESC, place_a, place_b)::INT AS rank
FROM pairs LEFT JOIN complete ON {_BOTH_POSITIVE} GROUP BY label_a, label_b, place_a, place_b
"""

LABEL_PAIRS = f"""
WITH {_LABEL_PAIR_CTES}
SELECT id, label_a, label_b FROM pairs JOIN complete ON {_BOTH_POSITIVE}
"""


def _unpivot_report_sql(report_name: str, query: str, key_col: str) -> str:
    metric_cols = f"COLUMNS(lambda name: name NOT IN ('{key_col}', 'rank'))::DOUBLE"
    return f"""
SELECT '{report_name}' AS report, item, metric, value
FROM (SELECT "{key_col}" AS item, {metric_cols} FROM ({query}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE item)))"""


PROFILE_METRICS = "\nUNION ALL".join(
    [
        _unpivot_report_sql("missing_values", MISSING_VALUES, "column_name"),
        _unpivot_report_sql("duplicate_summary", DUPLICATE_SUMMARY, "check"),
        _unpivot_report_sql("text_length_stats", TEXT_LENGTH_STATS, "statistic"),
        _unpivot_report_sql("label_distribution", LABEL_DISTRIBUTION, "label"),
        _unpivot_report_sql("label_count_summary", LABEL_COUNT_SUMMARY, "category"),
        _unpivot_report_sql("cooccurrence_matrix", COOCCURRENCE_MATRIX, "label"),
        _unpivot_report_sql(
            "pairwise_cooccurrence", PAIRWISE_COOCCURRENCE, "label_pair"
        ),
        f"\nSELECT 'corrupted_rows', 'all', 'count', count(*) FROM ({CORRUPTED_ROWS})",
    ]
)

HOLDOUT_SPLIT = f"WITH {COMPLETE_ROWS_CTE} SELECT id, split, inner_split FROM complete"

EXACT_HOLDOUT_SPLIT = f"""
WITH {COMPLETE_ROWS_CTE},
sides AS (
    SELECT id, row_number() OVER (ORDER BY {id_hash_sql("outer")}, id) <= ceil(count(*) OVER () / 5)
        AS is_held_out
    FROM complete
)
SELECT id, if(is_held_out, 'validation', 'train') AS split,
    CASE WHEN is_held_out THEN NULL
        WHEN row_number() OVER (PARTITION BY is_held_out ORDER BY {id_hash_sql("inner")}, id)
            <= ceil(count(*) OVER (PARTITION BY is_held_out) / 5) THEN 'tune'
        ELSE 'inner_train' END AS inner_split
FROM sides
"""

DEBUG_SUBSET = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT split,
    row_number() OVER (
        PARTITION BY split ORDER BY {id_hash_sql("outer")}, id, comment_text, {LABELS}
    )::INT AS position,
    id, clean_text AS comment_text_clean, {LABELS}
FROM complete QUALIFY position <= if(split = 'train', 3000, 1000)
"""
