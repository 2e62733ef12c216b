"""Text-level error analysis: misclassified examples, text lengths and error-associated terms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, row_number

from labellens.functions.expressions import any_of, columns, literal, explode_records
from labellens.functions.labels import (
    error_type,
    false_negative,
    false_positive,
    is_true,
)
from labellens.operators.errors import is_partial_miss, label_set_exprs
from labellens.operators.metrics import count_outcomes, micro_averaged_metrics
from labellens.operators.predictions import comment_texts, filter_misclassified
from labellens.operators.prepare import select_comments, drop_incomplete_rows
from labellens.operators.relational import join_skewed, broadcast_join_if_small
from labellens.operators.vocabulary import with_terms
from labellens.runtime import checkpointed, checkpoint_concurrently
from labellens.spec import LabelSpec

# Inclusive lower bound of each length band, in words.
LENGTH_BAND_STARTS = (0, 16, 32, 64, 128)

_COMMON_TERM_ROWS = 50


def _top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a ``rank`` column.

    Spark limits each task to ``k`` rows per key before the shuffle, so a hot key does not send
    all its rows to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def _select_most_confident(
    predictions: DataFrame, spec: LabelSpec, cases: Column, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most confident (lowest ``doubt``) applicable cases per model and ``keys``."""
    identity_cols = [
        name
        for name in ("id", "score_id", "comment_text")
        if name in predictions.columns
    ]
    misclassified = filter_misclassified(predictions, spec).select(
        "*", *columns(**label_set_exprs(spec))
    )
    candidates = misclassified.select(
        "model", *identity_cols, *label_set_exprs(spec), cases
    ).filter("applies")
    return _top_k_per_key(
        candidates, ["model", *keys], ["doubt", *identity_cols, "true_labels"], k
    )


def _select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select([name for name in names if name in df.columns])


def partial_miss_examples(
    predictions: DataFrame, spec: LabelSpec, k: int = 5
) -> DataFrame:
    """Return the ``k`` lowest-probability partial misses per model and specific label."""
    cases = explode_records(
        {
            "missed_label": literal(label),
            "specific_label_probability": f"prob_{label}",
            "doubt": f"prob_{label}",
            "applies": is_partial_miss(label, spec),
        }
        for label in spec.specific
    )
    return _select_existing_columns(
        _select_most_confident(predictions, spec, cases, ["missed_label"], k),
        *(
            "model",
            "missed_label",
            "rank",
            "score_id",
            "id",
            "true_labels",
            "predicted_labels",
        ),
        *("specific_label_probability", "comment_text"),
    )


def representative_errors(
    predictions: DataFrame, spec: LabelSpec, k: int = 3
) -> DataFrame:
    """Return the ``k`` most confident false positives and false negatives per model and label."""
    cases = explode_records(
        {
            "label": literal(label),
            "error_type": error_type(label),
            "predicted_probability": f"prob_{label}",
            "doubt": f"if({is_true(label)}, prob_{label}, -prob_{label})",
            "applies": f"{error_type(label)} IS NOT NULL",
        }
        for label in spec.labels
    )
    return _select_existing_columns(
        _select_most_confident(predictions, spec, cases, ["label", "error_type"], k),
        *(
            "model",
            "label",
            "error_type",
            "rank",
            "score_id",
            "id",
            "predicted_probability",
        ),
        *("true_labels", "predicted_labels", "comment_text"),
    )


def with_example_texts(
    tables: Sequence[DataFrame], corpus: DataFrame, spec: LabelSpec
) -> list[DataFrame]:
    """Add ``comment_text`` to small tables of example rows.

    The corpus is scanned once, and only the example texts are cleaned and shuffled.
    """
    tables = checkpoint_concurrently(*tables)
    example_ids = reduce(DataFrame.union, (table.select("id") for table in tables))
    comments = select_comments(drop_incomplete_rows(corpus, spec), spec)
    texts = checkpointed(
        comment_texts(
            broadcast_join_if_small(comments, example_ids, ["id"], "left_semi")
        )
    )
    return [
        t.join(texts, "id", "left").select(*t.columns, "comment_text") for t in tables
    ]


def length_band(word_count: str) -> str:
    """Return a SQL expression that maps a word count to the name of its length band."""
    bands = zip(LENGTH_BAND_STARTS, LENGTH_BAND_STARTS[1:])
    cases = " ".join(
        f"WHEN {word_count} < {end} THEN '{start}-{end - 1}'" for start, end in bands
    )
    return f"CASE WHEN {word_count} IS NULL THEN 'unknown' {cases} ELSE '{LENGTH_BAND_STARTS[-1]}+' END"


def errors_by_text_length(
    predictions: DataFrame, lengths: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Compute metrics per model and comment length band.

    Args:
        lengths: The number of ``words`` per ``id``.
    """
    projected = predictions.select("model", "id", *spec.per_label("true", "pred"))
    banded = join_skewed(projected, lengths, ["id"], "left").select(
        "*", *columns(length_band=length_band("words"))
    )
    by = ["model", "length_band"]
    return micro_averaged_metrics(count_outcomes(banded, spec, by), spec, by).select(
        *by,
        "comment_count",
        "exact_match_accuracy",
        "false_positive",
        "false_negative",
        "micro_f1",
    )


def _count_errors_per_term(
    predictions: DataFrame, texts: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Compute ``all_rows`` and ``<kind>_<label>_rows`` for each term found in a misclassified row.

    Rows are pre-aggregated by id, so each text is tokenised once however often it was scored.
    An empty sentinel term is appended to every text, so its counts are the overall totals.
    """
    conditions = {
        "true": is_true,
        "false_positive": false_positive,
        "false_negative": false_negative,
    }
    count_exprs = {"all_rows": "count(*)"} | {
        f"{kind}_{label}_rows": f"count_if({condition(label)})"
        for label in spec.labels
        for kind, condition in conditions.items()
    }
    counts_by_id = predictions.groupBy("id").agg(*columns(**count_exprs))
    return (
        with_terms(counts_by_id.join(texts, "id"))
        .select(
            *count_exprs,
            *columns(term="explode(array_append(array_distinct(terms), ''))"),
        )
        .groupBy("term")
        .agg(*columns(**{name: f"sum({name})" for name in count_exprs}))
        .filter(
            any_of(f"{name} > 0" for name in count_exprs if name.startswith("false_"))
        )
    )


def _top_k_by_excess_errors(term_stats: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms per label and error type by observed minus expected errors."""
    # Scale the excess by all_at_risk to get an integer, so rounding cannot break exact ties.
    scaled_excess = (
        "cast(error_count AS decimal(19, 0)) * all_at_risk "
        "- cast(row_count AS decimal(19, 0)) * all_errors"
    )
    excess_cols = columns(
        scaled_excess=scaled_excess,
        excess_errors=f"double({scaled_excess}) / all_at_risk",
    )
    above_average = term_stats.select("*", *excess_cols).filter("scaled_excess > 0")
    return _top_k_per_key(
        above_average, ["label", "error_type"], [desc("scaled_excess"), "term"], k
    )


def find_error_terms(
    predictions: DataFrame, texts: DataFrame, spec: LabelSpec, k: int = 20
) -> DataFrame:
    """Return the ``k`` terms with the most excess errors per label and error type.

    Excess errors are those above the count expected at the average error rate, with all models
    pooled. The few common terms are ranked first. A term's excess cannot exceed its error count,
    so their ``k``-th highest excess is used to prune the long tail of rare terms before sorting.

    Args:
        texts: One cleaned ``comment_text`` per ``id``.
    """
    term_counts = checkpointed(_count_errors_per_term(predictions, texts, spec))
    error_records = explode_records(
        {
            "label": literal(label),
            "error_type": literal(kind),
            "row_count": at_risk,
            "error_count": f"{kind}_{label}_rows",
        }
        for label in spec.labels
        for kind, at_risk in [
            ("false_positive", f"all_rows - true_{label}_rows"),
            ("false_negative", f"true_{label}_rows"),
        ]
    )
    keys = ["label", "error_type"]
    totals = (
        term_counts.filter("term = ''")
        .select(error_records)
        .toDF(*keys, "all_at_risk", "all_errors")
    )
    # Both broadcast tables have at most two rows per label.
    term_stats = term_counts.select("term", "all_rows", error_records).join(
        broadcast(totals), keys
    )
    top_common_terms = _top_k_by_excess_errors(
        term_stats.filter(f"all_rows >= {_COMMON_TERM_ROWS}"), k
    )
    thresholds = top_common_terms.filter(f"rank = {k}").select(
        *keys, *columns(bar="floor(excess_errors)")
    )
    candidates = term_stats.join(broadcast(thresholds), keys, "left")
    top_terms = _top_k_by_excess_errors(
        candidates.filter("error_count >= greatest(bar, 1)"), k
    )
    return top_terms.select(
        *keys, "rank", "term", "row_count", "error_count", "excess_errors"
    )
