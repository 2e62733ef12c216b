"""Validate and clean a labelled corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType, StringType

from labellens.functions.expressions import (
    all_of,
    any_of,
    columns,
    format_literals,
    total,
)
from labellens.functions.labels import cardinality_group
from labellens.functions.numeric import parse_binary_label
from labellens.functions.text import clean_text, text_length_exprs
from labellens.spec import LabelSpec

# Error values that spreadsheets write when they misinterpret a cell's text as a formula.
SPREADSHEET_ERRORS = (
    "#NAME?",
    "#VALUE!",
    "#REF!",
    "#DIV/0!",
    "#N/A",
    "#NULL!",
    "#NUM!",
)


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing required columns."""
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")
    return df


def drop_incomplete_rows(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Drop rows with a null in any required column."""
    require_columns(corpus, spec.required)
    return corpus.filter(all_of(f"`{name}` IS NOT NULL" for name in spec.required))


def validate_corpus(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return complete rows with labels cast to int; raise ``ValueError`` if a label is not 0 or 1.

    Integer labels are checked with a range predicate that can be pushed down to Parquet row-group
    statistics, so validating a table with no invalid labels reads only its footers.
    """
    complete_rows = drop_incomplete_rows(corpus, spec)
    invalid_conditions, cast_exprs = {}, {}
    for label in spec.labels:
        data_type = corpus.schema[label].dataType
        if isinstance(data_type, IntegralType):
            invalid_conditions[label] = f"`{label}` < 0 OR `{label}` > 1"
            cast_exprs[label] = f"int(`{label}`)"
        else:
            numeric_expr = f"try_cast(`{label}` AS double)"
            if isinstance(data_type, StringType | DecimalType):
                numeric_expr = parse_binary_label(f"string(`{label}`)")
            invalid_conditions[label] = (
                f"NOT ({numeric_expr} <=> 0D OR {numeric_expr} <=> 1D)"
            )
            cast_exprs[label] = f"int({numeric_expr})"
    invalid_value_exprs = {
        label: f"min(if({condition}, `{label}`, NULL))"
        for label, condition in invalid_conditions.items()
    }
    invalid_rows = complete_rows.filter(any_of(invalid_conditions.values()))
    invalid_values = invalid_rows.agg(*columns(**invalid_value_exprs)).first().asDict()
    errors = [
        f"{label} holds {value!r}"
        for label, value in invalid_values.items()
        if value is not None
    ]
    if errors:
        raise ValueError(f"Labels must be 0 or 1, but {', '.join(errors)}")
    return complete_rows.withColumns(dict(zip(cast_exprs, columns(**cast_exprs))))


def select_comments(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Select only ``id`` and ``comment_text``. Label columns are not required."""
    return df.select(columns(id=f"`{spec.id_col}`", comment_text=f"`{spec.text_col}`"))


def to_examples(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Map corpus columns to the training and evaluation schema without cleaning the text."""
    label_exprs = {f"true_{label}": f"`{label}`" for label in spec.labels}
    return df.select(
        columns(id=f"`{spec.id_col}`", comment_text=f"`{spec.text_col}`", **label_exprs)
    )


def with_clean_text(examples: DataFrame) -> DataFrame:
    """Replace ``comment_text`` with the cleaned text."""
    return examples.withColumn(
        "comment_text", *columns(clean=clean_text("comment_text"))
    )


def clean_comments(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return rows with original and cleaned text, text lengths, label count and cardinality group."""
    text_col = f"`{spec.text_col}`"
    label_count = total(f"`{label}`" for label in spec.labels)
    return df.select(
        spec.id_col,
        *columns(
            comment_text_original=text_col, comment_text_clean=clean_text(text_col)
        ),
        *spec.labels,
    ).select(
        "*",
        *columns(
            **text_length_exprs("comment_text_clean"),
            num_positive_labels=label_count,
            group=cardinality_group(label_count),
        ),
    )


def corrupted_rows(df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return rows whose entire text is a spreadsheet error, ignoring surrounding whitespace."""
    text_col = f"`{spec.text_col}`"
    # The cheap contains() check short-circuits text cleaning for nearly all rows.
    is_error = f"contains({text_col}, '#') AND {clean_text(text_col)} IN ({format_literals(SPREADSHEET_ERRORS)})"
    original_text = columns(comment_text_original=text_col)
    return df.filter(is_error).select(spec.id_col, *original_text, *spec.labels)
