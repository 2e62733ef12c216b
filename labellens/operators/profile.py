"""Data-quality and label reports on a corpus.

The label reports read the output of ``count_row_patterns``, so they share a single corpus scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, spark_partition_id

from labellens.functions.expressions import (
    columns,
    format_literals,
    literal,
    record,
    explode_records,
    total,
)
from labellens.functions.labels import weighted_count
from labellens.functions.numeric import divide_or_null
from labellens.functions.text import clean_text, digest, text_length_exprs
from labellens.operators.prepare import (
    SPREADSHEET_ERRORS,
    drop_incomplete_rows,
    require_columns,
)
from labellens.operators.relational import aggregate_to_rows, with_label_pairs
from labellens.spec import LabelSpec

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
LENGTH_MEASURES = ("text_length", "word_count")

# Overlapping comment categories, each mapped to its condition on the label count.
LABEL_COUNT_CATEGORIES = {
    "clean_comments_all_labels_0": "= 0",
    "toxic_comments_at_least_one_label": ">= 1",
    "single_label_toxic_comments": "= 1",
    "multi_label_toxic_comments": ">= 2",
}

DUPLICATE_ID = "duplicate_id"
DUPLICATE_TEXT = "duplicate_comment_text_clean"

# 2^16 registers give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16
_SKETCH_MERGE_GROUPS = 1_000


def count_row_patterns(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count rows grouped by label values and by whether id and text are present (true) or null."""
    presence_exprs = {
        name: f"if(`{name}` IS NULL, NULL, true)"
        for name in (spec.id_col, spec.text_col)
    }
    patterns = require_columns(corpus, spec.required).select(
        *columns(**presence_exprs), *spec.labels
    )
    return patterns.groupBy(*spec.required).agg(*columns(row_count="count(*)"))


def missing_values(pattern_counts: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count the nulls in each required column."""
    row_exprs = [
        {
            "column_name": literal(name),
            "missing_count": weighted_count(f"`{name}` IS NULL"),
        }
        for name in spec.required
    ]
    return aggregate_to_rows(pattern_counts, row_exprs)


def _ranked_counts(
    pattern_counts: DataFrame, spec: LabelSpec, conditions: Mapping[str, str]
) -> DataFrame:
    """Return ``(name, count, share, rank)`` for the complete rows matching each named condition.

    Results are ranked by descending count, with ties broken by the order of ``conditions``.
    """
    structs = ", ".join(
        record(
            {
                "negated": f"-{weighted_count(condition)}",
                "place": str(index),
                "name": literal(name),
            }
        )
        for index, (name, condition) in enumerate(conditions.items())
    )
    agg_cols = columns(
        ranking=f"sort_array(array({structs}))", all_rows=weighted_count()
    )
    return (
        drop_incomplete_rows(pattern_counts, spec)
        .agg(*agg_cols)
        .select("all_rows", posexplode("ranking"))
        .select(
            columns(
                name="col.name",
                count="-col.negated",
                share=divide_or_null("-col.negated", "all_rows"),
                rank="pos + 1",
            )
        )
    )


def _both_positive_expr(label_a: str, label_b: str) -> str:
    return f"`{label_a}` = 1 AND `{label_b}` = 1"


def label_distribution(pattern_counts: DataFrame, spec: LabelSpec) -> DataFrame:
    """Compute each label's positive count and rate, ranked by descending count."""
    ranked = _ranked_counts(
        pattern_counts, spec, {label: f"`{label}` = 1" for label in spec.labels}
    )
    return ranked.toDF("label", "positive_count", "positive_rate", "rank")


def label_count_summary(pattern_counts: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count comments with zero, at least one, exactly one and multiple positive labels."""
    label_count = total(f"`{label}`" for label in spec.labels)
    row_exprs = []
    for category, condition in LABEL_COUNT_CATEGORIES.items():
        count = weighted_count(f"{label_count} {condition}")
        percentage = divide_or_null(count, weighted_count())
        row_exprs.append(
            {"category": literal(category), "count": count, "percentage": percentage}
        )
    return aggregate_to_rows(drop_incomplete_rows(pattern_counts, spec), row_exprs)


def pairwise_cooccurrence(pattern_counts: DataFrame, spec: LabelSpec) -> DataFrame:
    """Rank all label pairs by co-occurrence count, including pairs with a count of zero."""
    ranked = _ranked_counts(
        pattern_counts,
        spec,
        {f"{a} + {b}": _both_positive_expr(a, b) for a, b in spec.pairs},
    )
    return ranked.drop("share").toDF("label_pair", "cooccurrence_count", "rank")


def cooccurrence_matrix(pattern_counts: DataFrame, spec: LabelSpec) -> DataFrame:
    """Build the label co-occurrence matrix; the diagonal holds the positive counts."""
    row_exprs = [
        {
            "label": literal(a),
            **{b: weighted_count(_both_positive_expr(a, b)) for b in spec.labels},
        }
        for a in spec.labels
    ]
    return aggregate_to_rows(drop_incomplete_rows(pattern_counts, spec), row_exprs)


def explode_label_pairs(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Explode each row into its pairs of positive labels, without a self-join."""
    positive_label_exprs = [
        f"if(`{label}` = 1, {literal(label)}, NULL)" for label in spec.labels
    ]
    multi_label_rows = corpus.filter(
        f"{total(f'`{label}`' for label in spec.labels)} >= 2"
    )
    pairs = with_label_pairs(multi_label_rows, positive_label_exprs)
    return pairs.select(spec.id_col, *columns(label_a="earlier", label_b="later"))


def extract_text_metadata(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Replace each text in the corpus with its ``text_key`` digest and length measures.

    The text column preserves nulls and spreadsheet errors and is otherwise an empty string, so
    every report in this module can be computed from this much smaller table.
    """
    text_col = f"`{spec.text_col}`"
    placeholder_expr = f"if(_clean IN ({format_literals(SPREADSHEET_ERRORS)}), {text_col}, left({text_col}, 0))"
    metadata_cols = columns(
        **{spec.text_col: placeholder_expr},
        text_key=digest("_clean"),
        **text_length_exprs("_clean"),
    )
    projected = require_columns(corpus, spec.required).select(*spec.required)
    cleaned = projected.select("*", *columns(_clean=clean_text(text_col)))
    return cleaned.select(spec.id_col, *spec.labels, *metadata_cols)


def duplicate_summary(text_metadata: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count duplicate ids and cleaned texts, excluding the first occurrence of each.

    Texts are shuffled as digests.
    """
    id_key = f"binary(string(`{spec.id_col}`))"
    keys = text_metadata.select(
        explode_records(
            [{"is_id": "true", "key": id_key}, {"is_id": "false", "key": "text_key"}]
        )
    )
    duplicate_counts = keys.groupBy("is_id", "key").agg(
        *columns(row_count="count(*) - 1")
    )
    row_exprs = [
        {"check": literal(DUPLICATE_ID), "count": weighted_count("is_id")},
        {"check": literal(DUPLICATE_TEXT), "count": weighted_count("NOT is_id")},
    ]
    return aggregate_to_rows(duplicate_counts, row_exprs)


def approx_duplicate_summary(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Estimate ``duplicate_summary`` with HyperLogLog.

    Each task shuffles only two sketches, which are merged in two stages rather than in one task.
    """
    key_exprs = {
        DUPLICATE_ID: f"`{spec.id_col}`",
        DUPLICATE_TEXT: clean_text(f"`{spec.text_col}`"),
    }
    sketch_exprs = {
        check: f"hll_sketch_agg(xxhash64({expr}), {_SKETCH_BITS})"
        for check, expr in key_exprs.items()
    }
    estimate_exprs = {
        check: f"hll_sketch_estimate(hll_union_agg({check}))" for check in key_exprs
    }
    distinct_estimates = (
        corpus.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(*columns(row_count="count(*)", **sketch_exprs))
        .agg(*columns(all_rows=weighted_count(), **estimate_exprs))
    )
    return distinct_estimates.select(
        explode_records(
            {
                "check": literal(check),
                "row_count": "all_rows",
                "distinct_estimate": f"least({check}, all_rows)",
                "duplicate_estimate": f"greatest(all_rows - {check}, 0)",
            }
            for check in key_exprs
        )
    )


def _length_histogram(text_metadata: DataFrame) -> DataFrame:
    """Count rows per value of each length measure, with the other measure set to null.

    A corpus of C total characters has fewer than sqrt(2C) distinct text lengths, so exact quantiles
    can be computed from this table at any corpus size.
    """
    exploded_measures = explode_records(
        {name: name if name == measure else "int(NULL)" for name in LENGTH_MEASURES}
        for measure in LENGTH_MEASURES
    )
    return (
        text_metadata.select(exploded_measures)
        .groupBy(*LENGTH_MEASURES)
        .agg(*columns(row_count="count(*)"))
    )


def _summary_stat_exprs(measure: str) -> dict[str, str]:
    """Build summary statistic expressions over the length histogram.

    Exact decimal sums avoid catastrophic cancellation in the variance.
    """
    count = weighted_count(f"{measure} IS NOT NULL")
    sum_values = f"sum(cast({measure} AS decimal(38, 0)) * row_count)"
    sum_squares = f"sum(cast({measure} AS decimal(38, 0)) * {measure} * row_count)"
    variance_numerator = (
        f"double({count} * {sum_squares} - {sum_values} * {sum_values})"
    )
    quartiles = f"percentile({measure}, array({format_literals(QUARTILES.values())}), row_count)"
    return {
        "count": f"double({count})",
        "mean": divide_or_null(f"double({sum_values})", count),
        "std": f"sqrt({divide_or_null(variance_numerator, f'double({count}) * ({count} - 1)')})",
        "min": f"double(min({measure}))",
        **{name: f"{quartiles}[{index}]" for index, name in enumerate(QUARTILES)},
        "max": f"double(max({measure}))",
    }


def text_length_stats(text_metadata: DataFrame) -> DataFrame:
    """Compute text length count, mean, sample stddev, min, max and exact interpolated quartiles."""
    stats_by_measure = {
        measure: _summary_stat_exprs(measure) for measure in LENGTH_MEASURES
    }
    summary = _length_histogram(text_metadata).agg(
        *columns(
            **{
                measure: record(stat_exprs)
                for measure, stat_exprs in stats_by_measure.items()
            }
        )
    )
    return summary.select(
        explode_records(
            {
                "statistic": literal(name),
                **{m: f"{m}.`{name}`" for m in LENGTH_MEASURES},
            }
            for name in stats_by_measure[LENGTH_MEASURES[0]]
        )
    )


def approx_text_length_quartiles(text_metadata: DataFrame) -> DataFrame:
    """Compute text length quartiles using the nearest-rank method, without interpolation."""
    cdf_exprs, row_exprs = {}, []
    for measure in LENGTH_MEASURES:
        partition_clause = f"PARTITION BY {measure} IS NULL"
        cdf_exprs[f"{measure}_covers"] = (
            f"sum(row_count) OVER ({partition_clause} ORDER BY {measure}) "
            f"/ sum(row_count) OVER ({partition_clause})"
        )
        for name, fraction in QUARTILES.items():
            quartile_row = {
                "measure": literal(measure),
                "statistic": literal(name),
                "row_count": weighted_count(f"{measure} IS NOT NULL"),
                "value": f"min({measure}) FILTER (WHERE {measure}_covers >= {fraction})",
            }
            row_exprs.append(quartile_row)
    histogram = _length_histogram(text_metadata).select("*", *columns(**cdf_exprs))
    return aggregate_to_rows(histogram, row_exprs)
