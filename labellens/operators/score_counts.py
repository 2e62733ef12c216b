"""Compute cumulative positive and negative counts in score order for ranking metrics.

A window partitioned by model and label would put all of a large model's rows in a few tasks. This
module avoids that skew in two ways:

* *Bands* give exact cumulative counts. Tied scores are aggregated map-side, then bucketed by
  quantile. Each band is ranked independently and offset by the totals of the higher bands, so the
  result does not depend on the band edges.
* *Bins* give a histogram of bounded size without shuffling individual score rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, nextafter

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from labellens.functions.expressions import (
    columns,
    format_literals,
    literal,
    quote_columns,
    explode_records,
    total,
)
from labellens.functions.labels import is_true
from labellens.spec import LabelSpec

# Label name for the micro-average, which pools the scores of all labels.
MICRO_LABEL = "micro"

CLASS_SUMS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}

# The band count scales with the row count within fixed limits and does not affect results.
_ROWS_PER_BAND = 10_000
_FEWEST_BANDS = 32
_MOST_BANDS = 4_096
_SAMPLES_PER_BAND = 16
_BINS_PER_LOGIT = 32


def explode_label_scores(
    scored_df: DataFrame, spec: LabelSpec, by: Sequence[str], score_prefix: str = "prob"
) -> DataFrame:
    """Explode to one row per input row and ``label_index``, with its ``score`` and class flags."""
    exploded_scores = explode_records(
        {
            "label_index": str(index),
            "score": f"double({score_prefix}_{label})",
            "positives": f"int({is_true(label)})",
            "negatives": f"int(NOT {is_true(label)})",
        }
        for index, label in enumerate(spec.labels)
    )
    return scored_df.select(*by, exploded_scores)


def add_micro_average_rows(counts_df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Duplicate each row under the micro-average ``label_index``, one past the last label."""
    exploded_index = columns(
        label_index=f"explode(array(label_index, {len(spec.labels)}))"
    )
    return counts_df.select(
        *(name for name in counts_df.columns if name != "label_index"), *exploded_index
    )


def label_name_expr(spec: LabelSpec) -> str:
    """Return SQL that maps ``label_index`` to the label name."""
    return f"array({format_literals([*spec.labels, MICRO_LABEL])})[label_index]"


def window_aggregate_expr(agg_expr: str, keys: Sequence[str]) -> str:
    """Return SQL for a window aggregate partitioned by ``keys``."""
    return f"{agg_expr} OVER (PARTITION BY {quote_columns(keys)})"


def counts_above_exprs(
    keys: Sequence[str], order_col: str, prefix: str = ""
) -> dict[str, str]:
    """Return SQL window sums of the positives and negatives ranked strictly higher per group."""
    window = f"OVER (PARTITION BY {quote_columns(keys)} ORDER BY {order_col} DESC ROWS UNBOUNDED PRECEDING)"
    return {
        f"{prefix}{name}_above": f"sum({name}) {window} - {name}" for name in CLASS_SUMS
    }


def sample_band_edges(label_scores_df: DataFrame) -> list[float]:
    """Estimate equal-frequency band edges from a bounded sample of the scores.

    Any score frequent enough to fill more than one band is included as an edge.
    """
    row_count = label_scores_df.count()
    sample_size = (
        min(max(row_count // _ROWS_PER_BAND, _FEWEST_BANDS), _MOST_BANDS)
        * _SAMPLES_PER_BAND
    )
    sample = (
        label_scores_df.select("score")
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .toArrow()["score"]
    )
    return np.unique(np.sort(sample)[::_SAMPLES_PER_BAND]).tolist() or [0.0]


def sample_row_band_edges(
    scored_df: DataFrame, spec: LabelSpec, score_prefix: str = "prob"
) -> list[float]:
    """Run ``sample_band_edges`` on one score per row, picking labels round-robin for even bands."""
    score_cols = quote_columns(spec.per_label(score_prefix))
    score_expr = f"double(array({score_cols})[int(monotonically_increasing_id() % {len(spec.labels)})])"
    return sample_band_edges(scored_df.select(columns(score=score_expr)))


def aggregate_by_score(label_scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum class counts per group and score. Ties are combined map-side into one row per task."""
    return label_scores_df.groupBy(*keys, "score").agg(*columns(**CLASS_SUMS))


def with_bands(
    counts_df: DataFrame, keys: Sequence[str], edges: Sequence[float]
) -> tuple[DataFrame, list[str]]:
    """Assign each score a ``band`` and return the DataFrame and the band key columns."""
    bucketizer = Bucketizer(
        splits=[-inf, *edges, inf], inputCol="score", outputCol="bucket"
    )
    # A non-nullable band needs no null filter, so all downstream branches reuse one shuffle.
    band_expr = "coalesce(int(bucket), 0)"
    # Sorting is fastest when the first key, which Spark uses as the sort prefix, has few ties.
    band_cols = columns(
        band_hash=f"xxhash64({band_expr}, {quote_columns(keys)})", band=band_expr
    )
    banded_df = bucketizer.transform(counts_df).select("*", *band_cols)
    return banded_df, ["band_hash", "band", *keys]


def singleton_band_edges(edges: Sequence[float]) -> list[float]:
    """Return edges that isolate each given score in its own odd-numbered band."""
    singleton_edges: list[float] = []
    for score in edges:
        if not singleton_edges or score > singleton_edges[-1]:
            singleton_edges += [score or -0.0, nextafter(score, inf)]
    return singleton_edges


def cumulative_confusion_counts(
    label_scores_df: DataFrame, keys: Sequence[str], edges: Sequence[float]
) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` using each distinct ``score`` as an inclusive threshold.

    If ``edges`` is empty, each group of ``keys`` is ranked in a single window partition.
    """
    tp = "positives_above + positives"
    fp = "negatives_above + negatives"
    total_exprs = {"group_positives": window_aggregate_expr("sum(positives)", keys)}
    if edges:
        banded_df, band_keys = with_bands(
            aggregate_by_score(label_scores_df, keys), keys, edges
        )
        totals_df = banded_df.groupBy(*band_keys).agg(*columns(**CLASS_SUMS))
        offsets_df = totals_df.select(
            *band_keys,
            *columns(**total_exprs, **counts_above_exprs(keys, "band", "band_")),
        )
        ranked_df = banded_df.select(
            "*", *columns(**counts_above_exprs(band_keys, "score"))
        ).join(offsets_df, band_keys)
        tp = f"band_positives_above + {tp}"
        fp = f"band_negatives_above + {fp}"
    else:
        window_cols = columns(**total_exprs, **counts_above_exprs(keys, "score"))
        ranked_df = aggregate_by_score(label_scores_df, keys).select("*", *window_cols)
    return ranked_df.select(
        *keys, "score", *columns(tp=tp, fp=fp, fn=f"group_positives - ({tp})")
    )


def probability_bin_expr(cutoffs: Sequence[float] = ()) -> str:
    """Return SQL for a bin number that is non-decreasing in ``score`` and changes at each cutoff.

    Bins have equal width in log odds, so they stay narrow where probabilities cluster near 0 or 1.
    The doubles in [0, 1] span about 25,000 bins, and a typical model uses a few hundred.
    """
    log_odds = "CASE score WHEN 0D THEN -800D WHEN 1D THEN 800D ELSE ln(score / (1D - score)) END"
    cutoff_flags = [f"int(score >= {literal(cutoff)})" for cutoff in cutoffs]
    return total([f"floor({log_odds} * {_BINS_PER_LOGIT})", *cutoff_flags])


def score_histogram(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate class counts and the ``lowest`` and ``highest`` score per group and ``bin``."""
    range_exprs = {"lowest": "min(score)", "highest": "max(score)"}
    return binned_df.groupBy(*keys, "bin").agg(*columns(**CLASS_SUMS, **range_exprs))


def with_cumulative_bin_counts(
    histogram_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add cumulative counts over higher bins, plus ``all_positives`` and ``all_negatives``."""
    total_exprs = {
        f"all_{name}": window_aggregate_expr(sql, keys)
        for name, sql in CLASS_SUMS.items()
    }
    return histogram_df.select(
        "*", *columns(**counts_above_exprs(keys, "bin"), **total_exprs)
    )
