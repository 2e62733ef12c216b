"""Merge the saved results of multiple studies without retraining.

Each study has four result files for its linear models and four for its neural models. Their
records are represented as ``(result_id, study_id, kind, model, item, metrics...)`` rows, where
``kind`` identifies the file and ``item`` is the label or group that the metrics describe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from labellens.functions.expressions import all_of, columns, literal, explode_records
from labellens.functions.labels import count_labels, concat_matching_names
from labellens.operators.comparison import (
    OVERALL_METRICS,
    PER_LABEL_METRICS,
    rank_models,
)
from labellens.operators.relational import aggregate_to_rows, deduplicate_by_key
from labellens.spec import BASELINE, MODEL_ORDER, LabelSpec

LINEAR_SOURCE, NEURAL_SOURCE = "linear", "neural"
FINAL, DEBUG = "final", "debug"
OVERALL, PER_LABEL, GROUP, PARTIAL_MISS = KINDS = (
    "overall",
    "per_label",
    "group",
    "partial_miss",
)

# Maps each of a study's eight result file names to its (source, kind).
RESULT_FILES = {
    f"{source}_{kind}": (source, kind)
    for source in (LINEAR_SOURCE, NEURAL_SOURCE)
    for kind in KINDS
}

RESULT_KEY = ("study_id", "kind", "model", "item")

# Maps each charted metric to its result kind and sign (1 if higher is better, -1 if lower is).
CHART_METRICS = {
    "micro_f1": (OVERALL, 1),
    "macro_f1": (OVERALL, 1),
    "recall": (PER_LABEL, 1),
    "partial_miss_rate": (PARTIAL_MISS, -1),
}


@dataclass(frozen=True)
class ResultFileSchema:
    """The columns that follow ``model`` in one kind of result file.

    Attributes:
        item: The label or group column, or None for the overall file.
        figures: Metric columns present in both linear and neural files.
        linear_only: Metric columns present only in linear files.
    """

    item: str | None
    figures: tuple[str, ...]
    linear_only: tuple[str, ...] = ()

    def file_columns(self, source: str) -> list[str]:
        """Return the file's column names for the given source."""
        extra_cols = self.linear_only if source == LINEAR_SOURCE else ()
        return [
            "model",
            *([self.item] if self.item else []),
            *self.figures,
            *extra_cols,
        ]


def get_result_schemas(spec: LabelSpec) -> Mapping[str, ResultFileSchema]:
    """Return the schema for each kind of result file."""
    group_metrics = (
        "comment_count",
        "exact_match_accuracy",
        "micro_recall",
        "micro_f1",
    )
    miss_metrics = (spec.caught_col, "partial_miss_count", "partial_miss_rate")
    return {
        OVERALL: ResultFileSchema(None, OVERALL_METRICS, ("average_predicted_labels",)),
        PER_LABEL: ResultFileSchema("label", PER_LABEL_METRICS),
        GROUP: ResultFileSchema(
            "group", group_metrics, ("false_negative_comment_rate",)
        ),
        PARTIAL_MISS: ResultFileSchema("specific_label", miss_metrics),
    }


def prepare_linear_results(linear_df: DataFrame) -> DataFrame:
    """Add the ``source`` column to linear results."""
    return linear_df.select(*columns(source=literal(LINEAR_SOURCE)), "*")


def prepare_neural_results(neural_df: DataFrame) -> DataFrame:
    """Filter neural results to final runs, excluding debug runs, and add the ``source`` column."""
    final_df = neural_df.filter(f"run_mode = {literal(FINAL)}").drop("run_mode")
    return final_df.select(*columns(source=literal(NEURAL_SOURCE)), "*")


def union_results(linear_df: DataFrame, neural_df: DataFrame) -> DataFrame:
    """Union linear and final neural results, filling missing metric columns with null."""
    return prepare_linear_results(linear_df).unionByName(
        prepare_neural_results(neural_df), allowMissingColumns=True
    )


def deduplicate_results(results_df: DataFrame) -> DataFrame:
    """Keep one whole row per key, preferring neural over linear, then the latest ``result_id``."""
    return deduplicate_by_key(
        results_df, RESULT_KEY, [f"source = {literal(NEURAL_SOURCE)}", "result_id"]
    )


def check_result_files(linear_df: DataFrame, neural_df: DataFrame) -> DataFrame:
    """Report which of the eight result files each study is missing. Debug runs do not count."""
    neural_file_expr = (
        f"if(run_mode = {literal(FINAL)}, concat('{NEURAL_SOURCE}_', kind), NULL)"
    )
    files_df = linear_df.select(
        "study_id", *columns(file=f"concat('{LINEAR_SOURCE}_', kind)")
    ).union(neural_df.select("study_id", *columns(file=neural_file_expr)))
    file_names = list(RESULT_FILES)
    presence_df = files_df.groupBy("study_id").agg(
        *columns(**{name: f"bool_or(file <=> {literal(name)})" for name in file_names})
    )
    return presence_df.select(
        "study_id",
        *columns(
            present_count=count_labels(str, file_names),
            missing_files=concat_matching_names(lambda name: f"NOT {name}", file_names),
            is_complete=all_of(file_names),
        ),
    )


def get_current_results_by_kind(
    results_df: DataFrame, kind: str, spec: LabelSpec
) -> DataFrame:
    """Deduplicate the results of one kind, reading only that kind's rows and metric columns."""
    required_cols = [
        *RESULT_KEY,
        "source",
        "result_id",
        *get_result_schemas(spec)[kind].figures,
    ]
    return deduplicate_results(
        results_df.filter(f"kind = {literal(kind)}").select(required_cols)
    )


def final_table(current_df: DataFrame, kind: str, spec: LabelSpec) -> DataFrame:
    """Return the current results of one kind with only the metrics common to all models."""
    schema = get_result_schemas(spec)[kind]
    kind_df = current_df.filter(f"kind = {literal(kind)}")
    if schema.item:
        item_col = col("item").alias(schema.item)
        return kind_df.select("study_id", "model", item_col, *schema.figures)
    # This kind has no item column, so deduplicate across different item values.
    deduplicated_df = get_current_results_by_kind(
        kind_df.withColumn("item", lit("all")), kind, spec
    )
    return deduplicated_df.select("study_id", "model", *schema.figures)


def final_overall(
    current_df: DataFrame, spec: LabelSpec, model_order: Sequence[str] = MODEL_ORDER
) -> DataFrame:
    """Return the overall metrics with models ranked within each study."""
    return rank_models(
        final_table(current_df, OVERALL, spec), ["study_id"], model_order
    )


def final_per_label(current_df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return each study's per-label metrics with rare labels flagged."""
    is_rare = col("label").isin(*spec.rare).alias("is_rare_label")
    per_label_df = final_table(current_df, PER_LABEL, spec)
    return per_label_df.select(
        "study_id", "model", "label", is_rare, *PER_LABEL_METRICS
    )


def f1_by_model(overall_df: DataFrame) -> DataFrame:
    """Select micro and macro F1 from ``final_overall`` for charts, in rank order per study."""
    f1_df = overall_df.select("study_id", "model", "model_rank", "micro_f1", "macro_f1")
    return f1_df.sortWithinPartitions("study_id", "model_rank")


def _rare_label_pivot(
    current_df: DataFrame,
    kind: str,
    metric: str,
    spec: LabelSpec,
    model_order: Sequence[str],
) -> DataFrame:
    """Pivot a metric to one row per study and listed model, with one column per rare label."""
    rare_labels = sorted(spec.rare)
    rare_df = current_df.filter(f"kind = {literal(kind)}").filter(
        col("item").isin(rare_labels)
    )

    def pivot_expr(model: str, label: str) -> str:
        return f"max({metric}) FILTER (WHERE model = {literal(model)} AND item = {literal(label)})"

    row_exprs = [
        {"model": literal(model), "model_rank": str(rank)}
        | {label: pivot_expr(model, label) for label in rare_labels}
        for rank, model in enumerate(model_order, 1)
    ]
    return aggregate_to_rows(rare_df, row_exprs, ["study_id"])


def rare_recall_pivot(
    current_df: DataFrame, spec: LabelSpec, model_order: Sequence[str] = MODEL_ORDER
) -> DataFrame:
    """Pivot rare-label recall by model for charts. Listed models without data get nulls."""
    return _rare_label_pivot(current_df, PER_LABEL, "recall", spec, model_order)


def partial_miss_pivot(
    current_df: DataFrame, spec: LabelSpec, model_order: Sequence[str] = MODEL_ORDER
) -> DataFrame:
    """Pivot rare-label partial-miss rates by model for charts."""
    return _rare_label_pivot(
        current_df, PARTIAL_MISS, "partial_miss_rate", spec, model_order
    )


def gains_over_baseline(current_df: DataFrame) -> DataFrame:
    """Summarise the size and frequency of gains over the baseline by model, item and chart metric.

    Each study in which both models have a finite value counts once.
    """
    exploded_metrics = explode_records(
        {
            "metric": literal(name),
            "sign": str(sign),
            "value": f"if(kind = {literal(kind)}, {name}, NULL)",
        }
        for name, (kind, sign) in CHART_METRICS.items()
    )
    is_finite = "abs(value) < double('Infinity')"
    metrics_df = current_df.select(
        "study_id", "model", "item", exploded_metrics
    ).filter(is_finite)
    is_baseline = f"model = {literal(BASELINE)}"
    join_keys = ["study_id", "item", "metric"]
    baseline_df = metrics_df.filter(is_baseline).select(
        *join_keys, *columns(baseline="value")
    )
    agg_cols = columns(
        study_count="count(*)",
        mean_value="avg(value)",
        mean_baseline="avg(baseline)",
        mean_difference="avg(value - baseline)",
        std_difference="stddev_samp(value - baseline)",
        better_count="count_if(sign * value > sign * baseline)",
        worse_count="count_if(sign * value < sign * baseline)",
    )
    joined_df = metrics_df.filter(f"NOT {is_baseline}").join(baseline_df, join_keys)
    return joined_df.groupBy("model", "item", "metric").agg(*agg_cols)
