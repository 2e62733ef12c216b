"""Write a study's result files, and merge saved results into the final comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import comparison, errors, metrics, results
from labellens.operators.results import (
    GROUP,
    LINEAR_SOURCE,
    NEURAL_SOURCE,
    OVERALL,
    PARTIAL_MISS,
    PER_LABEL,
    RESULT_FILES,
)
from labellens.runtime import checkpointed
from labellens.sources.reports import write_reports
from labellens.sources.result_files import (
    read_result_files,
    read_study_folders,
    require_result_files,
)
from labellens.sources.workspace import workspace
from labellens.spec import MODEL_ORDER, LabelSpec


def build_result_tables(
    outcomes: DataFrame, auc: DataFrame, source: str, spec: LabelSpec
) -> dict[str, DataFrame]:
    """Build the four linear or neural result tables, keyed by the file names comparisons expect."""
    tables = {
        OVERALL: comparison.overall_with_auc(outcomes, auc, spec),
        PER_LABEL: comparison.compare_per_label(outcomes, spec),
        GROUP: metrics.labelled_group_performance(outcomes, spec),
        PARTIAL_MISS: errors.rare_partial_misses(outcomes, spec),
    }
    return {
        f"{source}_{kind}": tables[kind].select(schema.file_columns(source))
        for kind, schema in results.get_result_schemas(spec).items()
    }


def build_final_reports(
    latest_results: DataFrame, spec: LabelSpec, model_order: Sequence[str] = MODEL_ORDER
) -> dict[str, DataFrame]:
    """Build the five final tables, plus data for three charts of the models in ``model_order``."""
    overall = results.final_overall(latest_results, spec, model_order)
    per_label = results.final_per_label(latest_results, spec)
    return {
        "final_overall": overall,
        "final_per_label": per_label,
        "final_rare_labels": per_label.filter("is_rare_label").drop("is_rare_label"),
        "final_group": results.final_table(latest_results, GROUP, spec),
        "final_partial_miss": results.final_table(latest_results, PARTIAL_MISS, spec),
        "chart_f1": results.f1_by_model(overall),
        "chart_rare_recall": results.rare_recall_pivot(
            latest_results, spec, model_order
        ),
        "chart_partial_miss": results.partial_miss_pivot(
            latest_results, spec, model_order
        ),
    }


def _split_studies_by_completeness(
    linear: DataFrame, neural: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest results of complete studies and the missing files of incomplete ones."""
    latest_results = results.deduplicate_results(results.union_results(linear, neural))
    completeness = checkpointed(results.check_result_files(linear, neural))
    complete_results = checkpointed(
        latest_results.join(completeness.filter("is_complete"), "study_id", "left_semi")
    )
    return complete_results, completeness.filter("NOT is_complete").select(
        "study_id", "missing_files"
    )


def run_final_comparison(
    linear: DataFrame,
    neural: DataFrame,
    output: str,
    spec: LabelSpec,
    model_order: Sequence[str] = MODEL_ORDER,
) -> DataFrame:
    """Write the final reports for every complete study and return the overall table.

    A study missing any of its eight files is excluded and listed in ``refused_studies``.
    """
    complete_results, rejected_studies = _split_studies_by_completeness(linear, neural)
    reports = build_final_reports(complete_results, spec, model_order)
    write_reports({**reports, "refused_studies": rejected_studies}, output)
    return reports["final_overall"]


def run_cross_study_summary(
    linear: DataFrame, neural: DataFrame, output: str
) -> DataFrame:
    """Write and return a summary of each model's gains and wins over its study's baseline.

    A study missing any of its eight files is excluded and listed in ``refused_studies``.
    """
    complete_results, rejected_studies = _split_studies_by_completeness(linear, neural)
    summary = checkpointed(results.gains_over_baseline(complete_results))
    write_reports(
        {"cross_study_summary": summary, "refused_studies": rejected_studies}, output
    )
    return summary


def summarise_study_folders(
    spark: SparkSession, root: str, output: str, spec: LabelSpec
) -> DataFrame:
    """Run ``run_cross_study_summary`` on the study folders under ``root``."""
    with workspace(spark) as temp_workspace:
        return run_cross_study_summary(
            *read_study_folders(spark, root, spec, temp_workspace), output
        )


def compare_study_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    spec: LabelSpec,
    model_order: Sequence[str] = MODEL_ORDER,
) -> DataFrame:
    """Write the final reports for a single study from the eight result files in ``folder``.

    Raises:
        FileNotFoundError: If any result files are missing; the message lists them all.
    """
    require_result_files(spark, folder, RESULT_FILES)
    all_results = results.union_results(
        read_result_files(spark, folder, LINEAR_SOURCE, spec),
        read_result_files(spark, folder, NEURAL_SOURCE, spec),
    )
    reports = build_final_reports(
        checkpointed(results.deduplicate_results(all_results)), spec, model_order
    )
    reports = {name: report.drop("study_id") for name, report in reports.items()}
    write_reports(reports, output)
    return reports["final_overall"]
