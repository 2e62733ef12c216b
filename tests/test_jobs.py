"""End-to-end tests that the reports each job writes match the results it returns."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from labellens import TOXIC_COMMENTS
from labellens.operators import results
from labellens.operators.comparison import OVERALL_METRICS
from labellens.plans import comparison, evaluation
from labellens.plans.baseline import run_baseline
from labellens.plans.mitigation import run_imbalance_mitigation
from labellens.plans.profile import run_corpus_profile
from labellens.plans.study import run_full_study
from labellens.queries import errors_sql, evaluation_sql, results_sql
from labellens.sources.models import load_text_model
from labellens.sources.result_store import merge_results, read_results
from labellens.sources.tables import read_table
from tests import brute_force
from tests.brute_force import Corpus
from tests.support import (
    LABELS,
    assert_matches_sql,
    assert_confusion_counts_feasible,
    assert_report_matches_sql,
    collect_by_key,
    load_rows,
    read_report,
    report_names,
)

SPEC = TOXIC_COMMENTS
PROBABILITY_TOLERANCE = 0.002

PROFILE_REPORTS = {
    "missing_values",
    "duplicate_summary",
    "text_length_stats",
    "label_distribution",
    "label_count_summary",
    "cooccurrence_matrix",
    "pairwise_cooccurrence",
    "corrupted_rows",
}
BASELINE_REPORTS = PROFILE_REPORTS | {
    "overall_metrics",
    "per_label_metrics",
    "classification_report",
    "validation_predictions",
    "error_slices",
    "run_summary",
}
MITIGATION_REPORTS = {"threshold_report", *(f"linear_{kind}" for kind in results.KINDS)}
EXTENDED_REPORTS = {
    "extended_overall_metrics": evaluation_sql.EXTENDED_OVERALL_METRICS,
    "per_label_roc_auc": evaluation_sql.PER_LABEL_ROC_AUC,
    "per_label_metrics_extended": evaluation_sql.PER_LABEL_METRICS_EXTENDED,
}
ERROR_REPORTS = {
    "partial_misses": errors_sql.PARTIAL_MISSES,
    "group_performance": errors_sql.GROUP_PERFORMANCE,
    "cooccurrence_errors": errors_sql.COOCCURRENCE_ERRORS,
    "partial_miss_examples": errors_sql.PARTIAL_MISS_EXAMPLES,
    "representative_errors": errors_sql.REPRESENTATIVE_ERRORS,
}
FINAL_REPORTS = {
    "final_overall": results_sql.FINAL_OVERALL,
    "final_per_label": results_sql.FINAL_PER_LABEL,
    "final_rare_labels": (
        f"SELECT * EXCLUDE is_rare_label FROM ({results_sql.FINAL_PER_LABEL}) WHERE is_rare_label"
    ),
    "final_group": results_sql.FINAL_GROUPS,
    "final_partial_miss": results_sql.FINAL_PARTIAL_MISSES,
    "chart_f1": (
        f"SELECT study_id, model, model_rank, micro_f1, macro_f1 FROM ({results_sql.FINAL_OVERALL})"
    ),
    "chart_rare_recall": results_sql.RARE_RECALL_PIVOT,
    "chart_partial_miss": results_sql.PARTIAL_MISS_PIVOT,
}


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def exact(awkward_dir) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Return the validation labels and each reference model's probabilities and thresholds."""
    corpus = Corpus.of(load_rows(awkward_dir, "labelled_comments"), SPEC.required)
    train, validation, tune = map(corpus.part, ("train", "validation", "tune"))
    tune_probs = brute_force.predict_text_probabilities(
        corpus.part("inner_train"), tune.inputs
    )
    tuned_thresholds = np.array(
        [*map(brute_force.best_threshold, tune.truth.T, tune_probs.T)]
    )
    baseline_probs, balanced_probs = (
        brute_force.predict_text_probabilities(train, validation.inputs, b)
        for b in (False, True)
    )
    default_thresholds = np.full(len(LABELS), 0.5)
    return validation.truth, {
        "baseline": (baseline_probs, default_thresholds),
        "threshold_tuned": (baseline_probs, tuned_thresholds),
        "class_weight_balanced": (balanced_probs, default_thresholds),
    }


def read_slice_sizes(output_dir: Path) -> Counter:
    return Counter(
        {
            (path.parent.name.split("=")[1], path.name.split("=")[1]): len(
                read_report(path)
            )
            for path in output_dir.glob("error_slices.csv/error_type=*/label=*")
        }
    )


def test_baseline(spark, table, exact, tmp_path):
    run = run_baseline(table("labelled_comments"), str(tmp_path), SPEC)
    assert report_names(tmp_path) == BASELINE_REPORTS
    y_true, (probabilities, _) = exact[0], exact[1]["baseline"]
    records = read_report(tmp_path, "validation_predictions")
    slice_sizes = read_slice_sizes(tmp_path)
    metrics_by_label = collect_by_key(run.per_label, "label")
    for label, y, scores in zip(LABELS, y_true.T, probabilities.T):
        row = metrics_by_label[label]
        assert_confusion_counts_feasible(row, y, scores, 0.5, PROBABILITY_TOLERANCE)
        written = Counter(
            record[f"true_{label}"] + record[f"pred_{label}"] for record in records
        )
        counts = (
            row.true_positive,
            row.false_positive,
            row.false_negative,
            row.true_negative,
        )
        assert tuple(written[cell] for cell in ("11", "01", "10", "00")) == counts
        assert (
            slice_sizes["false_positive", label],
            slice_sizes["false_negative", label],
        ) == counts[1:3]
        assert row.validation_count == len(records) == len(y)

    saved_model = load_text_model(spark, f"{tmp_path}/models/baseline", SPEC)
    texts = run.trained.score_validation().select("comment_text").distinct()
    rescored = collect_by_key(saved_model.score(texts), "comment_text")
    for record in records:
        for name in SPEC.per_label("prob", "pred"):
            assert rescored[record["comment_text"]][name] == pytest.approx(
                float(record[name])
            )


def test_imbalance_mitigation(table, exact, tmp_path):
    comparison_df = run_imbalance_mitigation(
        table("labelled_comments"), str(tmp_path), SPEC
    )
    assert report_names(tmp_path) == MITIGATION_REPORTS
    actual, (y_true, models) = collect_by_key(comparison_df, "model", "label"), exact
    assert len(actual) == len(read_report(tmp_path, "linear_per_label")) == 18
    for model, (probabilities, thresholds) in models.items():
        for label, y, scores, threshold in zip(
            LABELS, y_true.T, probabilities.T, thresholds
        ):
            row = actual[model, label]
            assert row.threshold == pytest.approx(threshold, abs=PROBABILITY_TOLERANCE)
            assert_confusion_counts_feasible(
                row, y, scores, row.threshold, PROBABILITY_TOLERANCE
            )


def test_full_study(table, exact, awkward_dir, tmp_path):
    overall = run_full_study(
        table("labelled_comments"), table("neural_results"), str(tmp_path), SPEC
    )
    analysis_reports = {
        *EXTENDED_REPORTS,
        *ERROR_REPORTS,
        *FINAL_REPORTS,
        *results.RESULT_FILES,
    }
    assert (
        report_names(tmp_path)
        == BASELINE_REPORTS | MITIGATION_REPORTS | analysis_reports
    )
    actual, (y_true, models) = collect_by_key(overall, "model"), exact
    assert [actual[model].model_rank for model in [*models, "distilbert"]] == [
        1,
        2,
        3,
        4,
    ]
    for model, (probabilities, thresholds) in models.items():
        y_pred = probabilities >= thresholds
        per_label_f1 = [*map(brute_force.f1, y_true.T, y_pred.T)]
        assert actual[model][2:] == pytest.approx(
            (
                brute_force.f1(y_true.ravel(), y_pred.ravel()),
                np.mean(per_label_f1),
                np.average(per_label_f1, weights=y_true.sum(axis=0)),
                np.mean(y_pred != y_true),
                np.mean((y_pred == y_true).all(axis=1)),
                np.mean([*map(brute_force.auc, y_true.T, probabilities.T)]),
            )
        )
    neural_rows = [
        row
        for row in load_rows(awkward_dir, "neural_results")
        if (row["run_mode"], row["model"], row["kind"])
        == ("final", "distilbert", "overall")
    ]
    latest = max(neural_rows, key=lambda row: row["result_id"])
    assert actual["distilbert"][2:] == tuple(latest[name] for name in OVERALL_METRICS)
    assert {record["model"] for record in read_report(tmp_path, "partial_misses")} == {
        "baseline"
    }
    assert len(read_report(tmp_path, "chart_rare_recall")) == 4


def test_study_fails_before_writing_when_neural_result_is_missing(table, tmp_path):
    neural_df = table("neural_results").filter("kind != 'group' OR run_mode != 'final'")
    with pytest.raises(FileNotFoundError, match="absent: neural_group$"):
        run_full_study(table("labelled_comments"), neural_df, str(tmp_path), SPEC)
    assert not list(tmp_path.iterdir())


def test_corrupted_rows_report_is_written_only_if_needed_and_cleared_on_rerun(
    table, tmp_path
):
    comments = table("labelled_comments")
    valid_comments = comments.filter("NOT contains(comment_text, '#')")
    run_corpus_profile(valid_comments, str(tmp_path), SPEC)
    assert report_names(tmp_path) == PROFILE_REPORTS - {"corrupted_rows"}
    run_corpus_profile(comments, str(tmp_path), SPEC)
    assert read_report(tmp_path, "corrupted_rows")
    run_corpus_profile(valid_comments, str(tmp_path), SPEC)
    assert not read_report(tmp_path, "corrupted_rows")


def test_rerun_overwrites_stale_error_slices(table, tmp_path):
    scores = table("validation_scores")
    comments = table("labelled_comments")
    evaluation.export_error_slices(scores, comments, str(tmp_path), SPEC)
    assert len(+read_slice_sizes(tmp_path)) == 12
    rerun_df = evaluation.export_error_slices(
        scores.filter("model = 'bunched'"), comments, str(tmp_path), SPEC
    )
    assert read_slice_sizes(tmp_path) == Counter(
        (row.error_type, row.label) for row in rerun_df.collect()
    )
    assert (len(read_slice_sizes(tmp_path)), len(+read_slice_sizes(tmp_path))) == (
        12,
        6,
    )


def test_evaluation_and_error_reports(table, awkward_dir, tmp_path):
    scores = table("validation_scores")
    evaluation.run_extended_evaluation(scores, str(tmp_path), SPEC)
    evaluation.run_error_analysis(
        scores, table("labelled_comments"), str(tmp_path), SPEC
    )
    evaluation.export_predictions(
        scores, table("labelled_comments"), str(tmp_path), SPEC
    )
    reports = {
        **EXTENDED_REPORTS,
        **ERROR_REPORTS,
        "predictions": evaluation_sql.PREDICTION_TABLE,
    }
    assert report_names(tmp_path) == set(reports)
    for name, sql in reports.items():
        assert_report_matches_sql(tmp_path, name, sql, awkward_dir)


def test_final_reports_include_only_complete_studies(table, awkward_dir, tmp_path):
    comparison.run_final_comparison(
        table("linear_results"), table("neural_results"), str(tmp_path), SPEC
    )
    check_sql = f"FROM ({results_sql.RESULT_FILE_CHECK})"
    incomplete_sql = f"SELECT study_id, missing_files {check_sql} WHERE NOT is_complete"
    assert_report_matches_sql(tmp_path, "refused_studies", incomplete_sql, awkward_dir)
    for name, sql in FINAL_REPORTS.items():
        complete_sql = f"FROM ({sql}) WHERE study_id IN (SELECT study_id {check_sql} WHERE is_complete)"
        assert_report_matches_sql(tmp_path, name, complete_sql, awkward_dir)


def test_study_folder_requires_all_eight_result_files(spark, tmp_path):
    def write_result_file(name: str, *models: str) -> None:
        source, kind = results.RESULT_FILES[name]
        schema = results.get_result_schemas(SPEC)[kind]
        header = schema.file_columns(source)
        rows = [
            [
                {"model": model, schema.item: "threat"}.get(column, str(index))
                for column in header
            ]
            for index, model in enumerate(models)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(map(",".join, [header, *rows])))

    for kind in results.KINDS:
        write_result_file(f"linear_{kind}", "baseline", "distilbert", "baseline")
    write_result_file("neural_overall", "distilbert")
    write_result_file("neural_group", "distilbert")
    with pytest.raises(
        FileNotFoundError, match=r"neural_per_label\.csv, .*neural_partial_miss\.csv$"
    ):
        comparison.compare_study_folder(spark, str(tmp_path), str(tmp_path), SPEC)
    write_result_file("neural_per_label", "distilbert")
    write_result_file("neural_partial_miss")
    overall = collect_by_key(
        comparison.compare_study_folder(spark, str(tmp_path), str(tmp_path), SPEC),
        "model",
    )
    assert {model: row.micro_f1 for model, row in overall.items()} == {
        "baseline": 2,
        "distilbert": 0,
    }


def test_merge_is_order_independent_idempotent_and_tolerates_partial_writes(
    spark, table, awkward_dir, tmp_path
):
    linear_df = results.prepare_linear_results(table("linear_results"))
    neural_df = results.prepare_neural_results(table("neural_results"))
    merge_results(neural_df, str(tmp_path))
    # Simulate a merge that was interrupted before its output was committed.
    uncommitted_dir = tmp_path / "version=2" / "shard=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"half a file")
    for batch_df in (
        linear_df.filter("result_id > 5000"),
        linear_df,
        neural_df.filter("study_id = 1"),
    ):
        merge_results(batch_df, str(tmp_path))
    assert len(list(tmp_path.glob("version=5/shard=*"))) == 1
    stored_df = read_results(spark, str(tmp_path))
    select_list = ", ".join(f'"{name}"' for name in stored_df.columns)
    assert_matches_sql(
        stored_df,
        f"SELECT {select_list} FROM ({results_sql.CURRENT_RESULTS})",
        awkward_dir,
    )
