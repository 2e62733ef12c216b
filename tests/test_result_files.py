"""Test reading result files by column name for one or more studies. All metrics are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from labellens import TOXIC_COMMENTS
from labellens.operators.results import RESULT_FILES, get_result_schemas
from labellens.plans.comparison import compare_study_folder, summarise_study_folders
from tests.support import assert_same_rows, read_report


def write_study(
    study_dir: Path,
    linear_rate: float,
    neural_rate: float | str,
    step: int = 1,
    without: str = "",
) -> None:
    """Write result CSVs with an extra column, a stale row and one value for all rates per model."""
    for file_name, (source, kind) in RESULT_FILES.items():
        schema = get_result_schemas(TOXIC_COMMENTS)[kind]
        header = [
            name
            for name in ["note", *schema.file_columns(source)][::step]
            if name != without
        ]
        model, value = (
            ("baseline", linear_rate)
            if source == "linear"
            else ("distilbert", neural_rate)
        )
        string_values = {"model": model, schema.item: "threat", "note": '"a, b"'}
        rate_columns = ("micro_f1", "macro_f1", "recall", "partial_miss_rate")
        rows = [
            [
                string_values.get(name, str(rate if name in rate_columns else 7))
                for name in header
            ]
            for rate in (0, value)
        ]
        path = study_dir / f"{file_name}.csv" / ("part-0.csv" if step < 0 else "")
        path.parent.mkdir(parents=True, exist_ok=True)
        if file_name != without:
            path.write_text("\n".join(map(",".join, [header, *rows])))


def test_single_study_reads_columns_by_name_and_rejects_invalid_files(spark, tmp_path):
    def compare_study(name: str):
        return compare_study_folder(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/output", TOXIC_COMMENTS
        )

    write_study(tmp_path / "reordered", 0.25, 0.5, step=-1)
    assert_same_rows(
        compare_study("reordered").select("model", "micro_f1"),
        [("baseline", 0.25), ("distilbert", 0.5)],
    )
    write_study(tmp_path / "narrow", 0.25, 0.5, without="recall")
    with pytest.raises(ValueError, match="absent: recall"):
        compare_study("narrow")
    write_study(tmp_path / "wordy", 0.25, "high")
    with pytest.raises(PySparkException, match="has the .* high"):
        compare_study("wordy")


def test_summarises_multiple_studies_and_rejects_incomplete_ones(spark, tmp_path):
    studies_dir = tmp_path / "studies"
    output_dir = tmp_path / "output"
    write_study(studies_dir / "up", 0.25, 0.75)
    write_study(studies_dir / "2025" / "down", 0.5, 0.25, step=-1)
    write_study(studies_dir / "up again", 0.0, 0.125)
    write_study(studies_dir / "undefined", 0.5, "NaN")
    write_study(studies_dir / "short", 0.5, 1.0, without="neural_group")
    write_study(studies_dir / "nameless", 0.5, 1.0, without="model")
    summary = summarise_study_folders(
        spark, str(studies_dir), str(output_dir), TOXIC_COMMENTS
    )
    expected_stats = (3, 0.375, 0.25, 0.125, 0.375)
    expected = [
        ("distilbert", "all", "micro_f1", *expected_stats, 2, 1),
        ("distilbert", "all", "macro_f1", *expected_stats, 2, 1),
        ("distilbert", "threat", "recall", *expected_stats, 2, 1),
        ("distilbert", "threat", "partial_miss_rate", *expected_stats, 1, 2),
    ]
    assert_same_rows(summary, expected)
    assert len(read_report(output_dir, "cross_study_summary")) == 4
    rejected_studies = {
        Path(row["study_id"]).name: row["missing_files"]
        for row in read_report(output_dir, "refused_studies")
    }
    assert rejected_studies == {
        "short": "neural_group",
        "nameless": ", ".join(RESULT_FILES),
    }
