"""CLI tests, including pipelines where each job reads an upstream job's output."""

from __future__ import annotations

import csv
from collections.abc import Callable

import pytest

from labellens import cli
from labellens.sources.models import load_encoder
from labellens.sources.result_store import read_results
from tests.support import LABELS, assert_same_rows, load_rows, read_report, report_names


@pytest.fixture
def labellens(spark, tiny_dir, tmp_path) -> Callable[[str], None]:
    def run(command: str) -> None:
        argv = [arg.format(data=tiny_dir, out=tmp_path) for arg in command.split()]
        cli.run_command(spark, cli.parse_args(argv))

    return run


def test_full_study_runs_on_csv_corpus_with_custom_labels(
    labellens, tiny_dir, tmp_path, capsys
):
    with (tmp_path / "posts.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["rude", "post", "body", "crude"])
        for row in load_rows(tiny_dir, "labelled_comments"):
            writer.writerow(
                [
                    row["toxic"],
                    row["id"],
                    row["comment_text"],
                    float(row["obscene"] or 0),
                ]
            )
    corpus_args = (
        "--corpus {out}/posts.csv --id-column post --text-column body "
        "--labels rude crude --parent rude --rare crude --output {out}/study"
    )
    labellens(f"finetune {corpus_args} --model {{data}} --epochs 1")
    labellens(
        f"study {corpus_args} --neural {{out}}/study --neural-model finetuned_encoder --exact-split"
    )
    assert "class_weight_balanced" in capsys.readouterr().out
    partial_misses = read_report(tmp_path / "study", "final_partial_miss")
    assert [row["specific_label"] for row in partial_misses] == ["crude"] * 4
    assert "rude_caught_count" in partial_misses[0]
    chart = read_report(tmp_path / "study", "chart_rare_recall")
    assert chart[-1]["model"] == "finetuned_encoder" and chart[-1]["crude"] != ""


def test_ingest_train_and_score_end_to_end(labellens, spark, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    for row in load_rows(small_dir, "corpus_files"):
        delivery_path = tmp_path / "inbox" / f"desk [{row['file_id']}] 100%.csv"
        delivery_path.write_bytes((row["csv_text"] or "").encode())
    labellens("ingest --deliveries {out}/inbox --output {out}/loaded")
    labellens("stream-ingest --deliveries {out}/inbox --output {out}/streamed")
    batch_df, streamed_df = (
        spark.read.parquet(f"{tmp_path}/{name}/corpus.parquet")
        for name in ("loaded", "streamed")
    )
    assert_same_rows(streamed_df.drop("batch"), batch_df.collect())

    labellens(
        "mitigate --corpus {out}/loaded/corpus.parquet --max-features 500 --output {out}/fit"
    )
    scoring_args = "--comments {data}/labelled_comments.parquet --model {out}/fit/models/threshold_tuned"
    labellens(f"score {scoring_args} --output {{out}}/scored")
    labellens(f"stream-flags {scoring_args} --output {{out}}/flagged")
    scored_df = spark.read.parquet(f"{tmp_path}/scored/scores.parquet").filter(
        "pred_toxic = 1"
    )
    flagged_df = spark.read.parquet(f"{tmp_path}/flagged/flags.parquet").filter(
        "label = 'toxic'"
    )
    assert not scored_df.isEmpty()
    assert_same_rows(
        flagged_df.select("id", "probability"),
        scored_df.select("id", "prob_toxic").collect(),
    )


CORPUS_ARGS = "--corpus {data}/labelled_comments.parquet"
SCORES_ARGS = "--scores {data}/validation_scores.parquet"
LOGITS_ARGS = "--logits {data}/neural_logits.parquet"
RESULTS_ARGS = (
    "--linear {data}/linear_results.parquet --neural {data}/neural_results.parquet"
)
EMBEDDINGS_ARGS = "--embeddings {data}/comment_embeddings.parquet --width 32"


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (f"profile {CORPUS_ARGS}", "label_distribution.csv"),
        (
            f"baseline {CORPUS_ARGS} --seed 1 --holdout-percent 30 --c 4",
            "run_summary.csv",
        ),
        (f"evaluate {SCORES_ARGS}", "per_label_roc_auc.csv"),
        (f"analyse {SCORES_ARGS} {CORPUS_ARGS}", "error_slices.csv"),
        (f"tune {SCORES_ARGS}", "threshold_report.csv"),
        (f"encode {CORPUS_ARGS} --model {{data}}", "datasets.parquet"),
        (f"fit-head {CORPUS_ARGS} {EMBEDDINGS_ARGS}", "encoder_head_scorecard.csv"),
        (f"smoke {CORPUS_ARGS} --model {{data}}", "debug_neural_overall.csv"),
        (
            "infer --comments {data}/labelled_comments.parquet --model {data}",
            "scores.parquet",
        ),
        (f"evaluate-neural {LOGITS_ARGS} {CORPUS_ARGS}", "neural_overall.csv"),
        (f"compare-studies {RESULTS_ARGS}", "final_overall.csv"),
        (f"stream-metrics {SCORES_ARGS}", "daily_label_metrics.parquet/batch=0"),
        (
            f"stream-misses {LOGITS_ARGS} {CORPUS_ARGS}",
            "partial_misses.parquet/batch=0",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_write_their_outputs(labellens, tmp_path, line, written):
    labellens(f"{line} --output {{out}}")
    assert (tmp_path / written / "_SUCCESS").exists()


def test_results_are_merged_into_a_store(labellens, spark, tmp_path):
    for num_shards in (1, 50):
        labellens(
            f"merge-results {RESULTS_ARGS} --shards {num_shards} --output {{out}}"
        )
    assert [path.name for path in tmp_path.glob("version=2/shard=*")] == ["shard=0"]
    assert {row.source for row in read_results(spark, str(tmp_path)).collect()} == {
        "linear",
        "neural",
    }


def test_compare_reports_missing_files_for_empty_directory(labellens, tmp_path):
    with pytest.raises(FileNotFoundError, match="linear_overall.csv"):
        labellens("compare --study {out} --output {out}")
    assert not report_names(tmp_path)


def test_term_and_solver_options_are_saved_with_model(labellens, tmp_path):
    options = "--ngram-range 1 3 --keep-case --max-df 0.5 --max-passes 99 --c 2"
    labellens(f"baseline {CORPUS_ARGS} {options} --output {{out}}")
    (saved_settings,) = load_rows(f"{tmp_path}/models/baseline", "saved_settings")
    term_settings = {
        "ngram_range": [1, 3],
        "lowercase": False,
        "min_df": 3,
        "max_df": 0.5,
    }
    assert saved_settings["terms"] == {**term_settings, "max_features": 50_000}
    assert (saved_settings["solver"]["c"], saved_settings["solver"]["max_passes"]) == (
        2,
        99,
    )


def test_neural_options_apply_to_model_and_predictions(
    labellens, spark, tiny_dir, tmp_path
):
    options = (
        "--max-length 16 --learning-rate 0 --batch-size 64 --workers 2 --threshold 0.1"
    )
    labellens(f"finetune {CORPUS_ARGS} --model {{data}} {options} --output {{out}}")
    encoder, embeddings = load_encoder(spark, f"{tmp_path}/models/finetuned_encoder")
    assert encoder.max_length == 16
    assert embeddings == pytest.approx(load_encoder(spark, tiny_dir)[1])
    rows = read_report(tmp_path, "neural_predictions")
    predictions = [
        (float(row[f"prob_{label}"]), row[f"pred_{label}"])
        for row in rows
        for label in LABELS
    ]
    assert any(0.1 < prob < 0.5 for prob, _ in predictions)
    assert all((prob >= 0.1) == (pred == "1") for prob, pred in predictions)
    with pytest.raises(ValueError, match="limit of 1,000 bytes"):
        labellens(
            f"smoke {CORPUS_ARGS} --model {{data}} --max-model-bytes 1000 --output {{out}}"
        )


@pytest.mark.parametrize(
    "line",
    [
        "mitigate",
        "study --neural {data}/neural_results.parquet",
        "finetune --model {data}",
        "smoke --model {data}",
        f"evaluate-neural {LOGITS_ARGS}",
    ],
    ids=lambda line: line.split()[0],
)
def test_missing_parent_label_fails_before_corpus_validation(labellens, tmp_path, line):
    with pytest.raises(ValueError, match="need a parent label"):
        labellens(f"{line} {CORPUS_ARGS} --labels absent columns --output {{out}}")
    assert not list(tmp_path.iterdir())
