"""Train multi-label text classifiers on Spark and analyse their errors."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import results
from labellens.operators.alignment import expand_logits
from labellens.operators.attention import AttentionEncoder
from labellens.operators.descent import ConvergenceError
from labellens.operators.features import Embedding
from labellens.operators.finetune import FinetuneSettings
from labellens.operators.inference import batch_infer
from labellens.operators.logistic import SolverSettings
from labellens.operators.prepare import select_comments, with_clean_text
from labellens.operators.splits import SplitSettings
from labellens.operators.vocabulary import TermSettings
from labellens.plans import comparison, evaluation, neural
from labellens.plans.baseline import run_baseline
from labellens.plans.ingest import run_corpus_ingest, run_folder_ingest
from labellens.plans.mitigation import run_imbalance_mitigation
from labellens.plans.profile import run_corpus_profile
from labellens.plans.selection import DEFAULT_CANDIDATES, Candidate, run_model_selection
from labellens.plans.study import run_full_study
from labellens.plans.training import TrainingSettings, run_encoder_head
from labellens.runtime import build_session
from labellens.sources import models, result_store
from labellens.sources.corpus import read_corpus
from labellens.sources.deliveries import stream_delivery_folder
from labellens.sources.reports import write_reports
from labellens.sources.result_files import read_result_files
from labellens.sources.tables import repartition_small_scan, stream_parquet, write_table
from labellens.sources.workspace import Workspace, workspace
from labellens.spec import (
    DEFAULT_THRESHOLD,
    LINEAR_MODELS,
    NEURAL,
    TOXIC_COMMENTS,
    LabelSpec,
)
from labellens.streaming.daily_metrics import start_daily_metrics
from labellens.streaming.flags import start_flagging
from labellens.streaming.ingest import start_corpus_ingest
from labellens.streaming.partial_misses import start_partial_miss_tracking

_MAX_DISPLAY_ROWS = 40

_PATH_OPTION_HELP = {
    "--corpus": "labelled comments: a Parquet table, a headed CSV file, or a folder of such files",
    "--comments": "a Parquet table with the id and text columns",
    "--deliveries": "a folder of CSV files, or a table of them if the path ends in .parquet",
    "--scores": "a Parquet table of score_id, model, id, true_<label> and prob_<label>",
    "--logits": "a Parquet table of output_id, model, id, produced_at and logits",
    "--embeddings": "a Parquet table of id and embedding",
    "--model": "the folder of a saved model's tables",
    "--study": "the folder of one study's eight result files",
    "--studies": "a folder with one such folder per study",
    "--linear": "a Parquet table of linear result lines",
    "--neural": "neural result lines: a table ending in .parquet, or a folder of the four files",
}


def probability(text: str) -> float:
    """Parse a probability strictly between 0 and 1."""
    if not 0 < float(text) < 1:
        raise ValueError(text)
    return float(text)


def candidate(text: str) -> Candidate:
    """Parse a model candidate: a name followed by term and solver options."""
    parser = argparse.ArgumentParser(prog="--candidate")
    parser.add_argument("name")
    for option in (*_TERM_OPTIONS, *_SOLVER_OPTIONS):
        parser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(text.split())
    return Candidate(
        options.name,
        _build_term_settings(options),
        _build_settings(SolverSettings, options),
    )


def _build_settings[T](settings_cls: type[T], options: argparse.Namespace) -> T:
    """Build a settings dataclass from the options that match its field names."""
    option_values = vars(options)
    return settings_cls(
        **{
            field.name: option_values[field.name]
            for field in fields(settings_cls)
            if field.name in option_values
        }
    )


def _build_term_settings(options: argparse.Namespace) -> TermSettings:
    overrides = {
        "ngram_range": tuple(options.ngram_range),
        "lowercase": not options.keep_case,
    }
    return replace(_build_settings(TermSettings, options), **overrides)


_OPTIONS = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, text in _PATH_OPTION_HELP.items()
    },
    "--holdout-percent": {"type": int, "default": SplitSettings.percent},
    "--seed": {"type": int, "default": SplitSettings.seed},
    "--exact-split": {
        "action": "store_true",
        "help": "hold out exactly that share of the rows",
    },
    "--max-features": {"type": int, "default": TermSettings.max_features},
    "--min-df": {"type": int, "default": TermSettings.min_df},
    "--max-df": {
        "type": float,
        "default": TermSettings.max_df,
        "help": "a share of the documents",
    },
    "--ngram-range": {"type": int, "nargs": 2, "default": TermSettings.ngram_range},
    "--keep-case": {"action": "store_true", "help": "tell terms apart by their case"},
    "--max-passes": {"type": int, "default": SolverSettings.max_passes},
    "--c": {
        "type": float,
        "default": SolverSettings.c,
        "help": "lower values regularise more",
    },
    "--candidate": {
        "type": candidate,
        "action": "append",
        "help": "a name and then term and solver options, e.g. 'words --ngram-range 1 1 --c 4'",
    },
    "--heads": {"type": int, "default": AttentionEncoder.heads},
    "--width": {
        "type": int,
        "required": True,
        "help": "the number of values in an embedding",
    },
    "--epochs": {"type": int, "default": FinetuneSettings.epochs},
    "--learning-rate": {"type": float, "default": FinetuneSettings.learning_rate},
    "--batch-size": {"type": int, "default": FinetuneSettings.batch_size},
    "--workers": {"type": int, "default": FinetuneSettings.workers},
    "--averagings": {
        "type": int,
        "default": FinetuneSettings.averagings,
        "help": "per epoch",
    },
    "--max-length": {
        "type": int,
        "help": "tokens per text; by default as the model was saved",
    },
    "--max-model-bytes": {"type": int, "default": models.MAX_MODEL_BYTES},
    "--threshold": {"type": probability, "default": DEFAULT_THRESHOLD},
    "--debug": {"action": "store_true", "help": "one epoch on a small sample"},
    "--neural-model": {"default": NEURAL, "help": "the neural model to compare with"},
    "--shards": {
        "type": int,
        "default": result_store.DEFAULT_SHARD_COUNT,
        "help": "for a new table",
    },
    "--interval": {
        "help": "keep running and look for new files this often, e.g. '1 minute'"
    },
}
_SPLIT_OPTIONS = ("--holdout-percent", "--seed", "--exact-split")
_TERM_OPTIONS = (
    "--ngram-range",
    "--keep-case",
    "--min-df",
    "--max-df",
    "--max-features",
)
_SOLVER_OPTIONS = ("--c", "--max-passes")
_TRAINING_OPTIONS = (*_SPLIT_OPTIONS, *_TERM_OPTIONS, *_SOLVER_OPTIONS)
_NETWORK_OPTIONS = ("--model", "--max-length", "--max-model-bytes")
_FINETUNING_OPTIONS = (
    "--epochs",
    "--learning-rate",
    "--batch-size",
    "--workers",
    "--averagings",
)


@dataclass(frozen=True)
class Call:
    """Context for a CLI command: the session, label spec, parsed options and workspace."""

    spark: SparkSession
    spec: LabelSpec
    options: argparse.Namespace
    work: Workspace

    @property
    def output(self) -> str:
        """The output directory, without a trailing slash."""
        return self.options.output.rstrip("/")

    def table(self, path: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(path)

    def corpus(self) -> DataFrame:
        """Read the labelled comments."""
        return read_corpus(self.spark, self.options.corpus, self.spec, self.work)

    def comments(self) -> DataFrame:
        """Read the comments to score."""
        return select_comments(
            repartition_small_scan(self.table(self.options.comments)), self.spec
        )

    def neural_results(self) -> DataFrame:
        """Read the result rows of previous neural runs."""
        if _is_parquet(self.options.neural):
            return self.table(self.options.neural)
        return read_result_files(
            self.spark, self.options.neural, results.NEURAL_SOURCE, self.spec
        )

    def model_order(self) -> list[str]:
        """Return the model names in display order for the final charts."""
        return [*LINEAR_MODELS, self.options.neural_model]

    def split(self) -> SplitSettings:
        """Build the holdout split settings."""
        options = self.options
        return SplitSettings(options.holdout_percent, options.seed, options.exact_split)

    def training(self) -> TrainingSettings:
        """Build the training settings for the linear models."""
        solver = _build_settings(SolverSettings, self.options)
        return TrainingSettings(
            self.split(), _build_term_settings(self.options), solver
        )

    def text_model(self) -> models.SavedTextModel:
        """Load the saved linear model."""
        options = self.options
        return models.load_text_model(
            self.spark, options.model, self.spec, options.max_model_bytes
        )

    def network[T](
        self, loader: Callable[[SparkSession, str, int | None, int], T]
    ) -> T:
        """Load the saved neural model, or a component of it, using ``loader``."""
        options = self.options
        return loader(
            self.spark, options.model, options.max_length, options.max_model_bytes
        )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def ingest(call: Call) -> None:
    """Validate delivered CSV files and load the accepted ones into a corpus table."""
    path = call.options.deliveries
    if _is_parquet(path):
        run_corpus_ingest(
            repartition_small_scan(call.table(path)), call.output, call.spec
        )
    else:
        run_folder_ingest(call.spark, path, call.output, call.spec)


def profile(call: Call) -> DataFrame:
    """Write data-quality and label reports for a corpus."""
    return run_corpus_profile(call.corpus(), call.output, call.spec).reports[
        "label_distribution"
    ]


def baseline(call: Call) -> DataFrame:
    """Profile a corpus, train one classifier per label and evaluate it."""
    return run_baseline(
        call.corpus(), call.output, call.spec, call.training()
    ).per_label


def mitigate(call: Call) -> DataFrame:
    """Compare the baseline against threshold tuning and class weighting."""
    return run_imbalance_mitigation(
        call.corpus(), call.output, call.spec, call.training()
    )


def select(call: Call) -> DataFrame:
    """Train candidate linear models and select the best on the tuning set."""
    candidates = call.options.candidate or DEFAULT_CANDIDATES
    return run_model_selection(
        call.corpus(), candidates, call.output, call.spec, call.split()
    )


def study(call: Call) -> DataFrame:
    """Run the full study and compare its models with a previous neural run."""
    inputs = call.corpus(), call.neural_results()
    model = call.options.neural_model
    return run_full_study(*inputs, call.output, call.spec, call.training(), model)


def score(call: Call) -> None:
    """Score comments with a saved linear model."""
    model = call.text_model()
    write_table(
        model.score(call.comments()).drop("comment_text"), call.output, "scores"
    )


def evaluate(call: Call) -> DataFrame:
    """Write evaluation metrics for stored predictions, including ROC AUC."""
    scores = call.table(call.options.scores)
    return evaluation.run_extended_evaluation(scores, call.output, call.spec)


def analyse(call: Call) -> DataFrame:
    """Write an error analysis of stored predictions and export each error with its text."""
    args = call.table(call.options.scores), call.corpus(), call.output, call.spec
    evaluation.export_error_slices(*args)
    return evaluation.run_error_analysis(*args)


def tune(call: Call) -> DataFrame:
    """Select the best threshold per model and label from stored tuning scores."""
    return evaluation.run_threshold_tuning(
        call.table(call.options.scores), call.output, call.spec
    )


def encode(call: Call) -> None:
    """Write subword-encoded training and validation datasets for a neural trainer."""
    encoder, _ = call.network(models.load_encoder)
    neural.export_datasets(call.corpus(), encoder, call.output, call.spec, call.split())


def finetune(call: Call) -> DataFrame:
    """Fine-tune a pretrained encoder, and write the model and its results."""
    inputs = call.corpus(), *call.network(models.load_encoder)
    settings = _build_settings(FinetuneSettings, call.options), call.split()
    kwargs = {"debug": call.options.debug, "threshold": call.options.threshold}
    return neural.run_neural_finetune(
        *inputs, call.output, call.spec, *settings, **kwargs
    )


def embed(call: Call) -> None:
    """Write an embedding for each comment using a pretrained attention encoder."""
    encoder, model = call.network(models.load_attention_encoder)
    model = replace(model, heads=call.options.heads)
    neural.export_embeddings(call.corpus(), encoder, model, call.output, call.spec)


def fit_head(call: Call) -> DataFrame:
    """Train and evaluate a multi-label classification head on frozen embeddings."""
    embeddings_df = call.table(call.options.embeddings)
    embedding = Embedding(call.options.width)
    settings = TrainingSettings(
        call.split(), solver=_build_settings(SolverSettings, call.options)
    )
    scorecard = run_encoder_head(
        call.corpus(), embeddings_df, embedding, call.spec, settings
    )
    write_reports({"encoder_head_scorecard": scorecard}, call.output)
    return scorecard


def smoke(call: Call) -> DataFrame:
    """Smoke-test a saved network on a small sample of the validation set."""
    inputs = (call.corpus(), *call.network(models.load_network))
    threshold = call.options.threshold
    return neural.run_neural_smoke(
        *inputs, call.output, call.spec, call.split(), threshold
    )


def infer(call: Call) -> None:
    """Score comments with a saved network."""
    encoder, network = call.network(models.load_network)
    texts = with_clean_text(call.comments().filter("comment_text IS NOT NULL"))
    outputs = batch_infer(texts, encoder, network.predictor)
    scored = expand_logits(outputs, call.spec, call.options.threshold)
    write_table(scored.drop("comment_text"), call.output, "scores")


def evaluate_neural(call: Call) -> DataFrame:
    """Evaluate logits from externally run neural models."""
    inputs = call.table(call.options.logits), call.corpus()
    return neural.run_neural_evaluation(
        *inputs, call.output, call.spec, call.options.threshold
    )


def compare(call: Call) -> DataFrame:
    """Merge one study's eight result files into the final tables and chart data."""
    folders = call.options.study, call.output
    return comparison.compare_study_folder(
        call.spark, *folders, call.spec, call.model_order()
    )


def compare_studies(call: Call) -> DataFrame:
    """Write the final tables and chart data for multiple studies."""
    result_dfs = call.table(call.options.linear), call.neural_results()
    return comparison.run_final_comparison(
        *result_dfs, call.output, call.spec, call.model_order()
    )


def summarise_studies(call: Call) -> DataFrame:
    """Summarise each model's improvement and win rate over the baseline across studies."""
    folders = call.options.studies, call.output
    return comparison.summarise_study_folders(call.spark, *folders, call.spec)


def merge_results(call: Call) -> None:
    """Merge result rows into the current results table in the output directory."""
    results_df = results.union_results(
        call.table(call.options.linear), call.neural_results()
    )
    result_store.merge_results(results_df, call.output, call.options.shards)


def stream_ingest(call: Call) -> None:
    """Validate and load CSV files as they arrive."""
    path = call.options.deliveries
    files = (stream_parquet if _is_parquet(path) else stream_delivery_folder)(
        call.spark, path
    )
    start_corpus_ingest(
        files, call.output, call.spec, call.options.interval
    ).awaitTermination()


def stream_flags(call: Call) -> None:
    """Flag incoming comments with a saved linear model."""
    model = call.text_model()
    comments = select_comments(
        stream_parquet(call.spark, call.options.comments), call.spec
    )
    start_flagging(
        comments, model, call.output, call.options.interval
    ).awaitTermination()


def stream_metrics(call: Call) -> None:
    """Update daily metrics per model and label from a stream of scores."""
    scores = stream_parquet(call.spark, call.options.scores)
    start_daily_metrics(
        scores, call.output, call.spec, call.options.interval
    ).awaitTermination()


def stream_misses(call: Call) -> None:
    """Update partial-miss rates for rare labels from a stream of logits."""
    inputs = stream_parquet(call.spark, call.options.logits), call.corpus()
    query = start_partial_miss_tracking(
        *inputs, call.output, call.spec, call.options.interval
    )
    query.awaitTermination()


# Maps each command to its options, excluding the shared output and label spec options.
COMMANDS: dict[Callable[[Call], DataFrame | None], tuple[str, ...]] = {
    ingest: ("--deliveries",),
    profile: ("--corpus",),
    baseline: ("--corpus", *_TRAINING_OPTIONS),
    mitigate: ("--corpus", *_TRAINING_OPTIONS),
    select: ("--corpus", "--candidate", *_SPLIT_OPTIONS),
    study: ("--corpus", "--neural", "--neural-model", *_TRAINING_OPTIONS),
    score: ("--comments", "--model", "--max-model-bytes"),
    evaluate: ("--scores",),
    analyse: ("--scores", "--corpus"),
    tune: ("--scores",),
    encode: ("--corpus", *_NETWORK_OPTIONS, *_SPLIT_OPTIONS),
    finetune: (
        "--corpus",
        *_NETWORK_OPTIONS,
        *_FINETUNING_OPTIONS,
        "--threshold",
        "--debug",
        *_SPLIT_OPTIONS,
    ),
    embed: ("--corpus", *_NETWORK_OPTIONS, "--heads"),
    fit_head: (
        "--corpus",
        "--embeddings",
        "--width",
        *_SOLVER_OPTIONS,
        *_SPLIT_OPTIONS,
    ),
    smoke: ("--corpus", *_NETWORK_OPTIONS, "--threshold", *_SPLIT_OPTIONS),
    infer: ("--comments", *_NETWORK_OPTIONS, "--threshold"),
    evaluate_neural: ("--logits", "--corpus", "--threshold"),
    compare: ("--study", "--neural-model"),
    compare_studies: ("--linear", "--neural", "--neural-model"),
    summarise_studies: ("--studies",),
    merge_results: ("--linear", "--neural", "--shards"),
    stream_ingest: ("--deliveries", "--interval"),
    stream_flags: ("--comments", "--model", "--max-model-bytes", "--interval"),
    stream_metrics: ("--scores", "--interval"),
    stream_misses: ("--logits", "--corpus", "--interval"),
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(prog="labellens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        schema_group = subparser.add_argument_group(
            "another corpus than toxic comments"
        )
        schema_group.add_argument("--id-column", default=TOXIC_COMMENTS.id_col)
        schema_group.add_argument("--text-column", default=TOXIC_COMMENTS.text_col)
        schema_group.add_argument("--labels", nargs="+", metavar="LABEL")
        schema_group.add_argument(
            "--parent", metavar="LABEL", help="the label that the others refine"
        )
        schema_group.add_argument("--rare", nargs="+", metavar="LABEL")
    return parser.parse_args(argv)


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command in the given session, and show its main result if it has one."""
    base_spec = LabelSpec(tuple(options.labels)) if options.labels else TOXIC_COMMENTS
    spec = replace(
        base_spec,
        id_col=options.id_column,
        text_col=options.text_column,
        parent=options.parent or base_spec.parent,
        rare=tuple(options.rare or base_spec.rare),
    )
    with workspace(spark) as scratch:
        result = options.command(Call(spark, spec, options, scratch))
        if result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main() -> None:
    """Run the CLI in its own Spark session, exiting with an error message on invalid input."""
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("labellens").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run_command(spark, options)
        except (ValueError, FileNotFoundError, ConvergenceError) as exc:
            raise SystemExit(f"labellens: {exc}") from exc
