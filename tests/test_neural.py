"""Test subword encoding, inference and fine-tuning."""

from __future__ import annotations

import sys
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest

from labellens import TOXIC_COMMENTS
from labellens.operators.finetune import FinetuneSettings, finetune, compute_gradients
from labellens.operators.inference import PooledNetwork, batch_infer
from labellens.operators.subwords import SubwordEncoder, encode_text
from labellens.plans import neural as jobs
from labellens.queries import corpus_sql, neural
from labellens.queries.inputs import load_text_examples
from labellens.sources.models import load_encoder, load_network
from labellens.sources.tables import read_table, repartition_small_scan
from tests import brute_force
from tests.brute_force import Corpus
from tests.support import (
    LABELS,
    assert_same_rows,
    make_df,
    collect_by_key,
    load_rows,
    read_report,
    report_names,
    run_sql,
    session_settings,
)

RESULT_NAMES = {
    f"neural_{name}"
    for name in ("overall", "per_label", "group", "partial_miss", "predictions")
}

TOKENS = {
    "un": -5,
    "[UNK]": 1,
    "##able": 20,
    "##a": 21,
    "[PAD]": 30,
    "[CLS]": 101,
    "[SEP]": 102,
    "a": 200,
    "$": 300,
    "cafe": 400,
    "\N{CJK UNIFIED IDEOGRAPH-4E2D}": 2**40,
}
ENCODER = SubwordEncoder(list(TOKENS), np.array(list(TOKENS.values())), max_length=6)


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_reference_corpus(data_dir: str) -> Corpus:
    return Corpus.of(load_rows(data_dir, "labelled_comments"), TOXIC_COMMENTS.required)


def token_ids(data_dir: str, texts: list[str]) -> list[list[int]]:
    vocabulary = {
        row["token"]: row["token_id"] for row in load_rows(data_dir, "subword_vocab")
    }
    return [brute_force.encode_subwords(text, vocabulary) for text in texts]


def compute_saved_model_logits(data_dir: str, texts: list[str]) -> np.ndarray:
    embeddings = {
        row["token_id"]: row["embedding"]
        for row in load_rows(data_dir, "subword_vocab")
    }
    units = sorted(load_rows(data_dir, "network_layers"), key=lambda row: row["unit"])

    def apply_layer(layer: int, inputs: np.ndarray) -> np.ndarray:
        return np.array(
            [u["bias"] + inputs @ u["weights"] for u in units if u["layer"] == layer]
        )

    pooled = [
        np.mean([embeddings[i] for i in ids], axis=0)
        for ids in token_ids(data_dir, texts)
    ]
    return np.array(
        [apply_layer(2, np.maximum(apply_layer(1, vector), 0)) for vector in pooled]
    )


def test_encoding_rules(spark):
    cases = {
        "": [],
        "UNable": ["un", "##able"],
        "unx a": ["[UNK]", "a"],
        "a$a": ["a", "$", "a"],
        "Caf\N{LATIN CAPITAL LETTER E WITH ACUTE} ca\N{ZERO WIDTH SPACE}fe": [
            "cafe",
            "cafe",
        ],
        "\N{ZERO WIDTH SPACE} a \N{COMBINING ACUTE ACCENT}": ["a"],
        "a\N{CJK UNIFIED IDEOGRAPH-4E2D}a": [
            "a",
            "\N{CJK UNIFIED IDEOGRAPH-4E2D}",
            "a",
        ],
        "a a a unable": ["a", "a", "a", "un"],
        "a" * 100: ["a", "##a", "##a", "##a"],
        "a" * 101: ["[UNK]"],
    }
    texts = make_df(
        spark, [(text, text) for text in cases], "id string, comment_text string"
    )
    encoded = collect_by_key(encode_text(texts, ENCODER), "id")
    for text, tokens in cases.items():
        padding = 4 - len(tokens)
        expected = ["[CLS]", *tokens, "[SEP]", *["[PAD]"] * padding]
        assert encoded[text].input_ids == [TOKENS[token] for token in expected]
        assert encoded[text].attention_mask == [1] * (6 - padding) + [0] * padding


def test_vocabulary_requires_special_tokens():
    with pytest.raises(ValueError, match=r"\[PAD\], \[SEP\]"):
        SubwordEncoder(["[UNK]", "[CLS]"], np.arange(2))


def test_encoded_comments(spark, data_dir):
    corpus = load_reference_corpus(data_dir)
    expected = [
        (key, ids + [0] * (128 - len(ids)), [1] * len(ids) + [0] * (128 - len(ids)))
        for key, ids in zip(corpus.ids, token_ids(data_dir, corpus.inputs))
    ]
    assert_same_rows(neural.encode_text(spark, data_dir), expected)


def test_exported_datasets_include_labels_and_exclude_text(spark, tiny_dir, tmp_path):
    comments = read_table(spark, tiny_dir, "labelled_comments")
    jobs.export_datasets(
        comments, load_encoder(spark, tiny_dir)[0], str(tmp_path), TOXIC_COMMENTS
    )
    for split in ("train", "validation"):
        dataset = spark.read.parquet(f"{tmp_path}/datasets.parquet/split={split}")
        subset = load_reference_corpus(tiny_dir).part(split)
        assert dataset.columns == ["id", "input_ids", "attention_mask", "labels"]
        assert_same_rows(
            dataset.select("id", "labels"),
            zip(subset.ids, (subset.truth * 1.0).tolist()),
        )


def test_inference(spark, data_dir):
    corpus = load_reference_corpus(data_dir)
    probabilities = brute_force.sigmoid(
        compute_saved_model_logits(data_dir, corpus.inputs)
    ).tolist()
    expected = [(key, *row) for key, row in zip(corpus.ids, probabilities)]
    assert_same_rows(neural.batch_infer(spark, data_dir), expected)


def test_inference_is_identical_across_batch_sizes(spark, tiny_dir):
    encoder, network = load_network(spark, tiny_dir)
    texts = (
        read_table(spark, tiny_dir, "labelled_comments").select("comment_text").dropna()
    )
    batched_df = batch_infer(texts, encoder, network.predictor)
    per_row_df = batch_infer(
        texts.repartition(3), encoder, network.predictor, batch_size=1
    )
    assert sorted(batched_df.collect()) == sorted(per_row_df.collect())


def test_batch_infer_accepts_custom_model(spark):
    def load_model(_):
        return lambda ids, mask: np.column_stack([mask.sum(axis=1), ids[:, 1]])

    texts = make_df(spark, [("",), ("a unable",)], "comment_text string")
    assert_same_rows(
        batch_infer(texts, ENCODER, load_model),
        [("", [2.0, 102.0]), ("a unable", [5.0, 200.0])],
    )


def test_smoke_run(spark, data_dir):
    sample = [
        row
        for row in run_sql(corpus_sql.DEBUG_SUBSET, data_dir).to_pylist()
        if row["split"] == "validation"
    ]
    predictions = (
        compute_saved_model_logits(
            data_dir, [row["comment_text_clean"] for row in sample]
        )
        >= 0
    )
    actual = collect_by_key(neural.neural_smoke_run(spark, data_dir), "label")
    for label, y_pred in zip(LABELS, predictions.T):
        y = np.array([row[label] == 1 for row in sample])
        assert actual[label].comment_count == len(sample)
        assert actual[label][-3:] == (
            sum(y & y_pred),
            sum(~y & y_pred),
            sum(y & ~y_pred),
        )


def test_queries_handle_empty_input(spark, empty_dir):
    assert neural.encode_text(spark, empty_dir).isEmpty()
    assert neural.batch_infer(spark, empty_dir).isEmpty()
    expected = [(label, 0, 0.0, 0.0, 0.0, 0, 0, 0) for label in LABELS]
    assert_same_rows(neural.neural_smoke_run(spark, empty_dir), expected)


def test_debug_runs_do_not_overwrite_final_results(spark, tiny_dir, tmp_path):
    comments = read_table(spark, tiny_dir, "labelled_comments")
    output_dir = str(tmp_path)
    logits_df = read_table(spark, tiny_dir, "neural_logits")
    jobs.run_neural_evaluation(logits_df, comments, output_dir, TOXIC_COMMENTS)
    final_reports = {name: read_report(tmp_path, name) for name in RESULT_NAMES}
    jobs.run_neural_smoke(
        comments, *load_network(spark, tiny_dir), output_dir, TOXIC_COMMENTS
    )
    pretrained = load_encoder(spark, tiny_dir)
    jobs.run_neural_finetune(
        comments, *pretrained, output_dir, TOXIC_COMMENTS, debug=True
    )
    assert report_names(tmp_path) == RESULT_NAMES | {
        f"debug_{name}" for name in RESULT_NAMES
    }
    assert [path.name for path in (tmp_path / "models").iterdir()] == [
        "debug_finetuned_encoder"
    ]
    for name in RESULT_NAMES:
        assert read_report(tmp_path, name) == final_reports[name]
        assert {
            record["run_mode"] for record in read_report(tmp_path, f"debug_{name}")
        } == {"debug"}


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = PooledNetwork(
        *(rng.normal(size=s) for s in [(7, 3), (4, 3), 4, (2, 4), 2])
    )
    batch = (
        np.array([0, 2, 2, 5, 6, 0]),
        np.array([4, 2]),
        np.array([[1.0, 0.0], [1.0, 1.0]]),
    )
    loss, token_indices, gradients = compute_gradients(network, *batch)
    dense_gradient = np.zeros_like(network.embeddings)
    dense_gradient[token_indices] = gradients.embeddings
    for weights, gradient in zip(
        network, gradients._replace(embeddings=dense_gradient)
    ):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            assert (
                compute_gradients(network, *batch)[0] - loss
            ) / 2e-7 == pytest.approx(gradient[index], abs=1e-5)
            weights[index] -= 1e-7


@pytest.mark.parametrize(
    "settings",
    [FinetuneSettings(), FinetuneSettings(workers=12, averagings=5)],
    ids=["few", "many"],
)
def test_finetuning_learns_and_saved_model_reproduces_predictions(
    spark, data_root, tmp_path, settings
):
    data_dir = str(data_root / "sf0.1")
    comments = repartition_small_scan(read_table(spark, data_dir, "labelled_comments"))
    encoder, pretrained = load_encoder(spark, data_dir)
    overall = jobs.run_neural_finetune(
        comments, encoder, pretrained, str(tmp_path), TOXIC_COMMENTS, settings
    ).first()
    assert overall.comment_count == len(
        load_reference_corpus(data_dir).part("validation").ids
    )
    assert overall.micro_f1 > 0.6 and overall.macro_roc_auc > 0.9
    assert report_names(tmp_path) == RESULT_NAMES

    model_dir = str(tmp_path / "models" / "finetuned_encoder")
    assert not np.allclose(load_network(spark, model_dir)[1].embeddings, pretrained)
    records = read_report(tmp_path, "neural_predictions")[:100]
    written_probs = [
        [float(record[f"prob_{label}"]) for label in LABELS] for record in records
    ]
    logits = compute_saved_model_logits(
        model_dir, [record["comment_text"] for record in records]
    )
    np.testing.assert_allclose(written_probs, brute_force.sigmoid(logits), atol=1e-9)


def test_finetuned_weights_are_independent_of_partitioning_and_parallelism(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr("labellens.operators.finetune._COPIES_PER_RUN", 4)
    train = load_text_examples(spark, tiny_dir)
    pretrained = load_encoder(spark, tiny_dir)
    reference = finetune(train, *pretrained, TOXIC_COMMENTS)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    with session_settings(spark, conf_overrides):
        repartitioned = finetune(
            train.sort("toxic", "id").coalesce(2), *pretrained, TOXIC_COMMENTS
        )
    for expected, actual in zip(reference, repartitioned):
        np.testing.assert_allclose(expected, actual, rtol=0, atol=1e-12)
    reseeded = finetune(train, *pretrained, TOXIC_COMMENTS, FinetuneSettings(seed=1))
    assert not np.allclose(reference.embeddings, reseeded.embeddings)


def test_default_worker_count_scales_with_row_count(spark, tiny_dir, monkeypatch):
    train = load_text_examples(spark, tiny_dir)
    pretrained = load_encoder(spark, tiny_dir)
    rows_per_worker = train.count() // 6 + 1
    monkeypatch.setattr(
        "labellens.operators.finetune._ROWS_PER_WORKER", rows_per_worker, raising=False
    )
    overrides = {"epochs": 1, "averagings": 1}
    default_model = finetune(
        train, *pretrained, TOXIC_COMMENTS, FinetuneSettings(**overrides)
    )
    six_worker_model = finetune(
        train, *pretrained, TOXIC_COMMENTS, FinetuneSettings(workers=6, **overrides)
    )
    for actual, expected in zip(default_model, six_worker_model):
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_finetuning_learns_from_a_small_corpus_sorted_by_label(
    spark, small_dir, tmp_path
):
    sorted_df = read_table(spark, small_dir, "labelled_comments").sort(
        "toxic", ascending=False
    )
    pretrained = load_encoder(spark, small_dir)
    overall = jobs.run_neural_finetune(
        sorted_df, *pretrained, str(tmp_path), TOXIC_COMMENTS
    )
    assert overall.first().micro_f1 > 0.6


def test_encoding_matches_reference_for_assigned_unicode_characters():
    excluded_categories = ("Cn", "Cs", "Co")
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [
        f"a{c}a"
        for c in characters
        if not (c.isspace() or category(c) in excluded_categories)
    ]
    input_ids, mask = ENCODER.padded(ENCODER.load()(pa.array(texts)))
    for text, ids, length in zip(texts, input_ids.tolist(), mask.sum(axis=1)):
        assert ids[:length] == brute_force.encode_subwords(text, TOKENS), ascii(text)
