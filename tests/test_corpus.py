"""Tests for corpus validation, cleaning, profiling and CSV I/O. Malformed texts are synthetic."""

from __future__ import annotations

import sys

import numpy as np
import pytest

from labellens import TOXIC_COMMENTS, LabelSpec
from labellens.operators import prepare, profile
from labellens.queries import corpus, corpus_sql, evaluation, linear, neural, streams
from labellens.sources.corpus import export_corpus, read_corpus
from labellens.sources.workspace import workspace
from tests import awkward
from tests.support import assert_same_rows, make_df, collect_by_key, run_sql

SPEC = LabelSpec(("group", "order"), id_col="key", text_col="text")
SCHEMA = "key string, text string, `group` int, `order` int"


def make_corpus(spark, texts):
    return make_df(
        spark, [(f"{index:03}", text, 0, 1) for index, text in enumerate(texts)], SCHEMA
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"labels": ("a",)},
        {"labels": ("a", "b c")},
        {"labels": ("a", "ID")},
        {"labels": ("a", "b"), "parent": "c"},
        {"labels": ("a", "b"), "rare": ("c",)},
    ],
)
def test_invalid_label_specs_are_rejected(arguments):
    with pytest.raises(ValueError):
        LabelSpec(**arguments)


def test_validation_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="absent: key, order$"):
        prepare.validate_corpus(
            make_df(spark, [], "KEY string, text string, `group` int"), SPEC
        )


@pytest.mark.parametrize(
    ("dtype", "good", "bad"),
    [
        ("int", 1, 2),
        ("bigint", 1, -1),
        ("double", 1.0, 0.5),
        ("string", "1.0", "yes"),
        ("string", "1", "0.5"),
    ],
)
def test_labels_must_be_binary_in_complete_rows(spark, dtype, good, bad):
    schema = f"key string, text string, `group` {dtype}, `order` {dtype}"
    rows = [("a", "text", good, good), ("b", None, bad, bad), ("c", "text", None, bad)]
    assert_same_rows(
        prepare.validate_corpus(make_df(spark, rows, schema), SPEC),
        [("a", "text", 1, 1)],
    )
    with pytest.raises(ValueError, match=f"but order holds {bad!r}"):
        prepare.validate_corpus(
            make_df(spark, [*rows, ("d", "text", good, bad)], schema), SPEC
        )


@pytest.fixture(scope="module")
def invalid_dir(tmp_path_factory, tiny_dir) -> str:
    tables = {**awkward.generate_all_tables(), "comment_embeddings": []}
    tables["labelled_comments"].append({**tables["labelled_comments"][0], "insult": 2})
    return awkward.write_tables(tmp_path_factory.mktemp("invalid"), tiny_dir, tables)


@pytest.mark.parametrize(
    "query",
    [
        corpus.clean_comments,
        corpus.corpus_profile_run,
        corpus.label_distribution,
        corpus.label_count_summary,
        corpus.cooccurrence_matrix,
        corpus.pairwise_cooccurrence,
        corpus.label_pairs,
        linear.balanced_weights,
        linear.fit_one_vs_rest,
        linear.fit_balanced,
        linear.fit_threshold_tuned,
        linear.validation_probabilities,
        linear.balanced_partial_misses,
        linear.baseline_run,
        linear.imbalance_mitigation_run,
        linear.full_study_run,
        linear.saved_model_evaluation,
        neural.label_vectors,
        neural.neural_smoke_run,
        neural.neural_finetune_run,
        neural.fit_encoder_head,
        neural.align_predictions,
        neural.neural_evaluation_run,
        evaluation.rare_label_metrics,
        streams.stream_neural_partial_misses,
    ],
    ids=lambda query: query.__name__,
)
def test_invalid_label_fails_every_job_that_uses_labels(spark, invalid_dir, query):
    with pytest.raises(ValueError, match="insult holds 2"):
        query(spark, invalid_dir)


def test_whitespace_normalization_matches_python_split(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    spaces = [character for character in characters if character.isspace()]
    texts = [
        "x".join(characters),
        *(f"{s}a{s} b {s}c{s}{s}" for s in spaces),
        "",
        "".join(spaces),
    ]
    for row in prepare.clean_comments(make_corpus(spark, texts), SPEC).collect():
        words = row.comment_text_original.split()
        assert row.comment_text_clean == " ".join(words)
        assert (row.text_length, row.word_count) == (len(" ".join(words)), len(words))


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([1, 2, 3, 10], [4, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10]),
        ([7], [1, 7, None, 7, 7, 7, 7, 7]),
    ],
)
def test_length_statistics(spark, lengths, expected):
    metadata_df = profile.extract_text_metadata(
        make_corpus(spark, ["x" * length for length in lengths]), SPEC
    )
    actual = [
        row.text_length for row in profile.text_length_stats(metadata_df).collect()
    ]
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = run_sql(corpus_sql.CLEAN_COMMENTS, data_dir).to_pydict()
    row_count = len(columns["id"])
    duplicates = collect_by_key(
        corpus.approx_duplicate_summary(spark, data_dir), "check"
    )
    for name in ("id", "comment_text_clean"):
        row = duplicates[f"duplicate_{name}"]
        distinct_count = len(set(columns[name]))
        assert (
            row.row_count == row_count == row.distinct_estimate + row.duplicate_estimate
        )
        assert abs(row.distinct_estimate - distinct_count) <= max(
            0.03 * distinct_count, 2
        )
        assert 0 <= row.distinct_estimate <= row_count
    quartiles = collect_by_key(
        corpus.approx_text_length_quartiles(spark, data_dir), "measure", "statistic"
    )
    assert len(quartiles) == 6
    for (measure, statistic), row in quartiles.items():
        values = np.array(columns[measure])
        quantile = profile.QUARTILES[statistic]
        assert row.row_count == row_count and (
            row.value in values if row_count else row.value is None
        )
        if row_count:
            assert sum(values < row.value) <= (quantile + 0.001) * row_count + 1
            assert sum(values <= row.value) >= (quantile - 0.001) * row_count - 1


def test_distinct_estimates_are_accurate_beyond_sketch_exact_range(spark):
    df = spark.range(600_000).selectExpr(
        "id AS key", "string(id % 200000) AS text", "0 AS `group`", "0 AS `order`"
    )
    estimates = [
        row.distinct_estimate
        for row in profile.approx_duplicate_summary(df, SPEC).collect()
    ]
    assert estimates == pytest.approx([600_000, 200_000], rel=0.015)


@pytest.mark.parametrize("partitions", [1, 30])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, partitions):
    special_chars = [
        "\r",
        "\n",
        "\r\n",
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "\x1a",
        "\ufeff",
        "\uffff",
    ]
    values = [
        first + second
        for first in special_chars
        for second in ["", *special_chars, "x"]
    ]
    rows = [(value, value, 2, None) for value in values] + [
        ("key", "text", 0, 0),
        (None,) * 4,
    ]
    df = make_df(spark, rows, SCHEMA).repartition(partitions)
    export_corpus(make_corpus(spark, ["from an earlier export"]), str(tmp_path), SPEC)
    assert_same_rows(export_corpus(df, str(tmp_path), SPEC), rows)


def test_csv_corpus_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "corpus.csv"
    lines = [
        "order,note,text,key,group",
        '1.0,x,"a, ""b""\n\r\nc\\",007,0',
        "",
        "0,,N/A,8,1",
        "1,,short",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    expected = [
        ("007", 'a, "b"\n\r\nc\\', "0", "1.0"),
        ("8", None, "1", "0"),
        (None, "short", None, "1"),
    ]
    with workspace(spark) as ws:
        assert_same_rows(read_corpus(spark, str(path), SPEC, ws), expected)
        with pytest.raises(ValueError, match="absent: id, comment_text, toxic"):
            read_corpus(spark, str(path), TOXIC_COMMENTS, ws)


@pytest.mark.parametrize(
    "value", ["0.99999999999999999", "1.00000000000000001", "1e-400"]
)
def test_label_that_rounds_to_binary_as_double_is_rejected(spark, value):
    rows = [("1", "text", "1.0", "-0"), ("2", "text", "0", value)]
    df = make_df(spark, rows, ", ".join(f"`{name}` string" for name in SPEC.required))
    with pytest.raises(ValueError, match=f"but {SPEC.labels[1]} holds '{value}'$"):
        prepare.validate_corpus(df, SPEC)
