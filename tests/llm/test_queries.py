"""Test the named queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import html
import re
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from labellens.llm import queries, queries_sql
from labellens.llm.pieces import decode
from labellens.llm.revisits import resolve_revisits
from labellens.llm.warc import parse_archives
from labellens.runtime import run_concurrently, get_shared_dir
from labellens.sources.tables import read_table, write_table
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_zipf_words, add_dirty_data
from tests.support import assert_matches_sql, make_df, collect_by_key, load_rows

QUERIES = [
    queries.quality_filter,
    queries.benchmark_contamination,
    queries.embedding_near_copies,
    queries.toxicity_scores,
    queries.jaccard_groups,
    queries.substring_dedup,
    queries.suffix_tree_scores,
    queries.piece_encoding,
    queries.page_text,
    corpus_pipeline.run,
]
SQL_BY_QUERY = {
    queries.embedding_near_copies: queries_sql.COSINE_GROUPS_SQL,
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS_SQL,
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


def test_empty_tables_return_empty_results_and_clean_up_workspace(
    spark, tiny_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    dirs_before = set(Path(get_shared_dir(spark)).glob("work-*"))
    results = run_concurrently(
        spark, *(partial(query, spark, str(tmp_path)) for query in QUERIES)
    )
    results.append(
        resolve_revisits(parse_archives(make_df(spark, [], "content binary")))
    )
    assert [result.collect() for result in results] == [[]] * len(results)
    assert set(Path(get_shared_dir(spark)).glob("work-*")) == dirs_before


def test_quality_filter_agrees_with_labels(spark, small_dir):
    labelled_df = queries.quality_filter(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.15


def test_toxicity_f1_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    f1 = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert scored_df.filter("held_out").selectExpr(f1).first()[0] > 0.9


def test_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    items = [row["text"].lower() for row in load_rows(small_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(map(row["text"].lower().count, items))
        for row in load_rows(small_dir, "documents")
    }
    result_df = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    held_out_df = queries.suffix_tree_scores(spark, small_dir).filter("held_out")
    assert held_out_df.selectExpr("avg(int(score > base_score))").first()[0] > 0.85


def test_encoding_round_trips_all_documents(spark, small_dir):
    assert dict(
        queries.piece_encoding(spark, small_dir).groupBy("round_trip").count().collect()
    ) == {True: 1000}


def test_extracts_article_text_from_each_page(spark, small_dir):
    actual = collect_by_key(queries.page_text(spark, small_dir), "page_id")
    for page in load_rows(small_dir, "pages"):
        blocks = re.split(
            "<p>|<br>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_each_pipeline_stage_drops_its_target_documents(spark, tmp_path):
    rng, data_dir = Random(1), str(tmp_path)
    # All texts are synthetic. The injected passages use only the most frequent words so that they
    # pass the quality filter.
    clean_texts = [" ".join(generate_zipf_words(rng, 120, 400)) for _ in range(150)]
    first, second, third, fourth, passage, benchmark_item = (
        " ".join(generate_zipf_words(rng, 60, 40)) for _ in range(6)
    )
    rejects_by_stage = {
        "quality": ["JUNK!! " * 30_000, None, ""],
        "near_copies": [first, first + " w1"],
        "repeated_passages": [passage],
        "decontamination": [f"{fourth} {benchmark_item}"],
    }
    texts = [
        *clean_texts,
        first,
        f"{second}\n{passage}",
        f"{passage}\n{third}",
        *sum(rejects_by_stage.values(), []),
    ]
    rows = [
        (doc_id, text, "xx", None, text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = write_table(
        add_dirty_data(make_df(spark, rows, schema)), data_dir, "documents"
    )
    write_table(
        spark.range(150).selectExpr("id AS doc_id", "1 AS quality"), data_dir, "labels"
    )
    write_table(
        make_df(spark, [(0, benchmark_item)], "item_id long, text string"),
        data_dir,
        "benchmark",
    )

    columns = docs.columns
    ids_to_drop = list(range(153, len(texts)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, add_dirty_data(docs), data_dir), data_dir, name)
        rows_by_id, ids_to_drop = (
            collect_by_key(docs, "doc_id"),
            ids_to_drop[len(rejects_by_stage[name]) :],
        )
        assert docs.columns == columns
        assert [doc_id for doc_id in sorted(rows_by_id) if doc_id >= 150] == [
            150,
            151,
            152,
            *ids_to_drop,
        ]
    assert len(rows_by_id) >= 151
    assert [rows_by_id[doc_id].text for doc_id in (150, 151, 152)] == [
        first,
        f"{second}\n",
        third,
    ]
    assert all(
        row.n_chars == len(row.text)
        and {row[n] for n in CONFLICTING_COLUMNS} == {"clash"}
        for row in rows_by_id.values()
    )

    decoded_df = decode(
        corpus_pipeline.run(spark, data_dir), queries.load_default_vocabulary()
    )
    assert sorted(decoded_df.collect()) == sorted(
        (doc_id, row.text) for doc_id, row in rows_by_id.items()
    )
