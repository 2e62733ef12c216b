"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa

from labellens.llm.decontamination import (
    LITERAL,
    NAME,
    NUMBER,
    UNIT,
    Templates,
    find_benchmark_matches,
    flag_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_zipf_words,
    make_documents,
    add_dirty_data,
)
from tests.support import assert_same_rows, make_df, collect_by_key

QUESTION = "{} buys {} {} of rice and gives {} some, so {} keeps only {} {} of it for {} to cook."
ORIGINAL = QUESTION.format("Mia", 12, "kg", "Tom", "Mia", 5, "kg", "Tom")
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, "Which river flows through old Zarnholm?"),
    (3, "3 plus 14 plus 15 plus 92 plus 65 Km"),
    (4, "Too short"),
    (5, None),
    (None, "one"),
]
SCHEMA = "item_id long, text string"


def test_numbers_names_and_units_become_placeholders():
    templates = Templates.of(
        pa.array(["If Émile walks 1,250.5 km, STOP at twenty-one", "7", None])
    )
    assert templates.kinds.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        NUMBER,
        NUMBER,
    ]
    assert templates.offsets.tolist() == [0, 8, 9, 9]


def test_flags_only_verbatim_copies_and_consistent_substitutions(spark):
    verbatim = [
        f"Homework: {ORIGINAL} Discuss.",
        ORIGINAL.upper().replace(" ", "!!\n"),
        "filler " * 50_000 + ORIGINAL.lower(),
        "so, which river flows through old zarnholm",
        "3 plus 14 plus 15 plus 92 plus 65 km",
    ]
    reparameterised = [
        QUESTION.format(
            "Noor", "1,250.5", "pounds", "Ole", "Noor", "seven", "pounds", "Ole"
        ),
        QUESTION.format("Tom", 3, "kg", "Mia", "Tom", 3, "kg", "Mia"),
        "Which river flows through old Quellby?",
    ]
    clean = [
        QUESTION.format("Noor", 8, "tons", "Ole", "Ivy", 2, "tons", "Ole"),
        QUESTION.format("Noor", 8, "tons", "Ole", "Noor", 2, "tons", "Ivy"),
        QUESTION.format("Ole", 8, "tons", "Ole", "Ole", 2, "tons", "Ole"),
        QUESTION.format("Noor", 8, "tons", "Ole", "Noor", 2, "miles", "Ole"),
        QUESTION.format(8, "Noor", "tons", 9, 8, "Ole", "tons", 9),
        "1 plus 2 plus 3 plus 4 plus 5 miles",
        "Too short",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_dirty_data(make_documents(spark, verbatim + reparameterised + clean))
    results = collect_by_key(
        flag_contamination(docs_df, make_df(spark, ITEMS, SCHEMA)), "doc_id"
    )
    rows = sorted(results.values())
    assert [(row.contaminated, row.n_items, row.reparameterised) for row in rows] == (
        [(True, 1, False)] * len(verbatim)
        + [(True, 1, True)] * 3
        + [(False, 0, False)] * len(clean)
    )


def test_items_with_few_literals_match_on_full_template(spark):
    template = "{} has {} kg, {} has {} kg, {} has {} kg; {} sells {} kg."
    items = [
        (1, "What is 15 percent of 240 dollars?"),
        (2, template.format("Mia", 1, "Tom", 2, "Ivy", 3, "Mia", 1)),
    ]
    texts = [
        "Quiz: What is 20 percent of 360 dollars?",
        template.format("Noor", 7, "Ole", 8, "Kim", 9, "Noor", 4),
        template.format("Noor", 7, "Ole", 8, "Kim", 9, "Ole", 4),
        "Noor has 7 kg, Ole has 8 kg, Kim has 9 kg.",
        "What is 20 dollars of 360 dollars?",
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), make_df(spark, items, SCHEMA)
    )
    assert_same_rows(matches_df, [(0, 1, 1, False), (1, 2, 7, False)])


def test_ngram_overlap_counts_match_brute_force(spark):
    rng = Random(1)
    items = [generate_zipf_words(rng, rng.randrange(10, 40)) for _ in range(20)]
    texts = [
        generate_zipf_words(rng, 30)
        + item[rng.randrange(8) :][: rng.randrange(30)]
        + generate_zipf_words(rng, 3)
        for item in rng.choices(items, k=150)
    ]
    expected = [
        (doc_id, item_id, count, True)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            count := sum(
                text[text_start:][:10] == item[item_start:][:10]
                for text_start in range(len(text))
                for item_start in range(len(item) - 9)
            )
        )
    ]
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), SCHEMA)
    assert 30 < len(expected) < 150
    assert_same_rows(
        find_benchmark_matches(
            make_documents(spark, map(" ".join, texts)), benchmark_df
        ),
        expected,
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contamination(
        make_documents(spark, [ORIGINAL]), make_df(spark, [], SCHEMA)
    )
    assert_same_rows(result_df, [(0, False, 0, 0, False)])
