"""Small edge-case tables with nulls, ties, duplicates and hot keys.

All texts and values are synthetic test data, including the deliberately corrupted ones.
"""

from __future__ import annotations

import random
import shutil
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from labellens import TOXIC_COMMENTS
from labellens.operators.results import get_result_schemas
from tests.support import LABELS

MODEL_TABLES = ("saved_terms", "saved_labels", "subword_vocab", "network_layers")

HOT_ID = "hot"
IDS = [f"{i:04x}" for i in range(90)] + [
    "",
    "NA",
    " NA",
    "Hot",
    "\xe9",
    "\U0001f642",
    "\uffee",
]
WORDS = [
    *"lo dan ne Stair tel VI su skrux xrux zruxol a 7 42 under_score".split(),
    *"thandr\xf8untar \xe9\u0301t\xe9 \u5535\u5535".split(),
]
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "#NAME?",
    "\xa0#N/A\r\n",
    "#N/A",
    "#name?",
    "see #REF! here",
    "null",
    " null",
    '"',
    '""',
    'she said "no", twice\\',
    'a backslash before a quote \\" and more',
    "one\rtwo\r\nthree\n\nfour\r",
    "\x1c\x1d\x1e\x1f\x85\u1680\u2003\u2028\u2029\u202f\u205f\u3000spaces\x0b\x0c",
    "zero\u200bwidth \ufeff soft\xadhyphen \u180e",
    "\U0001f642 \U0001d400\U0001d401 \xb2\xb3 \u216b\u216b",
    "\uffee sorts after an emoji in UTF-16 only",
    "x y z",
    " ".join(["lo dan"] * 3_000) + " skrux",
]
MODELS = [
    "baseline",
    "baseline",
    "Baseline",
    "distilbert",
    "bunched",
    "rounded",
    "it's, odd",
    "",
]
START = datetime(2025, 3, 1, 23, tzinfo=UTC)


def _generate_id(rng: random.Random) -> str:
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _generate_labels(rng: random.Random) -> list[int]:
    is_toxic = rng.random() < 0.4
    other_labels = [rng.random() < (0.45 if is_toxic else 0.04) for _ in LABELS[1:]]
    return [int(value) for value in (is_toxic, *other_labels)]


def comments(rng: random.Random) -> list[dict]:
    texts = [
        " ".join(rng.choices(WORDS, k=rng.choice([1, 15, 16, 40, 64])))
        for _ in range(150)
    ]
    rows = [
        {
            "id": _generate_id(rng),
            "comment_text": text,
            **dict(zip(LABELS, _generate_labels(rng))),
        }
        for text in [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *["The same  notice\nlo dan"] * 80,
        ]
    ]
    rows_with_nulls = [
        {**rng.choice(rows), column: None} for column in TOXIC_COMMENTS.required
    ]
    invalid_incomplete_row = {**rows[0], "comment_text": None, "threat": 7}
    return [*rows, *rows[:10], *rows_with_nulls, invalid_incomplete_row, {}]


def _generate_probability(rng: random.Random, model: str, y_true: int) -> float | None:
    if rng.random() < 0.01:
        return rng.choice([None, nan, -0.1, 1.5, inf])
    signal = 0.7 * rng.random() + 0.3 * y_true
    if model == "bunched":
        return 0.3 + signal * 1e-9
    if model == "rounded":
        return rng.choice([0.0, 0.01, 0.5, 0.99, 1.0])
    return {"distilbert": signal**60, "Baseline": 1 - (1 - signal) * 1e-4}.get(
        model, signal
    )


def scores(rng: random.Random, models: list[str]) -> list[dict]:
    rows = []
    for model in [*rng.choices(models, k=700), "one row"]:
        scored_at = rng.choice(
            [None, START, START + timedelta(hours=1), START - timedelta(days=9)]
        )
        row = {"score_id": len(rows), "model": model, "scored_at": scored_at}
        row["id"] = _generate_id(rng) if rng.random() < 0.95 else "not in the corpus"
        for label, y_true in zip(LABELS, _generate_labels(rng)):
            row |= {
                f"true_{label}": y_true,
                f"prob_{label}": _generate_probability(rng, model, y_true),
            }
        rows.append(row)
    return [
        *rows,
        {**rows[0], "score_id": -1, "model": "nothing usable", "prob_insult": nan},
    ]


def generate_outputs(rng: random.Random) -> list[dict]:
    invalid_logits = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 7,
        *([1.0] * 5 + [invalid_value] for invalid_value in (None, nan, inf, -inf)),
    ]
    rows = []
    for output_id in rng.sample(range(1_000), 400):
        logits = [
            rng.choice([0.0, -0.0, -1e-30, 40.0, 800.0, -800.0, rng.gauss()])
            for _ in LABELS
        ]
        rows.append(
            {
                "output_id": output_id,
                "model": rng.choice(["baseline", "wide", "tiny"]),
                "id": (
                    _generate_id(rng)
                    if rng.random() < 0.9
                    else rng.choice([None, "stray"])
                ),
                "produced_at": START + timedelta(hours=rng.randrange(3)),
                "logits": logits if rng.random() < 0.85 else rng.choice(invalid_logits),
            }
        )
    unmatched_row = {
        **rows[0],
        "output_id": -1,
        "model": "never matched",
        "id": "stray",
    }
    return [*rows, *rows[:40], *rows[:5], unmatched_row]


def generate_results(rng: random.Random, models: list[str]) -> list[dict]:
    items_by_kind = {
        "overall": ["all", "all", "rerun"],
        "group": ["single_label", "multi_label"],
    }
    rows = []
    for result_id in rng.sample(range(10_000), 300):
        kind, schema = rng.choice(list(get_result_schemas(TOXIC_COMMENTS).items()))
        row = {
            "result_id": result_id,
            "study_id": 1 if rng.random() < 1 / 3 else rng.randrange(2, 25),
            "run_mode": rng.choice(["final", "final", "final", "debug", "Final"]),
            "kind": kind if rng.random() < 0.95 else "notes",
            "model": rng.choice(models),
            "item": rng.choice(items_by_kind.get(kind, [*LABELS, "Threat"])),
        }
        for column in (*schema.figures, *schema.linear_only):
            row[column] = rng.choice([None, rng.randrange(100), rng.randrange(100)])
        rows.append(row)
    return rows


def generate_all_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    neural_results = generate_results(rng, ["distilbert", "baseline", "encoder"])
    return {
        "labelled_comments": comments(rng),
        "validation_scores": scores(rng, [*MODELS, "never tuned"]),
        "tuning_scores": scores(rng, [*MODELS, "never validated"]),
        "neural_logits": generate_outputs(rng),
        "linear_results": generate_results(
            rng, ["baseline", "Baseline", "threshold_tuned", "a tree"]
        ),
        "neural_results": [
            *neural_results,
            {**neural_results[0], "result_id": -1, "study_id": 99, "run_mode": "debug"},
        ],
    }


def write_tables(
    output_dir: Path, reference_dir: str, tables: dict[str, list[dict]]
) -> str:
    """Write tables using the schemas in ``reference_dir``, and copy any model tables not given."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{reference_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in set(MODEL_TABLES) - set(tables):
        shutil.copyfile(
            f"{reference_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)
