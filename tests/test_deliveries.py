"""Test delivery ingestion with Python's csv module as the reference. All files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

import pytest

from labellens import TOXIC_COMMENTS
from labellens.plans.ingest import run_folder_ingest
from labellens.queries import corpus, streams
from labellens.sources import deliveries
from labellens.sources.corpus import MISSING_MARKERS
from labellens.streaming.ingest import LABEL_DISTRIBUTION, start_corpus_ingest
from labellens.streaming.snapshots import read_latest_snapshot
from tests.awkward import EDGE_CASE_TEXTS, START, write_tables
from tests.support import LABELS, assert_same_rows, make_df, load_rows, read_report

REQUIRED_COLUMNS = TOXIC_COMMENTS.required
HEADER = ",".join(REQUIRED_COLUMNS)


@dataclass
class ParsedDelivery:
    absent: list[str]
    record_count: int
    complete: list[dict[str, str]]

    @property
    def non_binary(self) -> list[str]:
        return [
            label
            for label in LABELS
            if any(row[label] not in ("0", "1") for row in self.complete)
        ]

    @property
    def status(self) -> str:
        return (
            "missing_columns"
            if self.absent
            else "non_binary" if self.non_binary else "accepted"
        )


def normalize_label(field: str) -> str:
    try:
        return {0: "0", 1: "1"}.get(Decimal(field), field)
    except InvalidOperation:
        return field


def parse_delivery(text: str | None) -> ParsedDelivery:
    csv.field_size_limit(2**30)
    header, *rows = [
        row for row in csv.reader(io.StringIO(text or "", newline="")) if row
    ] or [[]]
    records = [dict(zip(header, row)) for row in rows]
    complete_records = [
        record | {label: normalize_label(record[label]) for label in LABELS}
        for record in records
        if all(record.get(name, "") not in MISSING_MARKERS for name in REQUIRED_COLUMNS)
    ]
    return ParsedDelivery(
        [name for name in REQUIRED_COLUMNS if name not in header],
        len(rows),
        complete_records,
    )


def generate_csv(rng: random.Random) -> str:
    columns = rng.sample([*REQUIRED_COLUMNS, "note", "two\nlines"], k=10)
    if rng.random() < 0.15:
        columns[0] = columns[0].upper()
    label_values = ["0", "1"] * 40
    label_values += [
        "1.0",
        "0.00",
        "-0",
        "+1",
        "1e0",
        "NA",
        "",
        "2",
        "0.5",
        "yes",
        "1d",
    ]
    label_values += [
        "0.99999999999999999",
        "1.00000000000000001",
        "1e-400",
        "-1",
        "10",
        ".10e1",
        "100E-2",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(columns)
    for _ in range(rng.randrange(6)):
        record = [
            rng.choice(label_values if name in LABELS else EDGE_CASE_TEXTS)
            for name in columns
        ]
        writer.writerow(record[: rng.choice([0, 3, 9, 10, 10, 10, 10])])
    return buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def data_dir(request, small_dir, empty_dir, tmp_path_factory) -> str:
    if request.param != "awkward":
        return small_dir if request.param == "ordinary" else empty_dir
    rng = random.Random(5)
    texts = [
        None,
        "",
        "\n\n",
        HEADER,
        f'\n{HEADER}\n""\n',
        *(generate_csv(rng) for _ in range(150)),
    ]
    rows = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "exported_at": START,
            "csv_text": text,
        }
        for file_id, text in enumerate([*texts, texts[-1]])
    ]
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), small_dir, {"corpus_files": rows}
    )


@pytest.fixture(scope="module")
def files(data_dir) -> list[tuple[int, str, ParsedDelivery]]:
    rows = load_rows(data_dir, "corpus_files")
    return [
        (row["file_id"], row["file_name"], parse_delivery(row["csv_text"]))
        for row in rows
    ]


def get_expected_accepted_records(files) -> list[tuple]:
    return [
        (
            file_id,
            row["id"],
            " ".join(row["comment_text"].split()),
            *(int(row[label]) for label in LABELS),
        )
        for file_id, _, file in files
        if file.status == "accepted"
        for row in file.complete
    ]


def test_file_validation_results(spark, data_dir, files):
    expected = [
        (
            *(
                file_id,
                file_name,
                file.status,
                ", ".join(file.absent),
                file.record_count,
            ),
            None if file.absent else file.record_count - len(file.complete),
            None if file.absent else ", ".join(file.non_binary),
        )
        for file_id, file_name, file in files
    ]
    assert_same_rows(corpus.corpus_file_check(spark, data_dir), expected)


def test_accepted_records(spark, data_dir, files):
    assert_same_rows(
        corpus.corpus_ingest(spark, data_dir), get_expected_accepted_records(files)
    )


def test_validation_matches_for_file_and_table_sources(
    spark, data_dir, files, tmp_path
):
    for row in load_rows(data_dir, "corpus_files"):
        (tmp_path / f"{row['file_id']}.csv").write_bytes(
            (row["csv_text"] or "").encode()
        )
    expected = corpus.corpus_file_check(spark, data_dir).drop("file_name").collect()
    with deliveries.delivered_files(
        spark, [str(tmp_path)], TOXIC_COMMENTS
    ) as validated:
        file_id_expr = "bigint(regexp_extract(file_name, '([0-9]+).csv'))"
        assert_same_rows(
            validated.verdicts.selectExpr(
                file_id_expr, "* EXCEPT (file_id, file_name)"
            ),
            expected,
        )
        accepted_df = deliveries.get_accepted_records(validated, TOXIC_COMMENTS).drop(
            "file_id", "comment_text"
        )
        assert_same_rows(
            accepted_df, [record[1:] for record in get_expected_accepted_records(files)]
        )


def test_label_domains(spark, data_dir, files):
    occurrences = [
        (
            label,
            row[label],
            file_id,
        )
        for file_id, _, file in files
        for row in file.complete
        for label in LABELS
    ]
    record_counts, file_counts = (
        Counter(item[:2] for item in items) for items in (occurrences, set(occurrences))
    )
    expected = [
        (*key, key[1] in ("0", "1"), record_counts[key], file_counts[key])
        for key in record_counts
    ]
    assert_same_rows(corpus.label_domains(spark, data_dir), expected)


def test_streamed_label_distribution(spark, data_dir, files):
    records = get_expected_accepted_records(files)
    positive_counts = [
        sum(record[index] for record in records) for index in range(3, 9)
    ]
    expected = [
        (label, len(records), count, count / len(records) if records else None)
        for label, count in zip(LABELS, positive_counts)
    ]
    assert_same_rows(streams.stream_corpus_ingest(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("field", "text"),
    [
        ("a lone\rreturn", "a lone\rreturn"),
        ('5" of rain', '5" of rain'),
        ('"ends in a backslash\\"', "ends in a backslash\\"),
        ('"""quoted"", and\r\nbroken"', '"quoted", and\r\nbroken'),
        ('"' + 'x""' * 200_000 + '"', 'x"' * 200_000),
    ],
    ids=["lone return", "inner quote", "backslash", "doubled quotes", "very long"],
)
def test_parsing_preserves_field_values(spark, tmp_path, field, text):
    content = f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\n007,{field},0,0,0,0,0,1\n8,next,1,0,0,0,0,0"
    files_df = make_df(
        spark, [(1, "a", content)], "file_id bigint, file_name string, csv_text string"
    )
    (tmp_path / "a.csv").write_bytes(content.encode())
    with deliveries.delivered_files(
        spark, [str(tmp_path)], TOXIC_COMMENTS
    ) as from_folder:
        for validated in (
            from_folder,
            deliveries.validate_deliveries(files_df, TOXIC_COMMENTS),
        ):
            accepted_df = deliveries.get_accepted_records(validated, TOXIC_COMMENTS)
            assert_same_rows(
                accepted_df.select("id", "comment_text"), [("007", text), ("8", "next")]
            )


def test_required_columns_are_found_at_end_of_wide_file(spark, tmp_path):
    padding = ",".join(f"extra{index}" for index in range(200))
    (tmp_path / "wide.csv").write_text(
        f"{padding},{HEADER}\n{padding},7,text,0,0,0,0,0,1\n"
    )
    corpus_df = run_folder_ingest(
        spark, str(tmp_path / "wide.csv"), str(tmp_path), TOXIC_COMMENTS
    )
    assert_same_rows(corpus_df.select("id", "identity_hate"), [("7", 1)])


def test_ingest_reads_folder_and_overwrites_outputs(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    (input_dir / "desk").mkdir(parents=True)
    (input_dir / "desk" / "good.csv").write_text(
        f"{HEADER}\n1, two  words ,1,0,0,0,0,0\n2,NA,0,0,0,,0,0\n"
    )
    (input_dir / "half.csv").write_text(f"{HEADER}\n3,text,0.5,0,0,0,yes,0\n")
    (input_dir / "narrow.csv").write_text(
        "id,comment_text,toxic,obscene,threat,insult\n"
    )
    (input_dir / "empty.csv").write_text("")
    (input_dir / "notes.txt").write_text("not a delivery")
    for _ in range(2):
        corpus_df = run_folder_ingest(
            spark, str(input_dir), str(output_dir), TOXIC_COMMENTS
        )
    assert_same_rows(
        corpus_df.drop("file_id"),
        [("1", " two  words ", "two words", 1, 0, 0, 0, 0, 0)],
    )
    rejected_files = {
        row["file_name"].rsplit("/", 1)[1]: (
            row["missing_columns"],
            row["non_binary_labels"],
        )
        for row in read_report(output_dir, "refused_files")
    }
    assert rejected_files == {
        "half.csv": ("", "toxic, insult"),
        "narrow.csv": ("severe_toxic, identity_hate", ""),
        "empty.csv": (", ".join(REQUIRED_COLUMNS), ""),
    }
    missing_counts = {
        row["column_name"]: row["missing_count"]
        for row in read_report(output_dir, "missing_values")
    }
    assert missing_counts == dict.fromkeys(REQUIRED_COLUMNS, "0") | {
        "comment_text": "1",
        "threat": "1",
    }


def test_stream_handles_micro_batch_with_only_an_empty_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    for name, text, expected_count in [
        ("empty", "", 0),
        ("full", f"{HEADER}\r\n1,text,1,0,0,0,0,0\r\n", 1),
    ]:
        (input_dir / f"{name}.csv").write_bytes(text.encode())
        files_df = deliveries.stream_delivery_folder(spark, str(input_dir))
        start_corpus_ingest(files_df, output_dir, TOXIC_COMMENTS).awaitTermination()
        assert (
            read_latest_snapshot(spark, output_dir, LABEL_DISTRIBUTION)
            .first()
            .record_count
            == expected_count
        )
