"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labellens import TOXIC_COMMENTS

LABELS = TOXIC_COMMENTS.labels


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def load_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_report(output_dir: Path | str, name: str = "") -> list[dict[str, str]]:
    """Read a CSV report's part files into a list of dicts without using Spark."""
    path = Path(output_dir) / f"{name}.csv" if name else Path(output_dir)
    parts = sorted(path.glob("part-*"))
    assert parts, f"{path} was not written"
    csv.field_size_limit(2**30)
    rows = []
    for part in parts:
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def report_names(output_dir: Path) -> set[str]:
    """Return the names of the CSV reports in a directory."""
    return {path.stem for path in output_dir.glob("*.csv")}


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, Any]:
    """Collect rows into a dict keyed by the given columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_key(row: Sequence[Any]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7e}")
        for value in row
        if isinstance(value, float) and value == value
    ]


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    left, right = (sorted(map(tuple, side), key=_sort_key) for side in (rows, expected))
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} != {b}"


def assert_confusion_counts_feasible(
    row: Row, y: np.ndarray, exact_probs: np.ndarray, threshold: float, tolerance: float
) -> None:
    """Assert that the confusion counts are consistent with ``exact_probs`` +/- ``tolerance``."""
    definitely_positive = exact_probs > threshold + tolerance
    possibly_positive = exact_probs >= threshold - tolerance
    assert (
        sum(definitely_positive[y == 1])
        <= row.true_positive
        <= sum(possibly_positive[y == 1])
    ), row
    assert (
        sum(definitely_positive[y == 0])
        <= row.false_positive
        <= sum(possibly_positive[y == 0])
    ), row
    assert row.true_positive + row.false_negative == y.sum(), row
    n_errors = row.false_positive + row.false_negative
    assert row.f1 == 2 * row.true_positive / max(
        2 * row.true_positive + n_errors, 1
    ), row


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names, expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), actual_field.name
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_report_matches_sql(
    output_dir: Path, name: str, sql: str, data_dir: str
) -> None:
    """Assert that a CSV report matches the SQL result.

    Empty strings are compared as nulls because CSV does not distinguish the two.
    """
    expected = run_sql(sql, data_dir)
    report_columns = {
        key: [row[key] or None for row in read_report(output_dir, name)]
        for key in expected.column_names
    }
    actual = pa.table(report_columns).cast(expected.schema).to_pydict()
    expected_columns = [
        [None if v == "" else v for v in column]
        for column in expected.to_pydict().values()
    ]
    assert len(expected), f"{name} is empty"
    assert_same_rows(zip(*actual.values()), zip(*expected_columns))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan without truncation."""
    conf_overrides = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with session_settings(df.sparkSession, conf_overrides), redirect_stdout(
        io.StringIO()
    ) as plan:
        df.explain()
    return plan.getvalue()
