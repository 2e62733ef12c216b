"""Read a labelled corpus from Parquet or CSV with a header row, and export it to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from labellens.functions.expressions import columns, format_literals
from labellens.operators.prepare import require_columns
from labellens.runtime import get_shuffle_partitions
from labellens.sources.csv_files import strip_line_endings
from labellens.sources.files import has_glob_match
from labellens.sources.reports import LINE_END, read_csv, report_path, write_csv
from labellens.sources.tables import repartition_small_scan
from labellens.sources.workspace import Workspace
from labellens.spec import LabelSpec

# Missing-value markers written by spreadsheets and DataFrame libraries. Must match the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(field: str) -> str:
    """Build a SQL expression that nulls a CSV field exactly matching a missing-value marker."""
    return f"if({field} IN ({format_literals(MISSING_MARKERS)}), NULL, {field})"


def _select_required_columns(df: DataFrame, spec: LabelSpec) -> DataFrame:
    column_exprs = {name: null_if_missing(f"`{name}`") for name in spec.required}
    return require_columns(df, spec.required).select(columns(**column_exprs))


def read_corpus_csv(spark: SparkSession, path: str, spec: LabelSpec) -> DataFrame:
    """Read required columns by name from a CSV file or a directory of CSVs with the same header.

    All columns are read as strings, so IDs keep their leading zeros and labels such as ``0.5`` or
    ``yes`` reach validation unchanged. Line breaks inside quoted fields are preserved.
    """
    raw_df = read_csv(spark, path, LINE_END)
    column_names = [name.removesuffix("\r") for name in raw_df.columns]
    fields = [
        get("fields", index).alias(name) for index, name in enumerate(column_names)
    ]
    return _select_required_columns(strip_line_endings(raw_df).select(fields), spec)


def read_corpus(
    spark: SparkSession, path: str, spec: LabelSpec, work: Workspace
) -> DataFrame:
    """Read a corpus as CSV with a header if ``path`` points to CSV files, otherwise as Parquet.

    Multiline CSV is not splittable, so it is parsed once and staged in ``work``.
    """
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) or has_glob_match(
        spark, f"{path}/*.csv*"
    ):
        return work.store(
            read_corpus_csv(spark, path, spec).repartition(
                get_shuffle_partitions(spark)
            )
        )
    return repartition_small_scan(spark.read.parquet(path))


def export_corpus(corpus: DataFrame, output_dir: str, spec: LabelSpec) -> DataFrame:
    """Write all rows to ``corpus.csv``, then read them back and cast to the original types."""
    corpus = require_columns(corpus, spec.required).select(*spec.required)
    path = report_path(output_dir, "corpus")
    write_csv(corpus, path)
    cast_exprs = {name: f"cast(`{name}` AS {dtype})" for name, dtype in corpus.dtypes}
    exported_df = read_csv(corpus.sparkSession, path, LINE_END)
    return _select_required_columns(exported_df, spec).select(columns(**cast_exprs))
