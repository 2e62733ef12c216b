"""Read and write CSV reports with headers, preserving quotes, whitespace and line breaks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labellens.runtime import run_concurrently

LINE_END = "\n"

# Quotes are doubled and backslashes are ordinary characters, as in RFC 4180.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_path(folder: str, name: str) -> str:
    """Return a report's path. Spark writes a directory of part files but can also read one file."""
    return f"{folder}/{name}.csv"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers, overwriting the directory and all existing partitions."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(
        path, lineSep=LINE_END
    )


def read_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read CSV with a header as string columns. The line separator is detected unless given.

    Mismatched headers across files raise an error instead of silently misaligning columns.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(path, lineSep=line_sep)


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write the named DataFrames as CSV reports concurrently."""
    write_tasks = [
        partial(write_csv, df, report_path(folder, name))
        for name, df in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, *write_tasks)
