"""Read CSV files with different headers in a single scan, resolving columns by name.

Spark's CSV reader applies one header to all files. To work around this, files are read by position
without a header, and each file's header row is then joined to its data rows. No file is ever
loaded fully into memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labellens.functions.expressions import columns, literal, quote_columns
from labellens.operators.relational import broadcast_join_if_small
from labellens.sources.reports import CSV_OPTIONS, LINE_END
from labellens.sources.workspace import Workspace

# Reader options for discovering CSV files recursively.
CSV_DISCOVERY_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]",
    "recursiveFileLookup": True,
}

# Initial schema width. Files are re-read with a wider schema if any header approaches this limit.
_TYPICAL_COLUMN_COUNT = 32


class CsvFiles(NamedTuple):
    """Parsed CSV files, projected to the requested columns.

    Attributes:
        files: One row per ``file_name``, with each column's 1-based position in ``place_<name>``
            (null if the column is missing).
        records: ``file_name``, a ``line_id`` that increases within each file, and the requested
            columns as strings.
    """

    files: DataFrame
    records: DataFrame


def strip_line_endings(lines: DataFrame) -> DataFrame:
    """Return LF-delimited CSV rows as ``fields`` arrays, removing trailing CRs and empty lines.

    The reader's own CRLF detection is not used because it also rewrites CRLF in quoted fields.
    """
    field_names = [f"field_{index}" for index in range(len(lines.columns))]
    cases = [
        f"WHEN {name} IS NOT NULL THEN {index}"
        for index, name in enumerate(field_names)
    ]
    projection = columns(
        fields=f"array({quote_columns(field_names)})",
        last=f"CASE {' '.join(cases[::-1])} ELSE 0 END",
    )
    last_field = "fields[last]"
    stripped_field = f"if(endswith({last_field}, '\\r'), left({last_field}, length({last_field}) - 1), {last_field})"
    non_empty_lines = (
        lines.toDF(*field_names)
        .select(projection)
        .filter("NOT (fields[0] <=> '\\r' AND last = 0)")
    )
    return non_empty_lines.select(
        columns(fields=f"array_append(slice(fields, 1, last), {stripped_field})")
    )


def _list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file, including empty files that produce no rows."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    file_names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        file_names, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("file_name")


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    column_names: Sequence[str],
    work: Workspace,
) -> CsvFiles:
    """Recursively read the ``.csv`` files in ``paths``, regardless of their column order."""
    reader = spark.read.options(
        **CSV_OPTIONS | {"header": False}, **CSV_DISCOVERY_OPTIONS, multiLine=True
    )
    position_exprs = {
        f"place_{name}": f"int(nullif(array_position(header.fields, {literal(name)}), 0))"
        for name in column_names
    }
    num_columns = _TYPICAL_COLUMN_COUNT
    while True:
        schema = ", ".join(f"field_{index} string" for index in range(num_columns))
        scan = reader.csv(list(paths), schema, lineSep=LINE_END)
        metadata_cols = columns(
            file_name="input_file_name()", line_id="monotonically_increasing_id()"
        )
        lines = work.store(strip_line_endings(scan).select(*metadata_cols, "fields"))
        header_agg = columns(header="min_by(struct(line_id, fields), line_id)")
        headers = lines.groupBy("file_name").agg(*header_agg)
        header_cols = columns(size="size(header.fields)", **position_exprs)
        headers = work.store(
            headers.select("file_name", "header.line_id", *header_cols)
        )
        if headers.filter(f"size > {num_columns * 3 // 4}").isEmpty():
            break
        num_columns *= 4
    lines_with_headers = broadcast_join_if_small(
        lines, headers.withColumnRenamed("line_id", "header_id"), ["file_name"]
    )
    value_cols = columns(
        **{name: f"try_element_at(fields, place_{name})" for name in column_names}
    )
    return CsvFiles(
        files=_list_scanned_files(scan).join(
            headers.select("file_name", *position_exprs), "file_name", "left"
        ),
        records=lines_with_headers.filter("line_id > header_id").select(
            "file_name", "line_id", *value_cols
        ),
    )
