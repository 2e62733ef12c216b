"""Validate delivered CSV files, accepting or rejecting each file as a whole.

A delivery is either a table row ``(file_id, file_name, csv_text)``, which is parsed and validated
within the row without a shuffle, or a file of any size, which Spark's CSV reader reads
incrementally. Both produce the same validation results and records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from labellens.functions.expressions import (
    all_of,
    columns,
    literal,
    record,
    explode_records,
)
from labellens.functions.labels import Condition, concat_matching_names
from labellens.functions.numeric import parse_binary_label
from labellens.functions.text import clean_text
from labellens.operators.relational import broadcast_join_if_small
from labellens.runtime import cached
from labellens.sources.corpus import null_if_missing
from labellens.sources.csv_files import CSV_DISCOVERY_OPTIONS, read_csv_files
from labellens.sources.tables import MAX_FILES_PER_BATCH, repartition_small_scan
from labellens.sources.workspace import workspace
from labellens.spec import LabelSpec

ACCEPTED = "accepted"

# A field is zero or more quoted segments followed by unquoted text up to a comma, LF or CRLF.
_FIELD_PATTERN = r'(?:"[^"]*")*+(?:[^,\r\n]+|\r(?!\n))*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ValidatedDeliveries(NamedTuple):
    """Validation results and parsed records for delivered files.

    Attributes:
        verdicts: One row per file. ``status`` is ``missing_columns``, ``non_binary`` or
            ``accepted``. If a file is missing a column, its records are still counted but the
            remaining check results are null.
        records: ``file_id``, ``status`` and the required fields, for files with no missing columns.
    """

    verdicts: DataFrame
    records: DataFrame


def _fields(line: str) -> str:
    unquoted = (
        """if(field LIKE '"%"', """
        """replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    )
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(f',({_FIELD_PATTERN})')}, 1)"
    )
    return f"transform({raw_fields}, field -> {unquoted})"


def _normalize_field_sql(name: str, field: str, spec: LabelSpec) -> str:
    """Build SQL that normalizes missing values to null and binary labels to '0' or '1'."""
    value = null_if_missing(field)
    return (
        f"coalesce(string({parse_binary_label(field)}), {value})"
        if name in spec.labels
        else value
    )


def _is_complete(spec: LabelSpec, prefix: str = "") -> str:
    return all_of(f"{prefix}`{name}` IS NOT NULL" for name in spec.required)


def _is_non_binary(label: str, spec: LabelSpec, prefix: str = "") -> str:
    return f"{prefix}`{label}` NOT IN ('0', '1') AND {_is_complete(spec, prefix)}"


def _build_validation_exprs(
    record_count: str, incomplete_count: str, has_non_binary: Condition, spec: LabelSpec
) -> dict[str, str]:
    return {
        "missing_columns": concat_matching_names(
            lambda name: f"place_{name} IS NULL", spec.required
        ),
        "record_count": f"bigint({record_count})",
        "incomplete_count": f"bigint({incomplete_count})",
        "non_binary_labels": concat_matching_names(has_non_binary, spec.labels),
    }


# Expressions that derive a file's validation result from its individual checks.
_VALIDATION_RESULT_EXPRS = {
    "status": "CASE WHEN missing_columns != '' THEN 'missing_columns' "
    f"WHEN non_binary_labels != '' THEN 'non_binary' ELSE {literal(ACCEPTED)} END",
    "missing_columns": "missing_columns",
    "record_count": "record_count",
    "incomplete_count": "if(missing_columns = '', incomplete_count, NULL)",
    "non_binary_labels": "if(missing_columns = '', non_binary_labels, NULL)",
}


def _validate_rows(files: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return each row's validation result and its ``records``, projected to the required fields."""
    content = f"trim(LEADING {literal(_BYTE_ORDER_MARK)} FROM coalesce(csv_text, ''))"
    lines = (
        f"array_remove(regexp_extract_all({content}, {literal(_LINE_PATTERN)}, 1), '')"
    )
    position_exprs = {
        f"place_{name}": f"int(nullif(array_position(header, {literal(name)}), 0))"
        for name in spec.required
    }
    value_exprs = {
        name: _normalize_field_sql(name, f"try_element_at(cut, place_{name})", spec)
        for name in spec.required
    }
    data_rows = f"transform(slice(lines, 2, size(lines)), line -> {_fields('line')})"
    validation_exprs = _build_validation_exprs(
        "size(records)",
        f"size(filter(records, entry -> NOT {_is_complete(spec, 'entry.')}))",
        lambda label: f"exists(records, entry -> {_is_non_binary(label, spec, 'entry.')})",
        spec,
    )
    # The generator blocks predicate pushdown. Without it, each filter would re-parse the file.
    return (
        files.select("file_id", "file_name", *columns(lines=lines))
        .select("*", *columns(header=_fields("coalesce(get(lines, 0), '')")))
        .select("*", *columns(**position_exprs))
        .select(
            "*",
            *columns(records=f"transform({data_rows}, cut -> {record(value_exprs)})"),
        )
        .select("file_id", "file_name", "records", *columns(**validation_exprs))
        .select(
            "file_id",
            "file_name",
            explode_records([{**_VALIDATION_RESULT_EXPRS, "records": "records"}]),
        )
    )


def _unpack_deliveries(validated_df: DataFrame) -> ValidatedDeliveries:
    valid_schema_df = validated_df.filter("missing_columns = ''")
    return ValidatedDeliveries(
        validated_df.drop("records"),
        valid_schema_df.select("file_id", "status", inline("records")),
    )


def validate_deliveries(files: DataFrame, spec: LabelSpec) -> ValidatedDeliveries:
    """Lazily validate a deliveries table, for a single use of ``verdicts`` or ``records``."""
    return _unpack_deliveries(_validate_rows(files, spec))


@contextmanager
def delivered_rows(files: DataFrame, spec: LabelSpec) -> Iterator[ValidatedDeliveries]:
    """Validate a deliveries table and cache the result for reuse within the context."""
    with cached(_validate_rows(files, spec)) as validated_df:
        yield _unpack_deliveries(validated_df)


@contextmanager
def delivered_files(
    spark: SparkSession, paths: Sequence[str], spec: LabelSpec
) -> Iterator[ValidatedDeliveries]:
    """Recursively validate the ``.csv`` files in ``paths``. ``file_id`` is a hash of the path."""
    with workspace(spark) as work:
        files, lines = read_csv_files(spark, paths, spec.required, work)
        value_exprs = {
            name: _normalize_field_sql(name, f"`{name}`", spec)
            for name in spec.required
        }
        records = lines.select("file_name", *columns(**value_exprs))
        agg_exprs = {
            f"offends_{label}": f"bool_or({_is_non_binary(label, spec)})"
            for label in spec.labels
        }
        agg_exprs |= {
            "size": "count(*)",
            "incomplete": f"count_if(NOT {_is_complete(spec)})",
        }
        file_stats = records.groupBy("file_name").agg(*columns(**agg_exprs))
        validation_exprs = _build_validation_exprs(
            "coalesce(size, 0)", "coalesce(incomplete, 0)", "offends_{}".format, spec
        )
        checks_df = files.join(file_stats, "file_name", "left").select(
            columns(
                file_id="xxhash64(file_name)", file_name="file_name", **validation_exprs
            )
        )
        validation_results = work.store(
            checks_df.select(
                "file_id", "file_name", *columns(**_VALIDATION_RESULT_EXPRS)
            )
        )
        valid_schema_df = validation_results.filter("missing_columns = ''").select(
            "file_name", "file_id", "status"
        )
        records_with_status = broadcast_join_if_small(
            records, valid_schema_df, ["file_name"]
        )
        yield ValidatedDeliveries(
            validation_results,
            records_with_status.select("file_id", "status", *spec.required),
        )


def stream_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each non-empty ``.csv`` file moved atomically under ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder, **CSV_DISCOVERY_OPTIONS, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    return files.select("path")


def validate_delivery_batch(
    batch_df: DataFrame, spec: LabelSpec
) -> AbstractContextManager[ValidatedDeliveries]:
    """Validate a micro-batch from a streaming deliveries table or `stream_delivery_folder`."""
    if "csv_text" in batch_df.columns:
        return delivered_rows(repartition_small_scan(batch_df), spec)
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in batch_df.collect()]
    return delivered_files(batch_df.sparkSession, paths, spec)


def refused_files(deliveries: ValidatedDeliveries) -> DataFrame:
    """Return the rejected files with their missing columns or non-binary labels."""
    return deliveries.verdicts.filter(f"status != {literal(ACCEPTED)}")


def get_accepted_records(deliveries: ValidatedDeliveries, spec: LabelSpec) -> DataFrame:
    """Return complete records from accepted files, with raw text, clean text and integer labels.

    The raw text keeps the corpus's column name, so the result is itself a valid corpus.
    """
    records = deliveries.records.filter(
        f"status = {literal(ACCEPTED)} AND {_is_complete(spec)}"
    )
    return records.select(
        "file_id",
        spec.id_col,
        spec.text_col,
        *columns(comment_text_clean=clean_text(f"`{spec.text_col}`")),
        *columns(**{label: f"int(`{label}`)" for label in spec.labels}),
    )


def profile_label_values(deliveries: ValidatedDeliveries, spec: LabelSpec) -> DataFrame:
    """Count records and files for each distinct label value, using complete records only."""
    label_values = deliveries.records.filter(_is_complete(spec)).select(
        "file_id",
        explode_records(
            {"label": literal(label), "value": f"`{label}`"} for label in spec.labels
        ),
    )
    return label_values.groupBy(
        "label", "value", *columns(is_binary="value IN ('0', '1')")
    ).agg(*columns(record_count="count(*)", file_count="count(DISTINCT file_id)"))
