"""Parse study result files into result rows, resolving columns by name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from labellens.functions.expressions import any_of, columns, literal
from labellens.operators.prepare import require_columns
from labellens.operators.results import (
    FINAL,
    LINEAR_SOURCE,
    NEURAL_SOURCE,
    RESULT_FILES,
    get_result_schemas,
)
from labellens.sources.csv_files import read_csv_files
from labellens.sources.files import exists
from labellens.sources.reports import read_csv, report_path
from labellens.sources.workspace import Workspace
from labellens.spec import LabelSpec

_NAME_COLUMNS = ("model", "label", "group", "specific_label")
_ERROR_COUNT_COLUMNS = ("false_positive", "false_negative")


def _cast_column_sql(name: str) -> str:
    """Build SQL that casts a column to its expected type and raises an error on invalid values."""
    if name in _NAME_COLUMNS:
        return f"`{name}`"
    dtype = (
        "bigint"
        if name in _ERROR_COUNT_COLUMNS or name.endswith("_count")
        else "double"
    )
    error_expr = f"raise_error('A result file has the {name} ' || `{name}`)"
    return f"if(`{name}` IS NULL, NULL, coalesce(try_cast(`{name}` AS {dtype}), {error_expr}))"


def _parse_result_rows(raw_df: DataFrame, file: str, spec: LabelSpec) -> DataFrame:
    """Build one file type's result rows from ``result_id``, ``study_id`` and its string columns."""
    source, kind = RESULT_FILES[file]
    schema = get_result_schemas(spec)[kind]
    key_exprs = {
        "kind": literal(kind),
        "item": f"`{schema.item}`" if schema.item else literal("all"),
    }
    if source == NEURAL_SOURCE:
        run_mode_expr = "run_mode" if "run_mode" in raw_df.columns else "NULL"
        key_exprs["run_mode"] = f"coalesce({run_mode_expr}, {literal(FINAL)})"
    value_exprs = {
        name: _cast_column_sql(name)
        for name in schema.file_columns(source)
        if name != schema.item
    }
    require_columns(raw_df, schema.file_columns(source))
    return raw_df.select("result_id", "study_id", *columns(**key_exprs, **value_exprs))


def _get_source_files(source: str) -> list[str]:
    return [
        file for file, (file_source, _) in RESULT_FILES.items() if file_source == source
    ]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def require_result_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Raise ``FileNotFoundError`` listing all missing result files, if there are any."""
    paths = [report_path(folder, name) for name in names]
    if missing_paths := [path for path in paths if not exists(spark, path)]:
        raise FileNotFoundError(f"Result files are absent: {', '.join(missing_paths)}")


def read_result_files(
    spark: SparkSession, folder: str, source: str, spec: LabelSpec, study_id: int = 0
) -> DataFrame:
    """Read a study's four linear or four neural result files. Row IDs increase within each file.

    Raises:
        FileNotFoundError: If a file is missing.
        ValueError: If a file is missing a required column.
    """
    require_result_files(spark, folder, _get_source_files(source))
    id_cols = {
        "result_id": monotonically_increasing_id(),
        "study_id": lit(study_id).cast("long"),
    }
    dfs_by_file = {
        file: read_csv(spark, report_path(folder, file))
        for file in _get_source_files(source)
    }
    return _union_by_name(
        _parse_result_rows(raw_df.withColumns(id_cols), file, spec)
        for file, raw_df in dfs_by_file.items()
    )


def read_study_folders(
    spark: SparkSession, root: str, spec: LabelSpec, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Read the linear and neural result rows of all studies under ``root`` in a single scan.

    A study is a directory of result files, and its path is its ``study_id``. Files with missing
    columns are skipped. Each study also gets a placeholder row with a null ``kind``, so that
    studies without valid results still appear in the output.
    """
    headers = {
        file: get_result_schemas(spec)[kind].file_columns(source)
        for file, (source, kind) in RESULT_FILES.items()
    }
    column_names = sorted({"run_mode"}.union(*headers.values()))
    files, records = read_csv_files(spark, [root], column_names, work)
    pattern = literal(rf"^(.*)/({'|'.join(RESULT_FILES)})\.csv(/[^/]*)?$")
    study_expr, file_expr = (
        f"regexp_extract(file_name, {pattern}, {group})" for group in (1, 2)
    )
    files = files.select("*", *columns(study_id=study_expr, file=file_expr)).filter(
        "file != ''"
    )

    def get_result_rows(file: str) -> DataFrame:
        has_missing_columns = any_of(f"place_{name} IS NULL" for name in headers[file])
        valid_files = files.filter(
            f"file = {literal(file)} AND NOT {has_missing_columns}"
        )
        file_records = records.filter(col("file_name").contains(f"/{file}.csv")).join(
            valid_files, "file_name"
        )
        return _parse_result_rows(
            file_records.withColumnRenamed("line_id", "result_id"), file, spec
        )

    linear_results = _union_by_name(
        [
            *map(get_result_rows, _get_source_files(LINEAR_SOURCE)),
            files.select("study_id").distinct(),
        ]
    )
    return work.store(linear_results), work.store(
        _union_by_name(map(get_result_rows, _get_source_files(NEURAL_SOURCE)))
    )
