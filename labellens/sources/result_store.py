"""A versioned table of current results with atomic, idempotent upserts.

Parquet cannot be updated in place, so each merge writes a new ``version=N`` directory, which is
visible only once Spark has written its ``_SUCCESS`` marker. Studies are hash-partitioned into
shards, and a version contains only the shards that its merge changed. Reads use the latest version
of each shard. Concurrent merges are not supported, and cleanup of old versions is left to the
directory's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labellens.functions.expressions import columns, format_literals
from labellens.operators.results import deduplicate_results
from labellens.sources.files import list_names, resolve_hadoop_path

# Number of shards in a table unless its first merge specifies otherwise.
DEFAULT_SHARD_COUNT = 16

_VERSION = "version="
_SHARD = "shard="
_SHARD_COUNT = "_shards="
_COMPLETE = "_SUCCESS"


def _parse_numeric_suffixes(names: list[str], prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def _shard_count(names: list[str]) -> int:
    return max(
        _parse_numeric_suffixes(names, _SHARD_COUNT), default=DEFAULT_SHARD_COUNT
    )


def _get_latest_shard_paths(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the path of each shard's latest committed version."""
    shard_paths: dict[int, str] = {}
    table_entries = list_names(spark, path)
    for version in reversed(_parse_numeric_suffixes(table_entries, _VERSION)):
        version_entries = list_names(spark, f"{path}/{_VERSION}{version}")
        for shard in (
            _parse_numeric_suffixes(version_entries, _SHARD)
            if _COMPLETE in version_entries
            else []
        ):
            shard_paths.setdefault(shard, f"{path}/{_VERSION}{version}/{_SHARD}{shard}")
        if len(shard_paths) == _shard_count(table_entries):
            break
    return shard_paths


def read_results(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the stored results, one row per key. ``schema`` is required if the table is empty."""
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(*_get_latest_shard_paths(spark, path).values())


def merge_results(
    results_df: DataFrame, path: str, num_shards: int = DEFAULT_SHARD_COUNT
) -> None:
    """Upsert result rows into the stored table by key.

    The row kept for each key does not depend on arrival order, so merges are order-independent and
    idempotent. Shards without new rows are neither read nor written.

    Args:
        num_shards: The shard count for a new table. It should be much larger than the number of
            studies in a typical merge.
    """
    spark = results_df.sparkSession
    if not _parse_numeric_suffixes(list_names(spark, path), _VERSION):
        file_system, marker = resolve_hadoop_path(
            spark, f"{path}/{_SHARD_COUNT}{num_shards}"
        )
        file_system.mkdirs(marker)
    table_entries = list_names(spark, path)
    shard_cols = columns(
        shard=f"pmod(xxhash64(bigint(study_id)), {_shard_count(table_entries)})"
    )
    shard_paths = _get_latest_shard_paths(spark, path)
    if shard_paths:
        affected_shards = (
            results_df.select(shard_cols)
            .filter(f"shard IN ({format_literals(shard_paths)})")
            .distinct()
            .collect()
        )
        if affected_paths := [shard_paths[row.shard] for row in affected_shards]:
            existing_df = spark.read.parquet(*affected_paths, mergeSchema=True)
            results_df = existing_df.unionByName(results_df, allowMissingColumns=True)
    version = max(_parse_numeric_suffixes(table_entries, _VERSION), default=0) + 1
    merged_df = (
        deduplicate_results(results_df)
        .select("*", *shard_cols)
        .hint("rebalance", "shard")
    )
    merged_df.write.partitionBy("shard").parquet(f"{path}/{_VERSION}{version}")
