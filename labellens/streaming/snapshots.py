"""Snapshot tables that are replaced in every micro-batch and are safe to read at any time.

Each batch writes a full snapshot alongside the previous ones. A snapshot is only valid once Spark
has written its ``_SUCCESS`` marker, so readers and restarts after a mid-write crash see the latest
complete snapshot.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labellens.functions.expressions import columns
from labellens.sources.files import exists, list_names, resolve_hadoop_path
from labellens.sources.tables import table_path
from labellens.streaming.batches import BATCH, batch_path

# Number of snapshots each run retains to support restarts and in-flight reads.
MAX_RETAINED_SNAPSHOTS = 3


def _is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


class SnapshotStore:
    """Manage one table's snapshots. A run only deletes expired snapshots that it wrote itself."""

    def __init__(self, output: str, name: str) -> None:
        self._output, self._name = output, name
        self._own: deque[str] = deque()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Read the snapshot preceding ``batch_id``, or return None for the first batch."""
        return (
            spark.read.parquet(batch_path(self._output, self._name, batch_id - 1))
            if batch_id
            else None
        )

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for ``batch_id``, unless a previous attempt already completed it."""
        spark = df.sparkSession
        path = batch_path(self._output, self._name, batch_id)
        if not _is_complete(spark, path):
            df.write.mode("overwrite").parquet(path)
            self._own.append(path)
        if len(self._own) > MAX_RETAINED_SNAPSHOTS:
            file_system, expired_path = resolve_hadoop_path(spark, self._own.popleft())
            file_system.delete(expired_path, True)

    def added_up(
        self, counts_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return running totals per key by adding ``counts_df`` to the previous snapshot."""
        if (previous_df := self.before(counts_df.sparkSession, batch_id)) is None:
            return counts_df
        sum_exprs = {
            column: f"sum({column})"
            for column in counts_df.columns
            if column not in keys
        }
        return (
            counts_df.union(previous_df.select(counts_df.columns))
            .groupBy(*keys)
            .agg(*columns(**sum_exprs))
        )


def read_latest_snapshot(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest complete snapshot of a streaming table.

    Raises:
        FileNotFoundError: If no batch has completed a snapshot yet.
    """
    table_dir = table_path(output, name)
    prefix = f"{BATCH}="
    partitions = [
        partition
        for partition in list_names(spark, table_dir)
        if partition.startswith(prefix)
    ]
    for partition in sorted(
        partitions, key=lambda partition: -int(partition.removeprefix(prefix))
    ):
        if _is_complete(spark, f"{table_dir}/{partition}"):
            return spark.read.parquet(f"{table_dir}/{partition}")
    raise FileNotFoundError(f"There is no complete snapshot in {table_dir}")
