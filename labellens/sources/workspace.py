"""Materialize a job's intermediate tables in shared storage until the job finishes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from labellens.runtime import make_unique_path
from labellens.sources.files import resolve_hadoop_path

# Applied while writing a table. Shuffle files are deleted when the query ends instead of at a later
# garbage collection, and small Arrow batches keep executor off-heap memory usage low.
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3000000",
}

# Maps each session with active writes to its writer count and the original settings to restore.
_active_writes: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_ACTIVE_WRITES_LOCK = Lock()


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings


@contextmanager
def _use_low_footprint_settings(spark: SparkSession) -> Iterator[None]:
    with _ACTIVE_WRITES_LOCK:
        writer_count, original_settings = _active_writes.get(spark) or (
            0,
            _swap_settings(spark, _LOW_FOOTPRINT_SETTINGS),
        )
        _active_writes[spark] = writer_count + 1, original_settings
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            if remaining_writers := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = remaining_writers, original_settings
            else:
                _swap_settings(spark, original_settings)


class Workspace:
    """A directory of temporary tables that survive executor loss. Create one with `workspace`."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files, and read it back."""
        spark = df.sparkSession
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _use_low_footprint_settings(spark):
            df.write.parquet(path, partitionBy=list(partition_by) or None)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete its directory on exit.

    Any result needed afterwards must first be collected, checkpointed or written elsewhere.
    """
    folder = make_unique_path(spark, "work")
    try:
        yield Workspace(folder)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
