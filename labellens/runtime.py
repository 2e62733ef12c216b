"""Spark session setup, the shared working directory, checkpointing and caching."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHARED_DIR_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("labellens").config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    In local mode, this falls back to a temporary directory if unset. On a cluster the setting is
    required, because data in a local directory would be lost along with its executor.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="labellens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint multiple DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpointed, df) for df in dfs)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lost partitions are recomputed.

    The cache is materialized eagerly so that concurrent actions do not each compute ``df``.
    """
    if df.is_cached:
        yield df
        return
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as its core count."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the core count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )
