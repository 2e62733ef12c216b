"""Checkpointing and idempotent micro-batch writes that make streaming jobs safe to restart.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows. Each batch
overwrites the partition for its ID, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labellens.sources.tables import table_path

BATCH = "batch"


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered every ``interval`` or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/_progress").start()


def batch_path(output: str, name: str, batch_id: int) -> str:
    """Return the path of a micro-batch's partition within a table."""
    return f"{table_path(output, name)}/{BATCH}={batch_id}"


def append_batch(df: DataFrame, output: str, name: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a table, overwriting any previous attempt, and return its rows."""
    path = batch_path(output, name, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_appended(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all rows written by ``append_batch``, including the ``batch`` partition column."""
    return spark.read.parquet(table_path(output, name))
