"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labellens.runtime import get_core_count
from labellens.sources.files import is_folder

# Cap the files per micro-batch so that a restart during a backlog reprocesses little data.
MAX_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, data_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a named table and return a DataFrame that reads the written data."""
    path = table_path(data_dir, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source accepts only directories and globs, so pass a single file as a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with few row groups has few non-empty partitions, however costly its rows are to process.
    Only scans that would leave at least a quarter of the cores idle are shuffled. Larger scans are
    returned unchanged, so the shuffle cost does not grow with the data.
    """
    num_cores = get_core_count(scan.sparkSession)
    num_partitions = scan.rdd.getNumPartitions()
    if num_cores <= num_partitions < 2 * num_cores:
        num_partitions = scan.selectExpr("spark_partition_id()").distinct().count()
    return scan.repartition(num_cores) if num_partitions <= 0.75 * num_cores else scan
