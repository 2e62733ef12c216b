"""Tree aggregation of model-sized arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

PartialSums = Mapping[int, np.ndarray]
Finalizer = Callable[[PartialSums], dict[int, np.ndarray]]

# Maximum number of arrays per key to sum in a single task.
FAN_IN = 32

# With at most this many tasks, collect the arrays directly to the driver to avoid a shuffle.
DIRECT_TASKS = 4

_SCHEMA = "key int, total binary"


def to_scaled_float16(values: np.ndarray) -> np.ndarray:
    """Convert ``values`` to float16, scaled to use its full range, and append the scale exponent."""
    exponent = np.frexp(np.abs(values).max())[1] - (np.finfo(np.float16).maxexp - 1)
    return np.append(np.ldexp(values, -exponent), exponent).astype(np.float16)


def to_float64(values: np.ndarray) -> np.ndarray:
    """Convert an array to float64. A float16 input must come from ``to_scaled_float16``."""
    upcast = values.astype(float)
    return (
        np.ldexp(upcast[:-1], int(upcast[-1])) if values.dtype == np.float16 else upcast
    )


def _to_batches(partials: PartialSums) -> Iterator[pa.RecordBatch]:
    for key, total in partials.items():
        np.save(buffer := BytesIO(), total)
        arrays = [
            pa.array([key], pa.int32()),
            pa.array([buffer.getvalue()], pa.binary()),
        ]
        yield pa.record_batch(arrays, names=["key", "total"])


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, serialized in zip(batch["key"].to_pylist(), batch["total"]):
            values = np.load(BytesIO(serialized.as_py()))
            if key in totals:
                totals[key] += values
            else:
                totals[key] = values
    return totals


def _merge_partials(
    partials: DataFrame,
    num_partitions: int,
    *partition_cols: str,
    finish: Finalizer = dict,
) -> DataFrame:
    """Repartition the arrays, then sum them by key in each partition, in source partition order."""
    repartitioned = partials.withColumn("sender", spark_partition_id()).repartition(
        num_partitions, *partition_cols
    )
    ordered = repartitioned.sortWithinPartitions("sender")
    return ordered.mapInArrow(
        lambda batches: _to_batches(finish(_sum_batches(batches))), _SCHEMA
    )


def sum_partials(
    df: DataFrame,
    num_partitions: int,
    compute_partials: Callable[[Iterator[pa.RecordBatch]], PartialSums],
    fan_in: int = FAN_IN,
    finish: Finalizer = dict,
) -> dict[int, np.ndarray]:
    """Run ``compute_partials`` on at most ``num_partitions`` partitions and sum the arrays by key.

    With many partitions, the arrays are merged by tree aggregation, so no executor receives much
    more than ``fan_in`` arrays per key and the driver receives only the totals, regardless of data
    or cluster size. Arrays must be one-dimensional ``float64``.

    Args:
        finish: Maps the totals for a subset of keys to their final results. In tree aggregation it
            runs on the executors, so returning a narrower dtype reduces network traffic.
    """
    partials = df.coalesce(num_partitions).mapInArrow(
        lambda batches: _to_batches(compute_partials(batches)), _SCHEMA
    )
    if num_partitions <= min(DIRECT_TASKS, fan_in):
        return finish(_sum_batches(partials.toArrow().to_batches()))
    while num_partitions > fan_in:
        num_partitions = ceil(num_partitions / fan_in)
        partials = _merge_partials(partials, num_partitions, "key", "sender")
    return _sum_batches(
        _merge_partials(partials, DIRECT_TASKS, "key", finish=finish)
        .toArrow()
        .to_batches()
    )
