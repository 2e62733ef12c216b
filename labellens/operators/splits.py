"""Deterministic splits into training, tuning and validation sets.

Rows are assigned by a hash of their id, so assignments are independent of row order and
partitioning, and stable across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from labellens.functions.expressions import columns, literal
from labellens.functions.numeric import HASH_BITS, split_hash
from labellens.runtime import cached, checkpointed, run_concurrently
from labellens.spec import LabelSpec

TRAIN = "train"
VALIDATION = "validation"
INNER_TRAIN = "inner_train"
TUNE = "tune"

# SQL predicates that select the rows of each split.
SPLIT_FILTERS = {
    TRAIN: f"split = {literal(TRAIN)}",
    VALIDATION: f"split = {literal(VALIDATION)}",
    INNER_TRAIN: f"inner_split <=> {literal(INNER_TRAIN)}",
    TUNE: f"inner_split <=> {literal(TUNE)}",
}

# Number of rows sampled from each split in a debug run.
DEBUG_SIZES = {TRAIN: 3_000, VALIDATION: 1_000}

_BITS_PER_STEP = 12
_FEW_ROWS = 10_000


@dataclass(frozen=True)
class SplitSettings:
    """Holdout split configuration.

    Attributes:
        percent: Percentage of rows held out for validation, and of the remainder for tuning.
        seed: Hash seed. Different seeds produce different splits.
        exact: Hold out exactly that percentage, rounded up to a whole row. Rows with the same id
            may then land in different splits, and adding rows may reassign existing ones.
    """

    percent: int = 20
    seed: int = 42
    exact: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(f"percent must lie between 0 and 100, not {self.percent}")


def holdout_split(
    examples_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split`` (train or validation) and, for training rows, ``inner_split``.

    The inner split reserves tuning rows so that validation data never leaks into threshold tuning.
    """
    outer_hash, inner_hash = (
        split_hash("id", salt, settings.seed) for salt in ("outer", "inner")
    )
    if settings.exact:
        flagged_df = _flag_lowest_percent(
            examples_df, "true", outer_hash, settings.percent, "_held_out"
        )
        flagged_df = _flag_lowest_percent(
            flagged_df, "NOT _held_out", inner_hash, settings.percent, "_tuning"
        )
    else:
        below_percent = f"% 100 < {settings.percent}"
        flagged_df = examples_df.select(
            "*",
            *columns(
                _held_out=outer_hash + below_percent, _tuning=inner_hash + below_percent
            ),
        )
    split_cols = columns(
        split=f"if(_held_out, {literal(VALIDATION)}, {literal(TRAIN)})",
        inner_split=f"if(_held_out, NULL, if(_tuning, {literal(TUNE)}, {literal(INNER_TRAIN)}))",
    )
    return flagged_df.select(*examples_df.columns, *split_cols)


def _find_group_at_rank(group_counts: Sequence[Row], rank: int) -> tuple[Row, int]:
    """Return the group containing the row at 1-based ``rank``, and the row's rank within it."""
    for group in group_counts:
        if rank <= group["count"]:
            return group, rank
        rank -= group["count"]
    raise RuntimeError("The rows changed while they were being split")


def _find_hash_cutoff(
    hashed: DataFrame, wanted: Callable[[int], int]
) -> tuple[Row, int] | None:
    """Find the cutoff id for the lowest ``wanted(count)`` rows and how many of its rows to include.

    Uses radix selection to avoid a sort: each pass counts rows by a longer hash prefix and filters
    to the bucket containing the cutoff, until few enough ids remain to collect.
    """
    rank, shift = None, HASH_BITS
    while True:
        shift = max(shift - _BITS_PER_STEP, 0)
        prefix_expr = f"shiftright(hash, {shift})"
        buckets = sorted(hashed.groupBy(columns(prefix=prefix_expr)).count().collect())
        if not buckets:
            return None
        rank = rank or wanted(sum(bucket["count"] for bucket in buckets))
        cutoff_bucket, rank = _find_group_at_rank(buckets, rank)
        hashed = hashed.filter(f"{prefix_expr} = {cutoff_bucket.prefix}")
        if shift == 0 or cutoff_bucket["count"] <= _FEW_ROWS:
            return _find_group_at_rank(
                sorted(hashed.groupBy("hash", "id").count().collect()), rank
            )


def _flag_first_n_rows(df: DataFrame, count: int, name: str) -> DataFrame:
    """Flag the first ``count`` rows in the boolean column ``name`` without repartitioning."""
    id_cols = columns(
        _part="spark_partition_id()", _number="monotonically_increasing_id()"
    )
    numbered_df = checkpointed(df.select("*", *id_cols))
    partition_stats_df = numbered_df.groupBy("_part").agg(
        *columns(first="min(_number)", count="count(*)")
    )
    cutoff_partition, rows_to_take = _find_group_at_rank(
        sorted(partition_stats_df.collect()), count
    )
    return numbered_df.select(
        *df.columns,
        *columns(**{name: f"_number < {cutoff_partition.first + rows_to_take}"}),
    )


def _flag_lowest_percent(
    df: DataFrame, predicate: str, order: str, percent: int, name: str
) -> DataFrame:
    """Flag exactly the lowest ``percent`` of rows matching ``predicate``, by hash and then id."""
    with cached(df.filter(predicate).select("id", *columns(hash=order))) as keys_df:
        cutoff = _find_hash_cutoff(keys_df, lambda count: -(-count * percent // 100))
    if cutoff is None:
        return df.withColumn(name, lit(False))
    cutoff_row, rows_to_take = cutoff
    hash_col = expr(order)
    within_cutoff = (hash_col < cutoff_row.hash) | (
        (hash_col == cutoff_row.hash) & (col("id") <= cutoff_row.id)
    )
    if rows_to_take == cutoff_row["count"]:
        return df.withColumn(name, within_cutoff)
    at_cutoff = (col("id") == cutoff_row.id) & expr(predicate)
    non_cutoff_df = df.filter(~at_cutoff).withColumn(name, within_cutoff)
    return non_cutoff_df.unionByName(
        _flag_first_n_rows(df.filter(at_cutoff), rows_to_take, name)
    )


def _lowest_rows(hashed: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Return up to ``2 * size`` distinct rows with ``copies`` counts, covering the first ``size``.

    If the cutoff id has more than ``size`` distinct rows, a distributed sort picks its first rows.
    """
    distinct_df = hashed.groupBy(*hashed.columns).agg(*columns(copies="count(*)"))
    cutoff = _find_hash_cutoff(hashed, partial(min, size))
    if cutoff is None:
        return distinct_df.limit(0)
    cutoff_row, rows_to_take = cutoff
    within_cutoff = (col("hash") < cutoff_row.hash) | (
        (col("hash") == cutoff_row.hash) & (col("id") <= cutoff_row.id)
    )
    at_cutoff = col("id") == cutoff_row.id
    if cutoff_row["count"] <= size or distinct_df.filter(at_cutoff).count() <= size:
        return distinct_df.filter(within_cutoff)
    flagged_df = _flag_first_n_rows(
        distinct_df.filter(at_cutoff).sort(*order), rows_to_take, "_taken"
    )
    return distinct_df.filter(within_cutoff & ~at_cutoff).union(
        flagged_df.filter("_taken").drop("_taken")
    )


def debug_subset(
    split_df: DataFrame,
    spec: LabelSpec,
    sizes: Mapping[str, int] = DEBUG_SIZES,
    seed: int = SplitSettings.seed,
) -> DataFrame:
    """Deterministically sample each split's first rows in hash order, adding a ``position``."""
    hashed_df = split_df.select("*", *columns(hash=split_hash("id", "outer", seed)))
    order_cols = ["hash", "id", "comment_text", *spec.per_label("true")]
    cumulative_window = (
        Window.partitionBy("split")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sample_split(name: str, size: int) -> DataFrame:
        candidates_df = _lowest_rows(
            hashed_df.filter(SPLIT_FILTERS[name]), order_cols, size
        )
        ranked_df = candidates_df.withColumn(
            "last", F.sum("copies").over(cumulative_window)
        )
        sampled_df = ranked_df.filter(f"last - copies < {size}")
        position_expr = (
            f"explode(sequence(int(last - copies) + 1, int(least(last, {size}))))"
        )
        return sampled_df.select(*split_df.columns, *columns(position=position_expr))

    sample_jobs = [partial(sample_split, name, size) for name, size in sizes.items()]
    return reduce(
        DataFrame.unionByName, run_concurrently(split_df.sparkSession, *sample_jobs)
    )
