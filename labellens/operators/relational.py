"""Joins, aggregations and row selections that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, inline_outer

from labellens.functions.expressions import columns, quote_columns, record
from labellens.runtime import get_shuffle_partitions

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000

# A key with fewer rows than this cannot cause a straggler task, so it is never split.
MIN_SKEWED_ROWS = 50_000

_SPLITS_PER_TASK = 4
_BUCKETS_PER_SPLIT = 16


def _find_skewed_buckets(
    df: DataFrame, bucket_expr: str, num_splits: int, min_rows: int
) -> dict[int, int]:
    """Map each hash bucket larger than the target split size to the number of splits it needs."""
    counts = df.groupBy(columns(slot=bucket_expr)).count().toArrow().to_pydict()
    rows_per_split = max(sum(counts["count"]) / num_splits, min_rows)
    bucket_sizes = zip(counts["slot"], counts["count"])
    return {
        bucket: ceil(size / rows_per_split)
        for bucket, size in bucket_sizes
        if size > rows_per_split
    }


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_SKEWED_ROWS,
) -> DataFrame:
    """Shuffle-join ``facts`` with a ``lookup`` that has few rows per key, salting skewed keys.

    One pass counts rows in a fixed number of hash buckets. Fact rows in a skewed bucket are then
    salted across several tasks, and only that bucket's lookup rows are replicated for each salt.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    num_splits = num_partitions * _SPLITS_PER_TASK
    hash_args = ", ".join(f"string(`{key}`)" for key in join_keys)
    bucket_expr = f"pmod(hash({hash_args}), {num_splits * _BUCKETS_PER_SPLIT})"
    skewed_buckets = _find_skewed_buckets(
        facts.coalesce(num_partitions), bucket_expr, num_splits, min_hot_rows
    )
    if not skewed_buckets:
        return facts.join(lookup, list(join_keys), how)
    when_clauses = " ".join(
        f"WHEN {bucket} THEN {count}" for bucket, count in skewed_buckets.items()
    )
    num_salts_expr = f"CASE {bucket_expr} {when_clauses} ELSE 1 END"
    # Salting by input partition id splits even identical rows and is deterministic on task retries.
    salted_facts = facts.withColumn(
        "_salt", expr(f"spark_partition_id() % {num_salts_expr}")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_join_if_small(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast-join a narrow ``lookup`` of up to ``max_rows`` rows, else use ``join_skewed``.

    ``lookup`` is counted first, so it should come from a stored or checkpointed table.
    """
    if lookup.count() <= max_rows:
        return facts.join(broadcast(lookup), list(join_keys), how)
    return join_skewed(facts, lookup, join_keys, how)


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a Bloom filter of at most ``MAX_BROADCAST_ROWS`` blocks. The false
    positive rate grows beyond a few million keys, but there are never false negatives.

    Args:
        how: ``left_anti`` returns the exact complement.
    """
    hash_expr = f"xxhash64(string(`{key}`))"
    block_index = f"pmod({hash_expr}, {MAX_BROADCAST_ROWS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (52, 58)
    )
    bloom_filter = lookup.groupBy(*columns(_cell=block_index)).agg(
        *columns(_bits=f"bit_or({bitmask})")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"_cell = {block_index} AND _bits | {bitmask} = _bits"),
        how,
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key.

    Rows are deduplicated map-side first, so a skewed key shuffles only one row per task.
    """
    value_cols = quote_columns(name for name in df.columns if name not in keys)
    max_row = columns(
        winner=f"max_by(struct({value_cols}), struct({', '.join(order_by)}))"
    )
    return df.groupBy(*keys).agg(*max_row).select(*keys, "winner.*")


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group for each mapping of named aggregates, using a single aggregation.

    Without ``by``, the rows are returned even if ``df`` is empty.
    """
    struct_array = columns(lines=f"array({', '.join(map(record, row_exprs))})")
    return df.groupBy(*by).agg(*struct_array).select(*by, inline_outer("lines"))


def with_label_pairs(df: DataFrame, label_exprs: Sequence[str]) -> DataFrame:
    """Explode each row into pairs of its non-null ``label_exprs``, as ``earlier`` and ``later``.

    There is one expression per label, so the pairs per row are bounded and no shuffle is needed.
    """
    non_null_labels = columns(
        _present=f"array_compact(array({', '.join(label_exprs)}))"
    )
    return (
        df.select("*", *non_null_labels)
        .selectExpr("*", "posexplode(_present) AS (_place, earlier)")
        .selectExpr(
            "*", "explode(slice(_present, _place + 2, size(_present))) AS later"
        )
        .drop("_present", "_place")
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, using a bounded heap per task to avoid a sort."""
    return (
        df.coalesce(get_shuffle_partitions(df.sparkSession)).orderBy(*order_by).limit(n)
    )
