"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from labellens.operators.relational import broadcast_join_if_small, deduplicate_by_key
from labellens.sources.workspace import Workspace


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``order_col`` for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    deduplicated_df = deduplicate_by_key(
        df, [id_col], [order_col, "to_json(struct(*))"]
    )
    return deduplicated_df.select(*(f"`{name}`" for name in df.columns))


def deduplicate_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and deduplicate with `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )


def aggregate_for_skew_join(
    source_df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys``, for joining back to rows whose join keys may be skewed.

    Adaptive query execution splits a hot key only if both join sides come directly from a shuffle.
    Selecting the keys as aggregates ensures that this side does, at the cost of one small shuffle.
    """
    agg_exprs = {key: F.min(key) for key in keys} | aggregations
    grouped = source_df.groupBy(*(col(key).alias(f"by_{key}") for key in keys))
    return grouped.agg(
        *(column.alias(name) for name, column in agg_exprs.items())
    ).select(*agg_exprs)


def draw_stratified_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_bytes: int,
    ws: Workspace,
    max_share: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Sample about ``max_bytes`` of distinct texts from each class, using a hash of the text.

    Args:
        labels_df: one row per labelled document, with ``doc_id`` and a ``label`` of 0 or 1.
        max_share: the maximum sampling fraction per class.

    Returns:
        The sampled ``(label, text)`` rows, and the ``doc_id`` of each labelled document whose text
        was not sampled.
    """
    metadata_df = docs_df.filter("text IS NOT NULL").selectExpr(
        "doc_id",
        "octet_length(text) AS bytes",
        "xxhash64(text) / pow(2, 64) + 0.5 AS draw",
    )
    labelled_df = ws.store(metadata_df.join(labels_df, "doc_id"))
    distinct_df = labelled_df.groupBy("label", "draw", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    is_sampled = lit(False)
    for label, class_bytes in (
        distinct_df.groupBy("label").agg(F.sum("bytes")).collect()
    ):
        fraction = min(max_share, max_bytes / max(class_bytes, 1))
        is_sampled |= (col("label") == label) & (col("draw") <= fraction)
    sampled_ids_df = ws.store(distinct_df.filter(is_sampled).select("doc_id", "label"))
    sample_df = broadcast_join_if_small(docs_df, sampled_ids_df, ["doc_id"]).select(
        "label", "text"
    )
    return sample_df, labelled_df.filter(~is_sampled).select("doc_id")
