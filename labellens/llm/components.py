"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from labellens.llm.frames import aggregate_for_skew_join
from labellens.sources.workspace import Workspace


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], lowest=F.min("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    degree_checks = endpoints.groupBy("node").agg(
        expr("max(is_high) = 1 AND count(*) > 1 AS crowded")
    )
    return degree_checks.filter("crowded").count() == 0


def connected_components(input_edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is the component's minimum id.

    The number of iterations grows logarithmically with component size. The edge count never
    increases, and no step collects a node's adjacency list.

    Args:
        input_edges: Undirected edges as two columns of integer node ids, in any order.
    """
    canonical_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.store(canonical_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component roots, leaving unmatched ids unchanged."""
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)
