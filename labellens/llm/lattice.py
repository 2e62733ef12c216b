"""Near-duplicate detection for embeddings using E8 lattice LSH (Jégou et al., 2008).

Each hash table projects the unit vectors onto a few blocks of eight random directions and quantizes
each block to the nearest point of E8, the best known lattice quantizer in eight dimensions. A
vector hashes to one home cell per table and also probes the closest neighbouring cells. Candidate
pairs that collide in a cell are verified by exact cosine similarity. A cell's *residents* are the
vectors that hash to it; its *visitors* also include those that probe it.

Near-duplicates collide in most tables, and n of them have n² edges, so dense cells need skew
handling. Identical vectors are deduplicated first. A vector's *anchor* is the densest cell it
visits; vectors with the same anchor are compared once and skip each other elsewhere. Those within
half the threshold angle of their anchor group's centroid form its *core*, and are linked without
pairwise comparison. The remaining comparisons are split into tiles of bounded size, which emit edge
counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise, product
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from labellens.llm.arrays import (
    list_array,
    sizes_to_offsets,
    record_batch,
    split_batch,
    totals,
)
from labellens.llm.components import connected_components, map_to_roots
from labellens.llm.exchange import Batches
from labellens.llm.frames import deduplicate_by_id, aggregate_for_skew_join
from labellens.llm.hashing import combine_hashes
from labellens.runtime import checkpointed, get_shuffle_partitions
from labellens.sources.workspace import workspace

# The 240 shortest vectors of E8, which are the offsets from a cell to its adjacent cells.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Minimum visitor count at which core detection is worthwhile. Affects performance only.
_DENSE_CELL_THRESHOLD = 32
_ROUNDING_TOLERANCE = 1e-12

_HASH_BATCH_SIZE = 256
_COMPARISON_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LatticeSettings:
    """Similarity threshold and LSH tuning parameters.

    With the defaults, each table has 50% recall at a cosine similarity of 0.98, so twelve tables
    miss one pair in 5,000, and two unrelated vectors share a given cell with a probability of one
    in three million. For billions of vectors, add a block and increase the cell width.

    Attributes:
        min_cosine: minimum cosine similarity for two vectors to be linked.
        tables: number of independent hash tables; each cuts the miss rate by the same factor.
        blocks: number of lattices per table. More blocks give sparser cells but lower recall.
        cell_width: lattice scale, as a multiple of the distance between vectors at the threshold.
        probes: number of neighbouring cells that a vector probes in each table.
        tile: approximate number of visitors, and of residents, per comparison tile.
    """

    min_cosine: float = 0.98
    tables: int = 12
    blocks: int = 2
    cell_width: float = 7.0
    probes: int = 4
    tile: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("The least cosine must lie between 0 and 1")


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1, keepdims=True)
    return rounded + is_max_error * (rounded.sum(-1, keepdims=True) % 2) * np.where(
        errors < 0, -1, 1
    )


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer or half-integer point with even sum (Conway and Sloane, 1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_dist, half_integer_dist = (
        np.square(points - nearest).sum(-1, keepdims=True)
        for nearest in (integers, half_integers)
    )
    return np.where(integer_dist <= half_integer_dist, integers, half_integers)


def compute_cell_keys(
    vectors: np.ndarray, namespaces: np.ndarray, settings: LatticeSettings
) -> np.ndarray:
    """Return the home cell key followed by the probed cell keys for each vector and table."""
    rng = np.random.default_rng(settings.seed)
    shape = (settings.tables, settings.blocks, 8)
    scale = settings.cell_width * sqrt(2 - 2 * settings.min_cosine)
    directions = rng.standard_normal((vectors.shape[1], *shape)) / scale
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points = np.tensordot(unit_vectors, directions, 1) + rng.uniform(0, 2, shape)
    centres = nearest_e8(points)
    # The cell hash is linear, so moving along a root vector adds a constant to the key.
    coefficients = rng.integers(2**62, size=shape)
    home_keys = ((2 * centres).astype(np.int64) * coefficients).sum((2, 3))[..., None]
    key_deltas = (coefficients @ (2 * E8_ROOTS).astype(np.int64).T).reshape(
        1, settings.tables, -1
    )
    probe_scores = np.tensordot(points - centres, E8_ROOTS.T, 1).reshape(
        *home_keys.shape[:2], -1
    )
    probe_indices = np.argpartition(-probe_scores, settings.probes)[
        ..., : settings.probes
    ]
    cells = np.concatenate(
        [home_keys, home_keys + np.take_along_axis(key_deltas, probe_indices, -1)], -1
    )
    return combine_hashes(
        combine_hashes(namespaces[:, None], np.arange(settings.tables))[..., None],
        cells,
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _split_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        for dimension in batch["dimension"].unique():
            yield batch.filter(pc.equal(batch["dimension"], dimension))


def _add_cell_keys(distinct_vectors: DataFrame, settings: LatticeSettings) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in _split_by_dimension(batches):
            for chunk in split_batch(batch, np.ones(len(batch), int), _HASH_BATCH_SIZE):
                vectors = _to_matrix(chunk["embedding"]).astype(float)
                cells = compute_cell_keys(vectors, chunk["space"].to_numpy(), settings)
                offsets = np.arange(len(chunk) + 1) * cells[0].size
                yield chunk.append_column("cells", list_array(offsets, cells.ravel()))

    schema = distinct_vectors.withColumn("cells", lit(None).cast("array<long>")).schema
    return distinct_vectors.mapInArrow(hash_batches, schema)


def _build_cell_probes(hashed: DataFrame, settings: LatticeSettings) -> DataFrame:
    """Return each vector's probes of cells that can yield a candidate pair, with visitor counts."""
    cells_per_table = settings.probes + 1
    exploded = hashed.selectExpr("vec_id", "posexplode(cells) AS (slot, cell)")
    probes = exploded.selectExpr(
        "vec_id",
        "cell",
        f"slot DIV {cells_per_table} AS table",
        f"slot % {cells_per_table} = 0 AS at_home",
    )
    cell_stats = aggregate_for_skew_join(
        probes, ["cell"], visitors=count("*"), inhabited=bool_or("at_home")
    )
    return probes.join(cell_stats.filter("visitors > 1 AND inhabited"), "cell").drop(
        "inhabited"
    )


def _find_core_vectors(anchored: DataFrame, settings: LatticeSettings) -> DataFrame:
    """Return vectors so close to their group's centroid that the triangle inequality links them."""
    dense_groups = anchored.filter(f"visitors >= {_DENSE_CELL_THRESHOLD}")
    coordinates = dense_groups.select("anchor", "norm", posexplode("embedding"))
    sums = coordinates.groupBy("anchor", "pos").agg(expr("sum(col / norm) AS sum"))
    centroids = aggregate_for_skew_join(
        sums,
        ["anchor"],
        mean=expr("sort_array(collect_list(struct(pos, sum))).sum"),
        mean_norm=expr("sqrt(sum(sum * sum))"),
    )
    dot = expr(
        "aggregate(zip_with(embedding, mean, (x, y) -> x * y), 0D, (a, b) -> a + b)"
    )
    half_angle_cosine = sqrt((1 + settings.min_cosine) / 2) + _ROUNDING_TOLERANCE
    is_core = dot > half_angle_cosine * col("norm") * col("mean_norm")
    return (
        dense_groups.join(centroids, "anchor")
        .filter(is_core)
        .select("vec_id", "anchor", "copies")
    )


def _build_candidate_buckets(
    probes: DataFrame, anchored: DataFrame, cores: DataFrame
) -> DataFrame:
    """Assign vectors to candidate buckets, with the anchor groups as table -1.

    Vectors with the same ``party`` value in a bucket need no comparison with each other.
    """
    anchors = anchored.select("vec_id", "anchor")
    anchor_buckets = anchors.join(
        cores.selectExpr("vec_id", "anchor AS core"), "vec_id", "left"
    )
    anchor_buckets = anchor_buckets.selectExpr(
        "vec_id", "-1L", "anchor", "true", "coalesce(core, vec_id)"
    )
    cell_buckets = probes.join(anchors.withColumnRenamed("anchor", "party"), "vec_id")
    return cell_buckets.select("vec_id", "table", "cell", "at_home", "party").union(
        anchor_buckets
    )


def _tiles(meetings: DataFrame, anchored: DataFrame, tile: int) -> DataFrame:
    """Split each cell's visitor-by-resident comparisons into tiles of bounded size.

    Each cell has two grids of tiles. One compares its largest ``party`` with the residents outside
    that group, and the other compares the remaining visitors with all residents.
    """
    bucket_key = ["table", "cell"]
    group_counts = meetings.groupBy(*bucket_key, "party")
    group_counts = group_counts.agg(
        count("*").alias("visitors"), count_if("at_home").alias("residents")
    )
    cell_stats = aggregate_for_skew_join(
        group_counts,
        bucket_key,
        visitors=F.sum("visitors"),
        residents=F.sum("residents"),
        largest=F.max(struct("visitors", "residents", "party")),
    )
    num_rows = (
        f"ceil(if(inner, largest.visitors, visitors - largest.visitors) / {tile})"
    )
    num_cols = f"ceil(if(inner, residents - largest.residents, residents) / {tile})"
    roles = """stack(3, false, party = largest.party, true,
                        true, false, at_home,
                        true, true, at_home AND party != largest.party)"""
    assignments = (
        meetings.join(cell_stats.filter("visitors > largest.visitors"), bucket_key)
        .selectExpr("*", f"{roles} AS (resident, inner, applies)")
        .filter(f"applies AND {num_cols} > 0")
        .withColumn(
            "across",
            expr(f"explode(sequence(0, if(resident, {num_rows}, {num_cols}) - 1))"),
        )
        .selectExpr(
            *("vec_id", "resident", *bucket_key, "inner"),
            f"if(resident, across, pmod(xxhash64(vec_id), {num_rows})) AS row",
            f"if(resident, pmod(xxhash64(vec_id), {num_cols}), across) AS column",
        )
    )
    # Byte size does not reflect a tile's compute cost, so partitions must not be coalesced by size.
    tile_key = [*bucket_key, "inner", "row", "column"]
    num_partitions = get_shuffle_partitions(anchored.sparkSession)
    by_tile = (
        assignments.join(anchored, "vec_id")
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key, "dimension")
    )
    member = struct(
        "vec_id", "resident", "space", "anchor", "copies", "norm", "embedding", "cells"
    )
    tiles = by_tile.agg(collect_list(member).alias("members"))
    return tiles.select("table", "dimension", "members")


def _filter_first_collisions(
    cells: np.ndarray, tables: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Drop pairs that collided in an earlier table, so that each edge is counted exactly once."""
    for table_index in range(cells.shape[1] - 1):
        collided = (
            cells[pairs[0], table_index] == cells[pairs[1], table_index, :1]
        ).any(1)
        pairs = pairs[:, ~collided | (tables[pairs[0]] <= table_index)]
    return pairs


def _find_local_roots(size: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node index in the connected component of each of ``size`` nodes."""
    roots = np.arange(size)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(0), edge_roots.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify(tiles: pa.RecordBatch, settings: LatticeSettings) -> pa.RecordBatch:
    """Verify candidates by exact cosine and return ``(vec_id, links, root)`` per linked vector."""
    sizes = tiles["members"].value_lengths().to_numpy()
    members = tiles["members"].flatten()
    ids, is_resident, namespaces, anchors, copies, norms = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("vec_id", "resident", "space", "anchor", "copies", "norm")
    )
    vectors = _to_matrix(members.field("embedding")).astype(float)
    matches = []
    for start, end in pairwise(sizes_to_offsets(sizes)):
        residents = start + np.flatnonzero(is_resident[start:end])
        visitors = start + np.flatnonzero(~is_resident[start:end])
        dot_products = vectors[visitors] @ vectors[residents].T
        cosines = dot_products / np.outer(norms[visitors], norms[residents])
        rows, columns = np.nonzero(cosines >= settings.min_cosine)
        matches.append(np.stack([visitors[rows], residents[columns]]))
    src, dst = pairs = np.concatenate(matches, axis=1)
    tables = np.repeat(tiles["table"].to_numpy(), sizes)
    is_new = (tables[src] < 0) | (anchors[src] != anchors[dst])
    cells = _to_matrix(members.field("cells")).reshape(len(ids), settings.tables, -1)
    pairs = pairs[
        :, (ids[src] < ids[dst]) & (namespaces[src] == namespaces[dst]) & is_new
    ]
    pairs = _filter_first_collisions(cells, tables, pairs)
    linked_ids, edges = np.unique(ids[pairs], return_inverse=True)
    degrees = totals(edges.ravel(), copies[pairs[::-1]].ravel())
    return record_batch(
        vec_id=linked_ids,
        links=degrees,
        root=linked_ids[_find_local_roots(len(linked_ids), edges)],
    )


def _find_similarity_edges(
    hashed: DataFrame, settings: LatticeSettings, work: Workspace
) -> DataFrame:
    """Return ``(vec_id, links, root)`` rows, each a partial degree and an edge to a local root."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in _split_by_dimension(batches):
            tile_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in split_batch(batch, tile_sizes, _COMPARISON_BATCH_SIZE):
                yield _verify(chunk, settings)

    probes = work.store(_build_cell_probes(hashed, settings))
    densest_cell = expr("max(struct(visitors, cell AS anchor)) AS best")
    anchors = probes.groupBy("vec_id").agg(densest_cell).select("vec_id", "best.*")
    anchored = work.store(hashed.join(anchors, "vec_id"))
    cores = work.store(_find_core_vectors(anchored, settings))
    core_stats = aggregate_for_skew_join(
        cores, ["anchor"], size=F.sum("copies"), root=F.min("vec_id")
    )
    core_edges = cores.join(core_stats, "anchor").selectExpr(
        "vec_id", "size - copies", "root"
    )
    tiles = _tiles(
        work.store(_build_candidate_buckets(probes, anchored, cores)),
        anchored,
        settings.tile,
    )
    tile_edges = tiles.mapInArrow(verify_batches, "vec_id long, links long, root long")
    return work.store(tile_edges.union(core_edges))


def near_copies(
    embeddings: DataFrame, settings: LatticeSettings = LatticeSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Two vectors are linked if they have the same ``label`` and dimension and their double-precision
    cosine similarity is at least ``settings.min_cosine``. There are no false positives, and
    identical vectors are always linked. A vector has no links if its label is null, or if it is
    null, empty or zero or contains a null or non-finite value. Rows with a null id are dropped,
    duplicate ids keep the greatest of their vectors, and other columns are ignored.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.

    Returns:
        One row per vector with ``vec_id``, ``n_links``, ``component_id`` (the lowest id in its
        component) and ``kept``.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    dedup_keys = {
        "dimension": F.size("embedding"),
        "space": expr("xxhash64(label, size(embedding))"),
        "digest": xxhash64("embedding"),
        "second_digest": xxhash64("label", "embedding"),
    }
    norm = expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))")
    valid_vectors = vectors.withColumns({**dedup_keys, "norm": norm})
    valid_vectors = valid_vectors.filter(
        "label IS NOT NULL AND norm > 0 AND norm < double('Infinity')"
    )
    with workspace(spark) as work:
        groups = aggregate_for_skew_join(
            valid_vectors, [*dedup_keys], first_id=F.min("vec_id"), copies=count("*")
        )
        members = work.store(
            valid_vectors.join(groups, [*dedup_keys]).select(
                "vec_id", "first_id", "copies"
            )
        )
        distinct_vectors = valid_vectors.join(
            members.filter("vec_id = first_id"), "vec_id"
        )
        distinct_vectors = distinct_vectors.select(
            "vec_id", "dimension", "space", "copies", "norm", "embedding"
        )
        hashed = work.store(
            _add_cell_keys(
                distinct_vectors.repartition(get_shuffle_partitions(spark)), settings
            )
        )
        edges = _find_similarity_edges(hashed, settings, work)
        roots = connected_components(edges.select("vec_id", "root"), work)
        degrees = edges.groupBy(col("vec_id").alias("first_id")).agg(
            F.sum("links").alias("links")
        )
        all_vectors = vectors.join(members, "vec_id", "left")
        all_vectors = all_vectors.withColumn("first_id", coalesce("first_id", "vec_id"))
        with_degrees = all_vectors.join(
            work.store(degrees), "first_id", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "first_id AS component_id",
        )
        result = map_to_roots(with_degrees, "component_id", roots)
        return checkpointed(result.withColumn("kept", expr("vec_id = component_id")))
