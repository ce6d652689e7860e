"""Distributed approximate nearest neighbour search using a k-means inverted file (IVF) index.

A point has a unique `node`, its `weights` and, if sparse, their `dims`. Each oversized *cell* is
split around centroids that the executors fit on a sample of it. Cell size and cell count both grow
with the square root of the point count, so the centroids can be broadcast. A point is a member of
its nearest cell and is compared with the members of its `beam` nearest cells.

Nearby cells are packed into *shards* that fit in a task. A query is shuffled once to each of its
few nearest shards (a *shard probe*), which return only neighbours within the k-NN distance bound
from its own cell. A wider beam therefore costs more dot products, but the limit on shard probes
does not depend on the beam or the shard count.

Recall is measured against a brute-force search for a sample of points. The beam and, if needed,
the shard probe limit are tuned on that sample first, so the full search normally runs only once.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from taglens.functions.batches import explode_lists, list_lengths, rebatch, to_lists
from taglens.functions.distances import (
    TILE_SIZE,
    VECTOR_COLUMNS,
    CandidateBlock,
    as_matrices,
    find_k_nearest,
    find_node_indices,
    squared_distances,
    distance_tolerance,
)
from taglens.functions.draws import HASH_RANGE, splitmix64, ticket
from taglens.operators.ranking import top_per_group
from taglens.session import PortableBroadcast, shuffle_partitions
from taglens.sources.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
    release,
)

# A cell is oversized if its member count exceeds both this and the square root of the point count.
CELL_SIZE = 512
# Maximum child cells per split, and the approximate sample size used to fit their centroids.
FAN_OUT = 64
SAMPLE_SIZE = 2_048
REFINEMENTS = 4

# Each task holds one shard's members in memory and streams one slice of the shard's queries.
WEIGHTS_PER_SHARD = 2**23
MIN_SHARDS = 8
N_SLICES = 3
SEEKERS_PER_STEP = 16_384
# Maximum shard probes per query, unless the recall target requires more.
JOURNEYS = 8
# Iterations in each of the two phases that refine the direction used to bisect a set of cells.
TURNS = 12

# Sample size for measuring recall.
N_CHECKED = 256

CENTRE_SCHEMA = (
    "cell int, name long, centre long, dims array<long>, weights array<double>"
)


class Neighbours(NamedTuple):
    """Search result: (node, neighbour, squared, rank) `pairs`, the `beam` used and its `recall`."""

    pairs: DataFrame
    beam: int
    recall: float


class _Index(NamedTuple):
    """IVF index. Each member's `cell` is a row index into `centres` and `sizes`."""

    members: DataFrame
    centres: PortableBroadcast[pa.RecordBatch]
    sizes: np.ndarray


class _ShardLayout(NamedTuple):
    """Cell-to-shard mapping. Each cell spans `n_parts` consecutive shards, starting at `first`."""

    n_shards: int
    first: np.ndarray
    n_parts: np.ndarray


def _point_columns(points: DataFrame) -> list[str]:
    return [name for name in points.columns if name in ("node", *VECTOR_COLUMNS)]


def _node_type(points: DataFrame) -> str:
    return points.schema["node"].dataType.simpleString()


def _candidates_schema(points: DataFrame) -> str:
    node_type = _node_type(points)
    return f"node {node_type}, found array<struct<squared: double, neighbour: {node_type}>>"


def _map_tiles(
    points: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Add a `ticket` hash for tie-breaking and apply `func` to each tile, without a shuffle."""
    hashed = points.withColumn("ticket", ticket("node", seed=1))
    return hashed.mapInArrow(
        lambda batches: map(func, rebatch(batches, TILE_SIZE)), schema
    )


def _distances_to_centroids(
    points: np.ndarray, centroids: np.ndarray, tickets: np.ndarray
) -> np.ndarray:
    """Return squared distances with ties broken by hash, so even duplicate points can be split."""
    squared = squared_distances(points, centroids)
    tolerance = distance_tolerance(centroids)
    is_tied = (
        np.count_nonzero(
            squared <= squared.min(axis=1, keepdims=True) + tolerance, axis=1
        )
        > 1
    )
    jitter = (
        splitmix64(tickets[is_tied, None] * FAN_OUT + np.arange(len(centroids))) / 2**64
    )
    squared[is_tied] += tolerance * jitter
    return squared


def _fit_centroids(on_sphere: bool, cell_size: int, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("ticket", "ascending"), ("node", "ascending")])
    points, active_dims = as_matrices(pa.concat_batches(sample.to_batches()))
    centroids = points[
        : min(FAN_OUT, math.ceil(3 * sample["n"][0].as_py() / cell_size))
    ]
    for _ in range(REFINEMENTS):
        nearest = _distances_to_centroids(
            points, centroids, sample["ticket"].to_numpy()
        ).argmin(axis=1)
        membership = nearest == np.unique(nearest)[:, None]
        sums = membership @ points
        scale = np.linalg.norm(sums, axis=1) if on_sphere else membership.sum(axis=1)
        centroids = sums / scale[:, None]
    centroid_idx, dim_idx = np.nonzero(centroids)
    lengths = np.bincount(centroid_idx, minlength=len(centroids))
    return pa.table(
        {
            **{
                parent_col: sample[parent_col][: len(centroids)]
                for parent_col in ("cell", "name")
            },
            "centre": np.arange(len(centroids)),
            "dims": to_lists(active_dims[dim_idx].astype(np.int64), lengths),
            "weights": to_lists(centroids[centroid_idx, dim_idx], lengths),
        }
    )


def _nearest_cells(
    points: pa.RecordBatch, centroids: pa.RecordBatch, beam: int
) -> np.ndarray:
    """Return one row per point with up to `beam` cells, nearest first."""
    point_matrix, centroid_matrix, _ = as_matrices(points, centroids)
    squared = _distances_to_centroids(
        point_matrix, centroid_matrix, points["ticket"].to_numpy()
    )
    if beam == 1:
        return squared.argmin(axis=1, keepdims=True).astype(np.int32)
    cells = squared.argpartition(min(beam, len(centroids)) - 1)[:, :beam]
    order = np.take_along_axis(squared, cells, axis=1).argsort()
    return np.take_along_axis(cells, order, axis=1).astype(np.int32)


def _assign_to_cells(points: DataFrame, centroids: pa.Table) -> _Index:
    """Assign each point to its nearest cell and materialize the result."""
    centroids_bc = PortableBroadcast(
        points.sparkSession, pa.concat_batches(centroids.to_batches())
    )
    point_cols = _point_columns(points)

    def assign_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        cells = _nearest_cells(tile, centroids_bc.value, 1).ravel()
        return tile.select(point_cols).append_column("cell", pa.array(cells))

    members = materialize(
        _map_tiles(points, assign_tile, f"{points.schema.toDDL()}, cell int")
    )
    return _Index(members, centroids_bc, _cell_sizes(members, len(centroids)))


def _cell_sizes(members: DataFrame, n_cells: int) -> np.ndarray:
    """Count each cell's `members` and their `weights` entries, plus one entry per node ID."""
    sizes = np.zeros(n_cells, [("members", np.int64), ("weights", np.int64)])
    cell_counts = members.groupBy("cell").agg(count("*"), F.sum(size("weights") + 1))
    for row in cell_counts.collect():
        sizes[row.cell] = row[1:]
    return sizes


def _build_index(points: DataFrame, n_points: int, on_sphere: bool) -> _Index:
    """Split oversized cells level by level. Child cells replace their parent in the cell order.

    Depth is capped at twice that of a balanced tree. Tiling handles any cell that stays oversized.
    """
    spark = points.sparkSession
    cell_size = max(CELL_SIZE, math.isqrt(n_points))
    origin = [
        to_lists(np.zeros(0, dtype), np.zeros(1, int))
        for dtype in (np.int64, np.float64)
    ]
    root = pa.record_batch([[0], *origin], ["name", *VECTOR_COLUMNS])
    root_members = points.withColumn("cell", lit(0))
    if n_points <= cell_size:
        # These are the final members. Materialize to avoid a nested loop join on the constant cell.
        root_members = materialize(root_members)
    index = _Index(
        root_members, PortableBroadcast(spark, root), _cell_sizes(root_members, 1)
    )
    for _ in range(2 * math.ceil(math.log(max(n_points / cell_size, 1), FAN_OUT))):
        centroids = pa.table(index.centres.value)
        counts = index.sizes["members"]
        (oversized,), (retained,) = (counts > cell_size).nonzero(), (
            counts <= cell_size
        ).nonzero()
        if not len(oversized):
            break
        parent_table = pa.table(
            {
                "cell": oversized,
                "name": centroids["name"].take(oversized),
                "n": counts[oversized],
            }
        )
        parents = create_literal_df(
            spark, parent_table.to_pylist(), "cell int, name long, n long"
        )
        # These partitions are small but CPU-bound, so Spark must not coalesce them.
        children = (
            index.members.join(broadcast(parents), "cell")
            .withColumn("ticket", ticket("node", "name", seed=0))
            .filter(f"ticket < {SAMPLE_SIZE * HASH_RANGE} / n")
            .repartition(min(len(oversized), shuffle_partitions(spark)), "cell")
            .groupBy("cell")
            .applyInArrow(
                lambda sample: _fit_centroids(on_sphere, cell_size, sample),
                CENTRE_SCHEMA,
            )
            .withColumn("name", xxhash64("name", "centre"))
            .toArrow()
            .sort_by("centre")
        )
        centroid_tables = [
            centroids.take(retained),
            children.select(centroids.column_names).cast(centroids.schema),
        ]
        order = np.append(retained, children["cell"]).argsort(kind="stable")
        release(index.members)
        index = _assign_to_cells(points, pa.concat_tables(centroid_tables).take(order))
    return index


def _order_cells_by_locality(
    centroids: np.ndarray, weights: np.ndarray, n_shards: int
) -> np.ndarray:
    """Order cells by recursive bisection so that each shard-sized range is spatially compact."""
    if n_shards == 1 or np.count_nonzero(weights) < 2:
        return np.arange(len(centroids))
    offsets = centroids - np.average(centroids, axis=0, weights=weights)
    n_left = n_shards // 2
    direction = offsets[np.square(offsets).sum(axis=1).argmax()]
    # Estimate the principal axis by power iteration, then refine toward the axis between halves.
    for _ in range(TURNS):
        direction = (offsets @ direction * weights) @ offsets
        direction /= np.linalg.norm(direction) or 1
    for _ in range(TURNS):
        order = (offsets @ direction).argsort(kind="stable")
        is_left = (
            weights[order].cumsum() - weights[order] < weights.sum() * n_left / n_shards
        )
        left, right = order[is_left], order[~is_left]
        direction = weights[right] @ offsets[right]
    halves = (left, n_left), (right, n_shards - n_left)
    return np.hstack(
        [
            cells[_order_cells_by_locality(centroids[cells], weights[cells], n)]
            for cells, n in halves
        ]
    )


def _n_tiles(index: _Index) -> int:
    return math.ceil(index.sizes["members"].sum() / TILE_SIZE) or 1


def _assign_shards(index: _Index) -> _ShardLayout:
    """Pack the cells into shards of roughly equal size."""
    weights = index.sizes["weights"]
    n_shards = max(
        min(MIN_SHARDS, _n_tiles(index)), math.ceil(weights.sum() / WEIGHTS_PER_SHARD)
    )
    capacity = math.ceil(weights.sum() / n_shards) or 1
    order = _order_cells_by_locality(
        as_matrices(index.centres.value)[0], weights, n_shards
    )
    offsets = weights[order].cumsum()[order.argsort()] - weights
    # A cell spans multiple shards only if it exceeds the shard capacity.
    return _ShardLayout(
        n_shards, np.minimum(offsets // capacity, n_shards - 1), -(-weights // capacity)
    )


def _shard_probe_ranks(cells: np.ndarray, layout: _ShardLayout) -> np.ndarray:
    """Return the 1-based probe rank of each cell's shard, given rows of cells, nearest first."""
    shards, rows, positions = layout.first[cells], *np.indices(cells.shape)
    first_pos_by_shard = np.full((len(cells), layout.n_shards), cells.shape[1])
    np.minimum.at(first_pos_by_shard, (rows, shards), positions)
    first_pos = first_pos_by_shard[rows, shards]
    return (first_pos == positions).cumsum(axis=1)[rows, first_pos]


def _find_probe_cells(
    points: DataFrame,
    n_points: int,
    beam: int,
    on_sphere: bool,
    index: _Index | None = None,
) -> DataFrame:
    """Return (node, cell, rank, journey) for up to `beam` nearest cells per point.

    `journey` is the shard probe rank. If `index` is omitted, it is built from `points`.
    """
    index = index or _build_index(points, n_points, on_sphere)
    centroids_bc = index.centres
    layout = _assign_shards(index)

    def probe(tile: pa.RecordBatch) -> pa.RecordBatch:
        cells = _nearest_cells(tile, centroids_bc.value, beam)
        rows, positions = np.indices(cells.shape).reshape(2, -1)
        columns = {
            "node": tile["node"].take(rows),
            "cell": cells.ravel(),
            "rank": positions + 1,
        }
        return pa.record_batch(
            columns | {"journey": _shard_probe_ranks(cells, layout).ravel()}
        )

    schema = f"node {_node_type(points)}, cell int, rank long, journey long"
    return _map_tiles(points, probe, schema)


def _group_probes_by_shard(
    cells: np.ndarray, layout: _ShardLayout, max_shard_probes: int
) -> pa.ListArray:
    """Group each row's cells into a list of (shard, cells), limited by `max_shard_probes`."""
    flat_cells = cells.ravel()
    counts = layout.n_parts[flat_cells] * (
        _shard_probe_ranks(cells, layout).ravel() <= max_shard_probes
    )
    rows = np.arange(len(cells)).repeat(cells.shape[1]).repeat(counts)
    shards = (layout.first[flat_cells] + counts - counts.cumsum()).repeat(
        counts
    ) + np.arange(len(rows))
    order = np.lexsort((flat_cells.repeat(counts), shards, rows))
    flat_cells = flat_cells.repeat(counts)[order]
    shards = shards[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
    cell_lists = to_lists(flat_cells, np.diff(starts, append=len(rows)))
    fields = [pa.array(shards[starts], pa.int32()), cell_lists]
    probes = pa.StructArray.from_arrays(fields, ["shard", "cells"])
    return to_lists(probes, np.bincount(rows[starts], minlength=len(cells)))


def _group_by_cell(rows: np.ndarray, cells: pa.Array) -> dict[int, np.ndarray]:
    order = cells.to_numpy().argsort(kind="stable")
    unique_cells, starts = np.unique(cells.take(order), return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def _match_queries_to_members(
    queries_by_cell: dict[int, np.ndarray], members_by_cell: dict[int, np.ndarray]
) -> Iterator[CandidateBlock]:
    return (
        (rows, members_by_cell[cell])
        for cell, rows in queries_by_cell.items()
        if cell in members_by_cell
    )


def _knn_distance_bounds(members: pa.RecordBatch, k: int) -> np.ndarray:
    """Return each member's squared distance to its k-th neighbour in its cell and batch, or inf."""
    members_by_cell = _group_by_cell(np.arange(len(members)), members["cell"])
    neighbours = find_k_nearest(
        members, members, k, _match_queries_to_members(members_by_cell, members_by_cell)
    )["found"]
    bounds = np.full(len(members), np.inf)
    is_full = list_lengths(neighbours) == k
    bounds[is_full] = (
        neighbours.filter(is_full).flatten().field("squared").to_numpy()[k - 1 :: k]
    )
    return bounds


def _search_shard(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer the members, which must come first, then search each query's `cells`."""
    member_batches = []
    for batch in batches:
        n_members = batch["cells"].null_count
        member_batches.append(batch.slice(0, n_members))
        if n_members < batch.num_rows:
            break
    else:
        return
    members = pa.concat_batches(member_batches)
    member_batches = None
    members = members.sort_by("node")
    members_by_cell = _group_by_cell(np.arange(len(members)), members["cell"])
    for queries in rebatch(
        itertools.chain([batch.slice(n_members)], batches), SEEKERS_PER_STEP
    ):
        queries = queries.sort_by("node")
        candidate_blocks = _match_queries_to_members(
            _group_by_cell(*explode_lists(queries["cells"])), members_by_cell
        )
        results = find_k_nearest(
            queries, members, k, candidate_blocks, queries["bound"].to_numpy()
        )
        yield results.filter(list_lengths(results["found"]) > 0)


def _partition_by_shard(
    index: _Index, beam: int, k: int, max_shard_probes: int = JOURNEYS
) -> DataFrame:
    """Partition by shard and slice, sorting members (with `cell`) before queries (with `cells`)."""
    members = index.members
    centroids_bc = index.centres
    layout = _assign_shards(index)
    point_cols = _point_columns(members)
    n_slices = min(N_SLICES, _n_tiles(index))
    n_shards, first_shard, n_parts = layout
    layout_rows = pa.table(
        {"cell": np.arange(len(first_shard)), "first": first_shard, "n": n_parts}
    ).to_pylist()
    cell_shards = create_literal_df(
        members.sparkSession, layout_rows, "cell int, first int, n int"
    )

    def plan_probes(tile: pa.RecordBatch) -> pa.RecordBatch:
        probes = _group_probes_by_shard(
            _nearest_cells(tile, centroids_bc.value, beam), layout, max_shard_probes
        )
        columns = {name: tile[name] for name in point_cols}
        return pa.record_batch(
            columns | {"bound": _knn_distance_bounds(tile, k), "visits": probes}
        )

    sharded = members.join(broadcast(cell_shards), "cell").selectExpr(
        *point_cols, "cell", "int(first + pmod(xxhash64(node), n)) AS shard"
    )
    replicated_members = sharded.selectExpr(
        "*", f"explode(sequence(0, {n_slices - 1})) AS slice"
    )
    colocated = sharded.repartition(
        shuffle_partitions(members.sparkSession), "cell", "shard"
    )
    probe_fields = "bound double, visits array<struct<shard: int, cells: array<int>>>"
    schema = f"{members.select(point_cols).schema.toDDL()}, {probe_fields}"
    queries = _map_tiles(
        colocated.sortWithinPartitions("cell", "node"), plan_probes, schema
    ).selectExpr(
        *point_cols, "bound", f"pmod(hash(node), {n_slices}) AS slice", "inline(visits)"
    )
    sort_key = when(col("cells").isNull(), -1).otherwise(ticket("node", seed=1))
    return (
        replicated_members.unionByName(queries, allowMissingColumns=True)
        .repartitionById(n_shards * n_slices, col("shard") * n_slices + col("slice"))
        .sortWithinPartitions(sort_key)
        .drop("shard", "slice")
    )


def _search(index: _Index, beam: int, k: int, max_shard_probes: int) -> DataFrame:
    """Return (node, neighbour, squared, rank) for each point's top `k` in its `beam` nearest cells."""
    return (
        _partition_by_shard(index, beam, k, max_shard_probes)
        .mapInArrow(
            lambda batches: _search_shard(k, batches), _candidates_schema(index.members)
        )
        # A task emits at most one row per point, so map-side aggregation would not help.
        .repartition("node")
        .groupBy("node")
        .agg(F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias("found"))
        .selectExpr("node", "posexplode(found)")
        .selectExpr("node", "col.neighbour", "col.squared", "pos + 1 AS rank")
    )


def _find_neighbour_pairs(
    points: DataFrame, search_tile: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Search each tile and flatten the `find_k_nearest` results to (node, squared, neighbour)."""
    return _map_tiles(points, search_tile, _candidates_schema(points)).selectExpr(
        "node", "inline(found)"
    )


def _top_n_neighbours(pairs: DataFrame, n: int) -> DataFrame:
    return top_per_group(pairs, ["node"], ["squared", "neighbour"], n)


def _members_within_radius(
    index: _Index, sample_bc: PortableBroadcast, squared_radii: np.ndarray, k: int
) -> DataFrame:
    """Return a (node, cell) row for each member within a sampled node's radius.

    Each partition emits at most `k` rows per (node, cell).
    """
    n_cells = len(index.sizes)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(squared_radii), n_cells), np.int64)
        for tile in rebatch(batches, TILE_SIZE):
            query_matrix, member_matrix, _ = as_matrices(sample_bc.value, tile)
            in_radius = squared_distances(query_matrix, member_matrix) <= squared_radii[
                :, None
            ] + distance_tolerance(member_matrix)
            in_radius &= find_node_indices(sample_bc.value, tile)[:, None] != np.arange(
                len(tile)
            )
            rows, member_rows = in_radius.nonzero()
            np.add.at(counts, (rows, tile["cell"].to_numpy()[member_rows]), 1)
        rows, cells = np.repeat(
            counts.nonzero(), np.minimum(counts[counts > 0], k), axis=1
        )
        yield pa.record_batch(
            {"node": sample_bc.value["node"].take(rows), "cell": cells}
        )

    return index.members.mapInArrow(
        count_matches, f"node {_node_type(index.members)}, cell long"
    )


def _min_effort_for_recall(
    true_neighbours: DataFrame, effort_col: str, step: int, k: int, n_required: float
) -> int:
    """Return the lowest `effort_col` limit, a multiple of `step`, that finds `n_required` neighbours."""
    lowest_efforts = top_per_group(
        true_neighbours.selectExpr("node", f"{effort_col} AS effort"),
        ["node"],
        ["effort"],
        k,
    )
    required_efforts = np.sort(lowest_efforts.toArrow()["effort"].to_numpy())[
        : math.ceil(n_required)
    ]
    return step * math.ceil(required_efforts.max(initial=1) / step)


def nearest_neighbours(
    points: DataFrame,
    k: int,
    beam: int = 12,
    min_recall: float = 0.95,
    on_sphere: bool = False,
) -> Neighbours:
    """Find each point's `k` approximate nearest neighbours by Euclidean distance.

    Fewer are returned only if there are not enough points. The `squared` distances are exact. A
    neighbour counts toward recall if it is no farther than the true k-th neighbour. Set `on_sphere`
    if all points are unit vectors with non-negative weights.
    """
    spark = points.sparkSession
    # Every pass over the points is CPU-bound even on small inputs, so repartition to use all cores.
    repartitioned = points.select(_point_columns(points)).repartition(
        shuffle_partitions(spark), "node"
    )
    points, n_points = materialize_with_metrics(repartitioned, "count(*)")
    if n_points < 2:
        self_pairs = points.selectExpr(
            "node", "node AS neighbour", "0D AS squared", "1 AS rank"
        )
        return Neighbours(self_pairs.limit(0), beam, 1.0)
    sample = points.orderBy(xxhash64("node"), "node").limit(N_CHECKED + k).toArrow()
    sample_bc = PortableBroadcast(
        spark, pa.concat_batches(sample.sort_by("node").to_batches())
    )
    exact_pairs = _top_n_neighbours(
        _find_neighbour_pairs(
            points, lambda tile: find_k_nearest(sample_bc.value, tile, k)
        ),
        k,
    )
    radius_aggs = (F.max("squared") * (1 + 1e-9)).alias("reach"), count("*").alias("n")
    ground_truth, n_true = materialize_with_metrics(
        exact_pairs.groupBy("node").agg(*radius_aggs), "sum(n)"
    )

    index = _build_index(points, n_points, on_sphere)
    n_cells = len(index.sizes)
    n_shards = _assign_shards(index).n_shards
    max_shard_probes = JOURNEYS
    if beam < n_cells or max_shard_probes < n_shards:
        radius_by_node = {row.node: row.reach for row in ground_truth.collect()}
        squared_radii = np.array(
            [
                radius_by_node.get(node, 0)
                for node in sample_bc.value["node"].to_pylist()
            ]
        )
        ranked_cells = _find_probe_cells(
            spark.createDataFrame(sample), n_points, n_cells, on_sphere, index
        )
        true_neighbours = materialize(
            _members_within_radius(index, sample_bc, squared_radii, k).join(
                ranked_cells, ["node", "cell"]
            )
        )
        if max_shard_probes < n_shards:
            # Allocate half of the allowed recall loss to unprobed shards and the rest to the beam.
            max_shard_probes = _min_effort_for_recall(
                true_neighbours,
                "journey",
                max_shard_probes,
                k,
                (1 + min_recall) / 2 * n_true,
            )
        beam = _min_effort_for_recall(
            true_neighbours.filter(f"journey <= {max_shard_probes}"),
            "rank",
            beam,
            k,
            min_recall * n_true,
        )
        release(true_neighbours)
    while True:
        pairs, n_pairs = materialize_with_metrics(
            _search(index, beam, k, max_shard_probes), "count(*)"
        )
        n_hits = (
            pairs.join(broadcast(ground_truth), "node")
            .filter("squared <= reach")
            .count()
        )
        if n_hits >= min_recall * n_true or (
            beam >= n_cells and max_shard_probes >= n_shards
        ):
            break
        release(pairs)
        beam = 2 * beam
        max_shard_probes = 2 * max_shard_probes
    release(index.members, ground_truth)
    if n_pairs < n_points * min(k, n_points - 1):
        # Backfill from the recall sample for points whose probed cells held too few neighbours.
        underfilled = points.join(pairs.filter(col("rank") == k), "node", "left_anti")
        backfill_pairs = _find_neighbour_pairs(
            underfilled, lambda tile: find_k_nearest(tile, sample_bc.value, k)
        )
        candidates = backfill_pairs.unionByName(pairs.drop("rank"))
        pairs = _top_n_neighbours(
            candidates.groupBy("node", "neighbour").agg(
                F.min("squared").alias("squared")
            ),
            k,
        )
    return Neighbours(pairs, beam, n_hits / n_true if n_true else 1.0)
