"""Exact cosine similarity self-join, implemented as a metric range join on unit vectors.

Two unit vectors have cosine similarity at least ``t`` if and only if they are within ``r = sqrt(2 - 2 t)``.
Sampled pivots partition each group into Voronoi cells, and a point's ``home`` is the cell of its nearest pivot.
If a matching pair spans two cells, one point is within ``r / 2`` of their boundary and, by the triangle
inequality, at most ``r`` further from the other's pivot than from its own. A point is replicated only to the
cells where both conditions hold (its ``visits``). Pairs replicated to each other's cells are counted only in
the lower-numbered cell, so cells can be joined independently.

By the same inequality, all points within ``r / 2`` of a pivot (its core) match without being compared. A dense
near-duplicate cluster gets a pivot and so needs no pairwise work. Large cells are split into tiles of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.llm.arrays import to_list_array, lengths_to_offsets
from bankspark.llm.frames import broadcast_if_small, stored
from bankspark.llm.vectors import to_matrix
from bankspark.operators.components import merge_roots
from bankspark.operators.joins import union_all
from bankspark.session import get_shuffle_partitions

# Target points per cell. At this size, comparing a replica against the cell costs about as much as shuffling it.
CELL_POINTS = 4096

# Approximate number of vector elements per cell-assignment bucket and per side of a tile.
BAND_VALUES = 2**22

# A task joins one full tile, or several smaller tiles totaling about this many probe bands.
BANDS_PER_TASK = 4

# Bounds on the pivots per group. Once the maximum is reached, cells grow and are tiled.
FEWEST_PIVOTS, MOST_PIVOTS = 4, 4096

# Tiles are joined in multiple passes, so only about this many replicas of each point are on disk at a time.
REPLICAS_PER_PASS = 3

# Points per side in one batch of pairwise comparisons.
STRIDE = 1024

CORE, RIM, GUEST = range(3)

# Prevents rounding error from dropping a required replica or wrongly assigning a point to the core.
_TOLERANCE = 1e-6

_CELL_KEYS = ["group", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "home_band", "probe_band"]
_LINKS_SCHEMA = "point bigint, links bigint, root bigint"


def range_join(points: DataFrame, threshold: float) -> DataFrame:
    """Match distinct ``point, label, vector, weight`` rows with equal labels and cosine similarity >= ``threshold``.

    Vectors must be finite and nonzero; vectors of different dimensions never match. Pairs are not enumerated.
    Returns ``point, links, root`` rows: a point's ``links`` sum to the total weight of its matches, and the
    point-to-root edges give the same connected components as the full set of pairs.
    """
    placed = stored(_placed(points, radius=math.sqrt(2 - 2 * threshold)))
    cells = stored(_summarize_cells(placed))
    replication_factor = expr(
        "sum(homes * probe_bands + probes * home_bands - rims) / sum(homes)"
    )
    num_tasks = expr(
        f"sum(greatest(homes / band_rows, 1 / {BANDS_PER_TASK}) * probes / band_rows)"
    )
    num_cells, replication_factor, num_tasks = cells.agg(
        count("*"), zero_if_null(replication_factor), zero_if_null(num_tasks)
    ).first()
    cells = broadcast_if_small(cells, num_cells)

    num_passes = max(1, math.ceil(replication_factor / REPLICAS_PER_PASS))
    # An explicit partition count stops Spark from coalescing tiles based on their small input size.
    num_partitions = max(
        get_shuffle_partitions(points.sparkSession), math.ceil(num_tasks / num_passes)
    )
    tiled = _tiled(placed, cells)
    results = [_link_core_points(placed, cells)]
    for pass_index in range(num_passes):
        tiles = (
            tiled.filter(pmod(xxhash64(*_TILE_KEYS), num_passes) == pass_index)
            .repartition(num_partitions, *_TILE_KEYS)
            .groupBy(_TILE_KEYS)
        )
        results.append(
            stored(
                tiles.applyInArrow(
                    lambda tile: _join_tile(tile, threshold), _LINKS_SCHEMA
                )
            )
        )
    return union_all(results)


def _placed(points: DataFrame, radius: float) -> DataFrame:
    """Assign each point its ``home`` cell, ``role`` and replica cells (``visits``), dropping single-point groups."""
    points = points.select(
        "point", "label", "vector", "weight", size("vector").alias("size")
    )
    group_columns = {
        "lots": ceil(col("count") * col("size") / BAND_VALUES),
        "group": monotonically_increasing_id(),
    }
    groups = stored(
        points.groupBy("label", "size")
        .count()
        .filter("count > 1")
        .withColumns(group_columns)
    )
    points = points.join(groups, ["label", "size"])

    pivots = stored(_sample_pivots(points, radius))
    pivots = pivots.select(
        "group",
        explode(sequence(lit(0), col("lots") - 1)).alias("lot"),
        "slot",
        "vector",
    )
    bucketed = points.select(
        "group",
        pmod(xxhash64("point"), col("lots")).alias("lot"),
        "point",
        "weight",
        "vector",
    )
    schema = f"{bucketed.drop('lot').schema.toNullable().toDDL()}, home long, role long, visits array<long>"
    cogrouped = bucketed.groupBy("group", "lot").cogroup(pivots.groupBy("group", "lot"))
    return cogrouped.applyInArrow(
        lambda bucket, pivot_table: _assign_cells(bucket, pivot_table, radius), schema
    )


def _sample_pivots(points: DataFrame, radius: float) -> DataFrame:
    """Sample up to ``MOST_PIVOTS`` vectors per group by hash."""
    vector_hash = xxhash64("vector")
    target_count = ceil(col("count") / CELL_POINTS)
    slot = pmod(
        vector_hash, least(greatest(target_count, lit(FEWEST_PIVOTS)), lit(MOST_PIVOTS))
    ).alias("slot")
    candidates = points.groupBy("group", "lots", slot).agg(
        min_by("vector", vector_hash).alias("vector")
    )
    return candidates.groupBy("group").applyInArrow(
        lambda group: _prune_close_pivots(group, radius), candidates.schema.toNullable()
    )


def _summarize_cells(placed: DataFrame) -> DataFrame:
    """Compute each cell's core weight and root, and the row and band counts of its home and probe (non-core) sides."""
    role = col("role")
    aggregates = alias_columns(
        homes=count_if(role != GUEST),
        rims=count_if(role == RIM),
        probes=count_if(role != CORE),
        band_rows=ceil(BAND_VALUES / F.max(size("vector"))),
        core_weight=F.sum(when(role == CORE, col("weight"))),
        core_root=F.min(when(role == CORE, col("point"))),
    )
    band_counts = {
        f"{side}_bands": ceil(col(f"{side}s") / col("band_rows"))
        for side in ("home", "probe")
    }
    return (
        _explode_cell_memberships(placed)
        .groupBy(_CELL_KEYS)
        .agg(*aggregates)
        .withColumns(band_counts)
    )


def _explode_cell_memberships(placed: DataFrame) -> DataFrame:
    """Explode each point to one row per home or replica ``cell``. Only the home row keeps ``visits``."""
    members = placed.select("*", explode(concat(array("home"), "visits")).alias("cell"))
    is_home_cell = col("cell") == col("home")
    role = when(is_home_cell, col("role")).otherwise(GUEST)
    visits = when(is_home_cell, col("visits"))
    return members.withColumns({"role": role, "visits": visits})


def _link_core_points(placed: DataFrame, cells: DataFrame) -> DataFrame:
    core_points = (
        placed.filter(col("role") == CORE)
        .withColumnRenamed("home", "cell")
        .join(cells, _CELL_KEYS)
    )
    return core_points.selectExpr(
        "point", "core_weight - weight AS links", "core_root AS root"
    ).filter("links > 0")


def _tiled(placed: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each cell member once to every tile that includes its home band or probe band."""

    def assign_band(side: str, excluded_role: int) -> Column:
        return when(
            col("role") != excluded_role, pmod(F.hash("point"), col(f"{side}_bands"))
        )

    def list_bands(side: str, own_band_col: str) -> Column:
        has_tiles = isnotnull(own_band_col) & (col(f"{side}_bands") > 0)
        return when(has_tiles, sequence(lit(0), col(f"{side}_bands") - 1)).otherwise(
            array()
        )

    def make_tile_key(home: Column | str, probe: Column | str) -> Column:
        return struct(*alias_columns(home_band=home, probe_band=probe))

    home_tiles = transform(
        list_bands("probe", "own_home"), lambda band: make_tile_key("own_home", band)
    )
    probe_tiles = transform(
        list_bands("home", "own_probe"), lambda band: make_tile_key(band, "own_probe")
    )
    side_flags = {
        f"is_{side}": col(f"own_{side}").eqNullSafe(col(f"{side}_band"))
        for side in ("home", "probe")
    }
    return (
        _explode_cell_memberships(placed)
        .join(cells, _CELL_KEYS)
        .withColumns(
            {
                "own_home": assign_band("home", GUEST),
                "own_probe": assign_band("probe", CORE),
            }
        )
        .select("*", inline(array_union(home_tiles, probe_tiles)))
        .select(
            *_TILE_KEYS,
            "point",
            "weight",
            "vector",
            "role",
            "home",
            "visits",
            *alias_columns(**side_flags),
        )
    )


def _rescale_vectors(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring; return the matrix and norms."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors)
    return matrix / norms[:, None]


def _pairwise_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * first @ second.T))


def _prune_close_pivots(candidates: pa.Table, radius: float) -> pa.Table:
    """Drop pivots within ``radius`` of an earlier retained pivot, since the two would split a dense cluster."""
    candidates = candidates.sort_by("slot")
    pivots = _normalize_vectors(candidates["vector"])
    keep_mask = np.ones(len(candidates), bool)
    for index, pivot in enumerate(pivots):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= (
                np.linalg.norm(pivots[index + 1 :] - pivot, axis=1) > radius
            )
    return candidates.filter(keep_mask)


def _batch_indices(values: np.ndarray) -> list[np.ndarray]:
    return [values[start : start + STRIDE] for start in range(0, len(values), STRIDE)]


def _assign_cells(points: pa.Table, pivot_table: pa.Table, radius: float) -> pa.Table:
    pivots = _normalize_vectors(pivot_table.sort_by("slot")["vector"])
    pivot_distances = _pairwise_distances(pivots, pivots)
    cells = np.arange(len(pivots))
    batch_results = []
    for unit_vectors in _batch_indices(_normalize_vectors(points["vector"])):
        distances = _pairwise_distances(unit_vectors, pivots)
        home = distances.argmin(axis=1)
        home_distance = distances.min(axis=1, keepdims=True)
        in_range = distances - home_distance <= radius + _TOLERANCE
        near_boundary = (
            distances**2 - home_distance**2
            <= radius * pivot_distances[home] + _TOLERANCE
        )
        visits = in_range & near_boundary & (cells != home[:, None])
        role = np.where(home_distance[:, 0] <= radius / 2 - _TOLERANCE, CORE, RIM)
        batch_results.append((home, role, visits.sum(axis=1), visits.nonzero()[1]))
    home, role, replica_counts, replica_cells = map(np.concatenate, zip(*batch_results))
    points = points.drop_columns("lot")
    columns = [
        *points.columns,
        home,
        role,
        to_list_array(replica_cells, lengths_to_offsets(replica_counts)),
    ]
    return pa.table(columns, [*points.column_names, "home", "role", "visits"])


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each home point with the probes sorted after it, using float32 only as a conservative prefilter."""
    tile = tile.sort_by([("role", "ascending"), ("point", "ascending")])
    ids, weights, home_cells = (
        tile[column].to_numpy() for column in ("point", "weight", "home")
    )
    cell = tile["cell"][0].as_py()
    visits = tile["visits"].combine_chunks()
    home_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_home", "is_probe")
    )
    vectors, norms = _rescale_vectors(tile["vector"])
    unit_vectors_f32 = (vectors / norms[:, None]).astype(np.float32)
    prefilter_threshold = threshold - (vectors.shape[1] + 4) * 2.0**-23

    match_weights = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probe_batch in _batch_indices(probe_indices):
        for home_batch in _batch_indices(home_indices[home_indices < probe_batch[-1]]):
            is_candidate = (
                unit_vectors_f32[home_batch] @ unit_vectors_f32[probe_batch].T
                >= prefilter_threshold
            )
            if home_batch[-1] >= probe_batch[0]:
                is_candidate &= home_batch[:, None] < probe_batch
            if is_candidate.any():
                left = home_batch[is_candidate.any(axis=1)]
                right = probe_batch[is_candidate.any(axis=0)]
                similarities = (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                )
                is_match = (similarities >= threshold) & (left[:, None] < right)
                is_match &= ~_shares_lower_cell(
                    cell, visits.take(left), home_cells[right]
                )
                match_weights[left] += is_match @ weights[right]
                match_weights[right] += weights[left] @ is_match
                roots = _union_linked_sets(roots, left, right, is_match)
    return pa.table({"point": ids, "links": match_weights, "root": ids[roots]}).filter(
        match_weights > 0
    )


def _shares_lower_cell(
    cell: int, visits: pa.Array, probe_home_cells: np.ndarray
) -> np.ndarray:
    """Flag (home, probe) pairs whose home point is also replicated to the probe's lower-numbered home cell."""
    is_replicated = np.zeros((len(visits), cell + 1), bool)
    is_replicated[
        visits.value_parent_indices().to_numpy(),
        np.minimum(visits.flatten().to_numpy(), cell),
    ] = True
    return is_replicated[:, np.minimum(probe_home_cells, cell)] & (
        probe_home_cells < cell
    )


def _union_linked_sets(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, is_match: np.ndarray
) -> np.ndarray:
    """Union each point with one match from another set per iteration, to avoid enumerating a dense block's pairs."""
    while (unmerged := is_match & (roots[left][:, None] != roots[right])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        sources = np.concatenate(
            [left[row_mask], left[unmerged.argmax(axis=0)[column_mask]]]
        )
        roots = merge_roots(
            roots,
            sources,
            np.concatenate(
                [right[unmerged.argmax(axis=1)[row_mask]], right[column_mask]]
            ),
        )
    return roots
