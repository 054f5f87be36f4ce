"""Exact k-nearest-neighbour search without an all-pairs comparison.

The space is recursively partitioned at quantiles into cells of bounded size. Each point first
searches its own cell to get an upper bound on its search radius, then searches only the other
cells within that radius. The split points affect performance but never the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.skew import SALT, HotKeys
from cartlake.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_FAN_OUT = 8
_BROADCAST_CELLS = 50_000
_BLOCK_ROWS = 128
# Pads the search radius to cover floating-point error in distances.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9
# Per-dimension upper bound on the relative rounding error of a distance computed via dot products.
_DOT_PRODUCT_TOLERANCE = 1e-14


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 4096) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each point by Euclidean distance, excluding itself.

    ``points`` must have a unique integer ``id`` and a ``vector`` of doubles. The result contains
    the full input rows as ``point`` and ``neighbour`` structs, their ``distance`` and a 1-based
    ``rank``. Ties are broken by ascending id.
    """
    if cell_size <= k:
        raise ValueError("cell_size must exceed k")
    # Materialize the root cell with the rows so that joining on it remains a hash join.
    all_points = materialize(points.selectExpr("struct(*) AS point", "'' AS root"))
    # Among duplicate vectors, only the k + 1 lowest ids can be nearest neighbours. Spark applies
    # this rank filter in each task before the shuffle, so large duplicate groups cause no skew.
    vector_window = Window.partitionBy("vector").orderBy("id")
    candidates = (
        all_points.select("*", "point.vector", "point.id")
        .withColumn("copy", F.row_number().over(vector_window))
        .filter(F.col("copy") <= k + 1)
        .selectExpr("point", "root AS cell")
    )
    cells, levels = _partition_points(candidates, cell_size)

    own_cell_queries = _route_queries(
        all_points.withColumn("radius", F.lit(0.0)), levels
    )
    matches = _search_cells(
        own_cell_queries.withColumn("radius", F.lit(math.inf)), cells, k
    )
    if not levels:
        return matches

    matches = materialize(matches)
    kth_distances = matches.filter(F.col("rank") == k).selectExpr(
        "point.id", "distance"
    )
    bounded = own_cell_queries.join(
        kth_distances, F.col("point.id") == F.col("id"), "left"
    ).select(
        "point",
        "root",
        F.col("cell").alias("home"),
        (F.coalesce("distance", "reach") * _RADIUS_TOLERANCE_FACTOR).alias("radius"),
    )
    cross_cell_queries = materialize(
        _route_queries(bounded, levels).filter("cell != home")
    )
    distance_window = Window.partitionBy("point.id").orderBy("distance", "neighbour.id")
    return (
        matches.unionByName(_search_cells(cross_cell_queries, cells, k))
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
    )


def _partition_points(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized cells along their widest axis until none exceeds ``cell_size``.

    Returns the points with their ``cell`` (a path of child indices) and the splits for each level.
    """
    cells, levels = materialize(points), []
    while (
        not cells.groupBy("cell").count().filter(F.col("count") > cell_size).isEmpty()
    ):
        # A level has at most _FAN_OUT ** depth cells. Above the broadcast threshold, there are
        # enough cells for a shuffle join to be balanced.
        hint = (
            F.broadcast
            if _FAN_OUT ** len(levels) <= _BROADCAST_CELLS
            else lambda df: df
        )
        oversized_cells = (
            cells.selectExpr("cell", "posexplode(point.vector) AS (axis, x)")
            .groupBy("cell", "axis")
            .agg(F.expr("count(*) AS members"), F.expr("max(x) - min(x) AS extent"))
            .filter(F.col("members") > cell_size)
            .groupBy("cell")
            .agg(
                F.expr("max_by(axis, extent) AS axis"),
                F.expr("sqrt(sum(extent * extent)) AS diagonal"),
            )
        )
        quantiles = [step / _FAN_OUT for step in range(1, _FAN_OUT)]
        splits = (
            cells.join(hint(oversized_cells), "cell")
            .groupBy("cell", "axis", "diagonal")
            .agg(
                F.percentile_approx(F.expr("point.vector[axis]"), quantiles, 200).alias(
                    "cuts"
                )
            )
        )
        levels.append(hint(materialize(splits)))
        cells = materialize(
            _descend(cells, levels[-1], F.lit(0.0)).select("point", "cell")
        )
    return cells, levels


def _route_queries(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Replicate each query to every cell within its ``radius``.

    ``reach`` is the diagonal of the parent cell. The parent contains more than k points, so this
    bounds the search radius even when the cell itself is nearly empty.
    """
    routed = queries.withColumns({"cell": F.col("root"), "reach": F.lit(math.inf)})
    for splits in levels:
        routed = _descend(routed, splits, F.col("radius"))
        routed = routed.withColumn("reach", F.coalesce("diagonal", "reach")).drop(
            "diagonal"
        )
    return routed


def _descend(rows: DataFrame, splits: DataFrame, radius: Column) -> DataFrame:
    """Assign rows in split cells to every child within ``radius``; other rows keep their cell."""
    x = F.expr("point.vector[axis]")
    children = F.when(
        F.col("cuts").isNotNull(), F.sequence(_child_index("low"), _child_index("high"))
    )
    return (
        rows.join(splits, "cell", "left")
        .withColumns({"low": x - radius, "high": x + radius})
        .withColumn("child", F.explode_outer(children))
        .withColumn("cell", F.concat_ws("/", "cell", "child"))
        .drop("axis", "cuts", "low", "high", "child")
    )


def _child_index(x: str) -> Column:
    """Return the child cell index for column ``x``. A repeated split value gets its own child."""
    # Unrolled per split point, because Spark has no codegen for higher-order array functions.
    terms = [
        f"if(cuts[{n}] < {x}, 2, int(cuts[{n}] <=> {x}))" for n in range(_FAN_OUT - 1)
    ]
    return F.expr(f"({' + '.join(terms)}) div 2")


def _search_cells(queries: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest points in its ``cell`` and ``radius``, salting hot cells."""
    hot_keys = HotKeys.of(queries, "cell")
    projected = queries.select("point", "cell", "radius")
    query_groups = hot_keys.spread(projected, "point.id").groupBy("cell", SALT)
    candidate_groups = hot_keys.replicate(cells.toDF("neighbour", "cell")).groupBy(
        "cell", SALT
    )
    schema = (
        StructType()
        .add("point", queries.schema["point"].dataType)
        .add("neighbour", cells.schema["point"].dataType)
        .add("distance", "double")
        .add("rank", "integer")
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        partial(_local_knn, k=k), schema
    )


def _local_knn(queries: pa.Table, candidates: pa.Table, *, k: int) -> pa.Table:
    query_ids, query_vectors = _unpack_points(queries["point"])
    candidate_ids, candidate_vectors = _unpack_points(candidates["neighbour"])
    radii = queries["radius"].to_numpy()
    empty = np.empty(0, np.int64)
    matches = [(empty, empty, np.empty(0), empty)]
    # Request one extra candidate because a query may match itself.
    for query_idx, candidate_idx in _candidate_pairs(
        query_vectors, candidate_vectors, radii, k + 1
    ):
        sq_dists = _squared_norms(
            query_vectors[query_idx] - candidate_vectors[candidate_idx]
        )
        is_valid = np.isfinite(sq_dists) & (
            query_ids[query_idx] != candidate_ids[candidate_idx]
        )
        order = np.lexsort((candidate_ids[candidate_idx], sq_dists, query_idx))
        order = order[(is_valid & (sq_dists <= radii[query_idx] ** 2))[order]]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < k]
        matches.append(
            (query_idx[top_k], candidate_idx[top_k], sq_dists[top_k], ranks[ranks < k])
        )
    query_idx, candidate_idx, sq_dists, ranks = map(
        np.concatenate, zip(*matches, strict=True)
    )
    return pa.table(
        {
            "point": queries["point"].take(query_idx),
            "neighbour": candidates["neighbour"].take(candidate_idx),
            "distance": np.sqrt(sq_dists),
            "rank": pa.array(ranks + 1, pa.int32()),
        }
    )


def _candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs covering each query's ``k`` nearest candidates in its radius.

    One matrix product gives lower bounds on all squared distances in a block. A pair is pruned
    only if its lower bound exceeds the radius or the exact distances to ``k`` other candidates.
    """
    if not len(queries) or not len(candidates):
        return
    k = min(k, len(candidates))
    centre = np.median(candidates, axis=0)
    shrink_factor = 1 - _DOT_PRODUCT_TOLERANCE * candidates.shape[1]
    q, c = queries - centre, candidates - centre
    left = np.c_[q, _squared_norms(q) * shrink_factor, np.ones(len(q))]
    right = np.c_[-2 * c, np.ones(len(c)), _squared_norms(c) * shrink_factor].T
    for start in range(0, len(queries), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        lower_bounds = left[block] @ right
        # An overflowed product is not a valid bound, so fall back to 0.
        lower_bounds[~np.isfinite(lower_bounds)] = 0
        approx_top_k = np.argpartition(lower_bounds, k - 1, axis=1)[:, :k]
        upper_bounds = _squared_norms(
            queries[block, None] - candidates[approx_top_k]
        ).max(axis=1)
        query_idx, candidate_idx = np.nonzero(
            lower_bounds <= np.fmin(upper_bounds, radii[block] ** 2)[:, None]
        )
        yield start + query_idx, candidate_idx


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _unpack_points(points: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    coordinates = pc.list_flatten(pc.struct_field(points, "vector")).to_numpy()
    vectors = coordinates.reshape(len(points), -1 if len(points) else 0)
    return pc.struct_field(points, "id").to_numpy(), vectors
