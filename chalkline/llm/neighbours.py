"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Query and data vectors are assigned to the cell of their nearest pivot. The data vectors closest to each pivot are
*reference vectors*: a query's k-th best score among them is a lower bound on its true k-th best score. Since
``|q - s|^2 = |q|^2 + |s|^2 - 2 dot(q, s)``, this limits the distance to any candidate of a given norm, so per-cell
statistics can prune the vectors that no query in the cell needs. The remaining vectors are replicated to the cell's
group, and each group is processed in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from chalkline.llm.frames import settle
from chalkline.operators.columns import create_empty_df
from chalkline.operators.survivors import deduplicate_by_order, top_n_per_key

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_MAX_SCORE = (1 << 63) - 1
# Bounds are computed in floating point, so they are widened by this fraction of the squared magnitudes involved.
_ROUNDING_TOLERANCE = 1e-10


def quantise(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    all_finite = F.forall(
        embedding,
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(
    vectors: pa.Array | Sequence[Sequence[int]], dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    vectors = (
        vectors
        if isinstance(vectors, pa.Array)
        else pa.array(vectors, pa.list_(pa.int64()))
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        _squared_norms(left)[:, None]
        + _squared_norms(right)
        - 2 * _inner_products(left, right),
        0,
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return settle(deduplicate_by_order(valid_df, ["vec_id"], ["vector"]))


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def find_nearest_pivot(values: pa.Array) -> pa.Array:
        sq_dists = _squared_distances(_to_padded_matrix(values), pivots)
        return pa.StructArray.from_arrays(
            [sq_dists.argmin(axis=1), sq_dists.min(axis=1) ** 0.5], ["cell", "radius"]
        )

    assignment = F.arrow_udf(find_nearest_pivot, "cell long, radius double")("vector")
    return vectors.select("*", F.inline(F.array(assignment)))


def _pruning_bound(ref_vectors: np.ndarray, rank: int) -> Column:
    """Compute ``|q|^2 - 2 * threshold``, where the threshold is the query's ``rank``-th best reference score."""

    def compute_bound(values: pa.Array) -> pa.Array:
        queries = _to_padded_matrix(values)
        if len(ref_vectors) < rank:
            return pa.array(np.full(len(queries), np.inf))
        blocks = np.array_split(queries, len(queries) // 1024 + 1)
        thresholds = np.concatenate(
            [
                np.partition(_inner_products(block, ref_vectors), -rank)[:, -rank]
                for block in blocks
            ]
        )
        thresholds[np.abs(thresholds) > _MAX_SCORE / 2] = -np.inf
        return pa.array(
            _squared_norms(queries)
            - 2 * thresholds
            + _ROUNDING_TOLERANCE
            * (_squared_norms(queries) + _squared_norms(ref_vectors).max())
        )

    return F.arrow_udf(compute_bound, "double")("vector")


def _group_cells(
    cells: list[Row], pivot_sq_dists: np.ndarray, size: int
) -> list[list[Row]]:
    """Merge neighbouring cells into groups of at most ``size`` queries. An oversized cell forms its own group."""
    groups = []
    ungrouped = sorted(cells, key=lambda cell: (cell.n_queries, cell.cell))
    while ungrouped:
        group = [ungrouped.pop()]
        free_capacity = size - group[0].n_queries
        for cell in sorted(
            ungrouped, key=lambda cell: pivot_sq_dists[group[0].cell, cell.cell]
        ):
            if (free_capacity := free_capacity - cell.n_queries) < 0:
                break
            group.append(cell)
            ungrouped.remove(cell)
        groups.append(group)
    return groups


def _candidate_groups(
    groups: list[list[Row]], pivots: np.ndarray, pivot_sq_dists: np.ndarray
) -> Column:
    """Return the ids of the groups in which the row's vector could be in some query's top k."""
    cells = [cell for group in groups for cell in group]
    cell_ids, radii, bounds = (
        np.array([cell[name] for cell in cells]) for name in ("cell", "radius", "reach")
    )
    group_starts = np.cumsum([0, *map(len, groups)])[:-1]

    def find_groups(values: pa.Array) -> pa.Array:
        vectors = _to_padded_matrix(values)
        sq_dists = _squared_distances(vectors, pivots)
        sq_norms = _squared_norms(vectors)[:, None]
        nearest = sq_dists.argmin(axis=1)
        cell_sq_dists = sq_dists[:, cell_ids]
        error = _ROUNDING_TOLERANCE * (
            sq_norms
            + _squared_norms(pivots)[nearest, None]
            + _squared_norms(pivots)[cell_ids]
            + radii**2
        )
        # A cell's queries lie in a ball around its pivot, and on its side of the bisecting plane with any other pivot.
        ball_dist = np.sqrt(cell_sq_dists) - radii - 2 * np.sqrt(error)
        gap = cell_sq_dists - sq_dists.min(axis=1, keepdims=True) - error
        plane_dist = gap / (
            2 * np.sqrt(np.maximum(pivot_sq_dists[nearest][:, cell_ids] + error, 1))
        )
        within_bound = (
            np.maximum(ball_dist, plane_dist).clip(0) ** 2 <= bounds + sq_norms + error
        )
        is_candidate = np.logical_or.reduceat(within_bound, group_starts, axis=1)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_candidate.sum(axis=1))),
            np.nonzero(is_candidate)[1],
        )

    return F.arrow_udf(find_groups, "array<long>")("vector")


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return the top ``k`` matches for each query in a tile, breaking ties by smaller id."""
    data = data.sort_by("vec_id")
    left, right = (
        _to_padded_matrix(table["vector"].combine_chunks(), np.int64)
        for table in (queries, data)
    )
    if (
        _squared_norms(left).max(initial=0) * _squared_norms(right).max(initial=0)
        < 2.0**104
    ):
        scores = _inner_products(left.astype(float), right.astype(float)).astype(
            np.int64
        )
    else:
        exact_scores = _inner_products(left.astype(object), right.astype(object))
        scores = exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = data["vec_id"].to_numpy()
    sentinel = -_MAX_SCORE - 1
    if exclude_own:
        scores[query_ids[:, None] == vec_ids] = sentinel
    rows = np.arange(len(query_ids))
    matches = [np.empty((3, 0), np.int64)]
    for _ in range(min(k, len(vec_ids))):
        best = scores.argmax(axis=1)
        matches.append(np.stack([query_ids, vec_ids[best], scores[rows, best]]))
        scores[rows, best] = sentinel
    matches = np.concatenate(matches, axis=1)
    return pa.table(
        list(matches[:, matches[2] != sentinel]), ["query_id", "vec_id", "score"]
    )


def partition_vectors(
    queries: DataFrame, data: DataFrame, rank: int, pivots: int, size: int
) -> tuple[DataFrame, ...]:
    """Assign each query to a ``group``, and replicate each data row to every group that may need it.

    The data collected to the driver is bounded: ``pivots`` pivot vectors, ``rank`` reference vectors per pivot, and
    one row of statistics per cell.
    """
    pivot_rows = (
        data.select("vector")
        .orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(pivots)
        .collect()
    )
    centres = np.unique(
        _to_padded_matrix([row.vector or [0] for row in pivot_rows]), axis=0
    )
    pivot_sq_dists = _squared_distances(centres, centres)
    ref_vectors = top_n_per_key(
        _assign_cells(data, centres), ["cell"], ["radius", "vec_id"], rank, "place"
    ).select("vector")
    bound = _pruning_bound(
        _to_padded_matrix([row.vector for row in ref_vectors.collect()]), rank
    )

    queries = settle(_assign_cells(queries, centres).withColumn("reach", bound))
    cell_stats = queries.groupBy("cell").agg(
        F.count("*").alias("n_queries"),
        F.max("radius").alias("radius"),
        F.max("reach").alias("reach"),
    )
    groups = _group_cells(cell_stats.collect(), pivot_sq_dists, size)
    cell_to_group = {
        cell.cell: group_id for group_id, group in enumerate(groups) for cell in group
    }
    routed_df = settle(
        data.withColumn("groups", _candidate_groups(groups, centres, pivot_sq_dists))
    )
    return (
        queries.select(
            "vec_id", "vector", _lookup_by_index(cell_to_group, "cell").alias("group")
        ),
        routed_df.select("vec_id", "vector", F.explode("groups").alias("group")),
    )


def _lookup_by_index(mapping: dict[int, int], key_col: str) -> Column:
    """Look up a column of small integers, such as cell or group ids, in ``mapping``. Gaps in the keys map to 1."""
    literals = ", ".join(
        f"{mapping.get(index, 1)}L" for index in range(max(mapping, default=0) + 1)
    )
    return F.expr(f"array({literals})[int(`{key_col}`)]")


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = True,
    pivots: int = 256,
    tile_queries: int = 1024,
    tile_vectors: int = 4096,
) -> DataFrame:
    """Return the ``k`` data rows with the highest inner product for each query, or all rows if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``, which saturates at the limits of a long.
    Ties are broken by smaller id. With ``exclude_own``, a query never matches the row with the same id. The other
    parameters tune performance and don't affect the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _get_valid_vectors(queries)
    data = _get_valid_vectors(data)
    if queries.isEmpty() or data.isEmpty():
        return create_empty_df(data.sparkSession, _RESULT_SCHEMA)
    queries, replicas = partition_vectors(
        queries, data, k + exclude_own, pivots, tile_queries
    )

    def count_blocks(df: DataFrame, size: int) -> Column:
        return _lookup_by_index(
            {
                group: -(-n // size)
                for group, n in df.groupBy("group").count().collect()
            },
            "group",
        )

    n_blocks = {
        "query_block": count_blocks(queries, tile_queries),
        "data_block": count_blocks(replicas, tile_vectors),
    }

    def group_by_tile(df: DataFrame, hash_col: str, explode_col: str) -> GroupedData:
        hashed_df = df.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id", F.lit(hash_col)), n_blocks[hash_col])
        )
        return hashed_df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), n_blocks[explode_col] - 1))
        ).groupBy("group", *n_blocks)

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        return _compute_tile_top_k(query_table, data_table, k, exclude_own)

    tiles = group_by_tile(queries, "query_block", "data_block").cogroup(
        group_by_tile(replicas, "data_block", "query_block")
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
