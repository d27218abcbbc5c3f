from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm.neighbours import (
    quantise,
    partition_vectors,
    find_top_inner_products,
)
from chalkline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.support import assert_matches_corpus_sql, make_df
from tests.support import collect_rows


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, vector array<long>")


def brute_force_knn(queries: dict, data: dict, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in data.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return neighbours


def make_clustered_vectors(count: int, norm_spread: float) -> dict[int, list[int]]:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, 8))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[np.arange(count) % 12] * rng.lognormal(
        0, norm_spread, (count, 1)
    ) + rng.normal(0, 3, (count, 8))
    return dict(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize("norm_spread", [0, 0.5])
def test_clustered_vectors_with_many_duplicates_match_brute_force(spark, norm_spread):
    data = make_clustered_vectors(600, norm_spread)
    data |= dict.fromkeys(range(600, 900), data[0])
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 7 == 0}

    input_dfs = make_vectors_df(spark, queries.items()), make_vectors_df(
        spark, data.items()
    )
    neighbours_df = find_top_inner_products(
        *input_dfs, k=5, pivots=30, tile_queries=16, tile_vectors=64
    )

    assert collect_rows(neighbours_df) == brute_force_knn(queries, data, 5)


def test_partitioning_replicates_vectors_only_to_nearby_groups(spark):
    vectors_df = make_vectors_df(spark, make_clustered_vectors(1200, 0).items())
    queries_df, replicated_df = partition_vectors(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, rank=6, pivots=48, size=20
    )
    assert queries_df.select("group").distinct().count() >= 12
    assert replicated_df.count() < 3 * 1200


def test_handles_edge_case_rows_large_scores_and_conflicting_columns(spark):
    valid_vectors = {
        -5: [3, -4],
        0: [],
        1: [0, 0],
        2: [1],
        3: [2, 1, 7],
        4: [3_000_000_001, 1],
        5: [3_000_000_001, 2],
    }
    rows = [
        *valid_vectors.items(),
        (2, [1]),
        (2, [9, 9]),
        (6, None),
        (7, [1, None]),
        (None, [5, 5]),
    ]
    vectors_df = make_vectors_df(spark, rows).withColumns(
        dict.fromkeys(["cell", "group", "score", "_rank"], F.lit("mine"))
    )
    assert collect_rows(
        find_top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_knn(valid_vectors, valid_vectors, 9)


@pytest.mark.parametrize(("rows", "expected"), [([], []), ([(1, [2])], [(1, 1, 1, 4)])])
def test_handles_empty_and_single_row_input(spark, rows, expected):
    vectors_df = make_vectors_df(spark, rows)
    assert collect_rows(find_top_inner_products(vectors_df, vectors_df, 5)) == []
    assert (
        collect_rows(
            find_top_inner_products(vectors_df, vectors_df, 5, exclude_own=False)
        )
        == expected
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = enumerate([[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None])
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    assert [
        vector for _, vector in collect_rows(df, "vec_id", quantise("embedding", 256))
    ] == [[128, -1], *[None] * 4]


def test_nearest_embeddings_matches_sql(spark, large):
    assert_matches_corpus_sql(
        nearest_embeddings(spark, large), large, NEAREST_EMBEDDINGS_SQL
    )
