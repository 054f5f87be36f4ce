"""Tests for exact top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries, topk
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import assert_matches_named_query

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(vectors, query_ids, k, metric):
    def score(query_id, candidate_id):
        pairs = zip(vectors[query_id], vectors[candidate_id], strict=True)
        return sum(
            -((x - y) ** 2) if metric == "euclidean" else x * y for x, y in pairs
        )

    candidate_ids = range(len(vectors))
    ranked = {
        q: sorted((-score(q, c), c) for c in candidate_ids if c != q) for q in query_ids
    }
    return [
        (q, n + 1, c, -neg_score)
        for q in ranked
        for n, (neg_score, c) in enumerate(ranked[q][:k])
    ]


def test_finer_segments_give_tighter_lower_bounds():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 200, 37))
    bounds = [
        np.sum(
            (topk.segment_statistics(a, n) - topk.segment_statistics(b, n)) ** 2, axis=1
        )
        for n in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert np.allclose(bounds[-1], np.sum((a - b) ** 2, axis=1))


def test_lower_bounds_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(2).integers(-9, 10, (400, 64)).cumsum(axis=1)
    vectors = topk._Vectors.of(
        pa.table({"id": range(400), "v": list(random_walks)}), 64, (16, 4)
    )
    scores = -((random_walks[:, None] - random_walks) ** 2).sum(axis=2)
    thresholds = np.sort(scores)[:, -5]
    candidate_mask = topk.BlockSearch(5, True, False, (16, 4)).survivors(
        vectors, vectors, thresholds
    )
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.03
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("metric", topk.METRICS)
@pytest.mark.parametrize("largest", [2, 10**7])
def test_block_search_matches_brute_force_with_ties_and_large_scores(
    spark, metric, largest
):
    vectors = (
        np.random.default_rng(3).integers(-largest, largest, (700, 21)).cumsum(axis=1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    top_k_df = topk.exact_top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        5,
        metric,
        query_block=15,
        candidate_block=300,
    )
    assert collect_sorted_rows(top_k_df) == find_top_k_brute_force(
        vectors.tolist(), range(0, 700, 20), 5, metric
    )


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    top_k_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_named_query(top_k_df, data_dir, "nearest_embeddings")


def test_top_k_handles_invalid_vectors_duplicates_column_collisions_and_empty_input(
    spark,
):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, []), (None, [9.0])]
    embeddings_df = create_small_dataframe(
        spark, [*rows, *enumerate(invalid_vectors, 3)], "vec_id long, e array<float>"
    )
    vectors_df = embeddings_df.withColumns(
        {"vector": topk.quantize(F.col("e")), "score": F.lit("x")}
    )
    top_k_df = topk.exact_top_k(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df, 5, skip_own=False
    )
    assert collect_sorted_rows(top_k_df) == [
        (0, 1, 0, 256 * 256 + 1),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
    ]
    assert (
        collect_sorted_rows(topk.exact_top_k(vectors_df.limit(0), vectors_df, 5)) == []
    )
    assert (
        collect_sorted_rows(topk.exact_top_k(vectors_df, vectors_df.limit(0), 5)) == []
    )
