"""Tests comparing the distributed operators with brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.operators import neighbours, ranking
from cartlake.operators.dedup import deduplicate_keep_first
from cartlake.operators.histogram import histogram
from cartlake.operators.neighbours import nearest_neighbours
from cartlake.operators.skew import SALT, HotKeys
from cartlake.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_deduplicate_keeps_earliest_batch_then_lowest_value_with_nulls_last(spark):
    rows = [
        ("a", "A", "2"),
        ("a", None, "1"),
        ("a", "z", "1"),
        ("a", "é", "1"),
        (None, "x", "2"),
        (None, "x", "2"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_small_dataframe(
            spark, input_rows, "k string, v string, batch_id string"
        )
        deduplicated = deduplicate_keep_first(df, ["k"], count_as="n")
        assert collect_sorted_rows(deduplicated) == [
            ("a", "z", "1", 4),
            (None, "x", "2", 2),
        ]


def test_salted_join_matches_unsalted_join_and_splits_hot_key(spark):
    facts = spark.range(30_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 997), 5) AS k"
    )
    lookup = spark.range(1_000).selectExpr("id % 900 AS k", "id AS label")
    hot_keys = HotKeys.of(facts, "k")
    assert list(hot_keys.slices) == [0]
    assert collect_sorted_rows(
        hot_keys.join(facts, lookup, "id")
    ) == collect_sorted_rows(facts.join(lookup, "k"))
    max_group_size = (
        hot_keys.spread(facts, "id")
        .groupBy("k", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 2_500


def test_all_null_key_column_has_no_hot_keys(spark):
    assert (
        HotKeys.of(create_small_dataframe(spark, [(None,)], "k string"), "k").slices
        == {}
    )


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), n, rng.randrange(5)) for n in range(900)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, at int, w bigint"
    )
    totals = ranking.with_running_totals(df, ["g"], ["at"], ["w"])
    expected = [
        (
            key,
            i,
            sum(w for g, n, w in rows[:i] if g == key),
            sum(w for g, _, w in rows if g == key),
        )
        for key, i, _ in rows
    ]
    assert_same_rows(
        collect_sorted_rows(totals, "g", "at", "w_before", "w_total"), expected
    )


def test_index_is_contiguous_and_ordered(spark):
    indexed = ranking.with_index(spark.range(500).selectExpr("-id AS x"), ["x"], "n")
    assert collect_sorted_rows(indexed) == [(n - 499, n) for n in range(500)]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "tied": rng.integers(0, 3, 200),
        "spread": rng.normal(size=333),
        "one": [4],
    }
    rows = [(g, float(value)) for g, values in groups.items() for value in values] + [
        ("one", None)
    ]
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    ranked = ranking.ranked_values(
        create_small_dataframe(spark, rows, "g string, value double"), ["g"]
    )
    expected = [
        (g, *np.quantile(values, list(probs.values()))) for g, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(ranked.groupBy("g").agg(*ranking.quantiles(probs))),
        expected,
    )


def test_top_k_breaks_ties_by_label(spark):
    rows = [("b", 2), (None, 2), ("a", 2), ("c", 9), ("d", None)]
    top_three = ranking.top_k(
        create_small_dataframe(spark, rows, "label string, score int"),
        3,
        "score",
        "label",
    )
    assert collect_sorted_rows(top_three, "position", "label") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_histogram_matches_numpy_at_bin_edges(spark):
    samples = {
        "tenths": [n / 10 for n in range(31)],
        "thirds": [n / 3 for n in range(-7, 24)],
        "constant": [4.0] * 5,
    }
    bins = {"tenths": 30, "thirds": 10, "constant": 4, "absent": 3}
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    df = create_small_dataframe(spark, rows, "measure string, value double")
    expected = []
    for name, values in samples.items():
        counts, edges = np.histogram(values, bins[name])
        expected += [
            (name, i + 1, *edges[i : i + 2], n, len(values))
            for i, n in enumerate(counts)
        ]
    assert collect_sorted_rows(histogram(df, bins, {"n": F.lit(True)})) == sorted(
        expected
    )


def make_point_cloud(kind):
    rng = np.random.default_rng(11)
    if kind == "few":
        return rng.normal(size=(3, 4))
    if kind == "grid":
        return rng.integers(0, 4, (500, 4)).astype(float)
    vectors = rng.lognormal(size=(600, 4)) * [1000, 300, 1, 0]
    vectors[::3] = vectors[0]
    vectors[1] = 1e9
    return vectors


@pytest.mark.parametrize(
    ("kind", "cell_size"), [("skewed", 20), ("skewed", 4096), ("grid", 40), ("few", 20)]
)
def test_nearest_neighbours_match_brute_force(spark, kind, cell_size):
    vectors = make_point_cloud(kind)
    points = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    actual = nearest_neighbours(points, 5, cell_size).selectExpr(
        "point.id AS a", "rank", "neighbour.id AS b", "distance"
    )
    expected = []
    for a, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbour_ids = [b for b in np.argsort(distances, kind="stable") if b != a][:5]
        expected += [
            (a, rank, b, distances[b]) for rank, b in enumerate(neighbour_ids, start=1)
        ]
    assert_same_rows(collect_sorted_rows(actual), expected)


@pytest.mark.parametrize(("apart", "most_per_query"), [(0, 6), (1e9, 300)])
def test_candidate_pairs_are_bounded_and_keep_full_recall_despite_rounding(
    apart, most_per_query
):
    vectors = np.random.default_rng(3).normal(size=(600, 12))
    vectors[::2] += apart
    blocks = neighbours._candidate_pairs(
        vectors, vectors, np.full(len(vectors), np.inf), 6
    )
    pairs = {
        pair
        for query_ids, candidate_ids in blocks
        for pair in zip(query_ids, candidate_ids)
    }
    assert len(pairs) <= most_per_query * len(vectors)
    for a, vector in enumerate(vectors):
        assert {
            (a, b) for b in np.argsort(np.linalg.norm(vectors - vector, axis=1))[:6]
        } <= pairs


def test_cell_search_returns_only_neighbours_within_radius(spark):
    points = spark.range(20).selectExpr(
        "struct(id, array(double(id)) vector) point", "'' cell"
    )
    query_point = points.filter("point.id = 9").withColumn("radius", F.lit(2.0))
    actual = neighbours._search_cells(query_point, points, 5).select(
        "rank", "neighbour.id"
    )
    assert collect_sorted_rows(actual) == [(1, 8), (2, 10), (3, 7), (4, 11)]


def test_values_at_ranks_looks_up_across_buckets(spark):
    df = spark.range(100).selectExpr(
        "id % 2 group", "id div 4 value", "id div 28 bucket"
    )
    actual = ranking.values_at_ranks(df, lambda size: [0, 13, 14, 15, size - 1, size])
    assert actual == dict.fromkeys([0, 1], [0, 6, 7, 7, 24, None])
