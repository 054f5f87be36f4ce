"""Exact top-k vector search with multi-resolution pruning based on segment statistics.

When two vectors are split into segments, their squared distance is at least the sum over segments
of length x ((difference of means)^2 + (difference of stddevs)^2) (Hwang, Han and Ahn 2012), and
shorter segments give a tighter bound. Since the norms are known, this also gives an upper bound
on the inner product. Exact scores are computed only for pairs not pruned at any resolution.

Each pair of query and candidate blocks is processed in a bounded-size task, so neither side is
broadcast or collected. As with any exact search, cost grows with the product of the input sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.blocks import segment_ids, segment_positions
from cartlake.runtime import materialize, run_concurrently

METRICS = ("inner_product", "euclidean")

_MAX_SQUARED_NORM = 2.0**60
_NO_SCORE = np.iinfo(np.int64).min + 1
_ROUNDING_TOLERANCE = 1e-9
_FIRST_TILE, _LARGEST_TILE = 32, 512
_PAIRS_PER_BATCH = 1024
# Above this fraction of unpruned pairs, a dense matrix product is the cheapest way to get bounds.
_DENSITY_THRESHOLD = 0.05


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        value = x.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    key: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Keys and components are integers, so scores are exact. The score is the inner product, or the
    negated squared distance for ``euclidean``. Ties are broken by ascending key, and ``skip_own``
    excludes self-matches by key.

    Rows are dropped if the key, the vector or any component is null, or if the norm exceeds 2^30,
    which would overflow scores. Shorter vectors are zero-padded. Rows are deduplicated by key,
    keeping the minimum vector. Other columns are ignored. Returns no rows if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"Expected a positive k and a metric among {METRICS}")
    spark = candidates.sparkSession
    (query_df, n_query_blocks), (candidate_df, n_candidate_blocks) = run_concurrently(
        spark,
        lambda: _assign_blocks(queries, key, vector, query_block),
        lambda: _assign_blocks(candidates, key, vector, candidate_block),
    )
    replicated_queries = query_df.selectExpr(
        "block AS q", f"explode(sequence(0L, {n_candidate_blocks - 1})) AS c", "id", "v"
    )
    replicated_candidates = candidate_df.selectExpr(
        f"explode(sequence(0L, {n_query_blocks - 1})) q", "block c", "id", "v"
    )
    search = BlockSearch(k, metric == "euclidean", skip_own, tuple(segment_lengths))
    # Block pairs are compute-heavy for their size, so prevent size-based partition coalescing.
    n_partitions = min(
        2 * n_query_blocks * n_candidate_blocks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    left, right = (
        df.repartition(n_partitions, "q", "c").groupBy("q", "c")
        for df in (replicated_queries, replicated_candidates)
    )
    local_top_k = left.cogroup(right).applyInArrow(
        lambda query_table, candidate_table: search.run(query_table, candidate_table),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and stddevs, scaled so their distances lower-bound vector distances."""
    padded = np.pad(vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(
        cls, table: pa.Table, dim: int, segment_lengths: Sequence[int]
    ) -> "_Vectors":
        sizes = pc.list_value_length(table["v"]).to_numpy()
        values = np.zeros((len(table), dim), np.int64)
        values[segment_ids(sizes), segment_positions(sizes)] = pc.list_flatten(
            table["v"]
        ).to_numpy()
        statistics = [segment_statistics(values, length) for length in segment_lengths]
        return cls(
            table["id"].to_numpy(), values, (values * values).sum(axis=1), statistics
        )


@dataclass(frozen=True)
class BlockSearch:
    """Top-k search for one query block against one candidate block."""

    k: int
    euclidean: bool
    skip_own: bool
    segment_lengths: tuple[int, ...]

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Scan candidates in tiles of increasing size, using earlier scores to prune later tiles."""
        lengths = [
            pc.max(pc.list_value_length(t["v"])).as_py() for t in (queries, candidates)
        ]
        dim = max(length or 1 for length in lengths)
        scores = np.full((len(queries), self.k), _NO_SCORE)
        ids = np.zeros_like(scores)
        query_vectors = (
            _Vectors.of(queries, dim, self.segment_lengths) if len(queries) else None
        )
        # Candidates must strictly exceed the threshold, so sorting breaks ties by ascending ID.
        candidates, start = candidates.sort_by("id"), 0
        while query_vectors and start < len(candidates):
            tile_size = min(max(start, _FIRST_TILE), _LARGEST_TILE)
            tile = _Vectors.of(
                candidates[start : start + tile_size], dim, self.segment_lengths
            )
            self._improve(scores, ids, query_vectors, tile)
            start += tile_size
        rows, ranks = np.nonzero(scores > _NO_SCORE)
        matches = {"vec_id": ids[rows, ranks], "score": scores[rows, ranks]}
        return pa.table({"query_id": queries["id"].take(rows), **matches})

    def survivors(
        self, queries: _Vectors, tile: _Vectors, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs that may exceed their query's threshold, pruning coarse to fine."""
        norms = queries.squared_norms[:, None].astype(float) + tile.squared_norms
        min_products = (
            (norms + thresholds[:, None]) / 2 if self.euclidean else thresholds[:, None]
        )
        min_products = min_products - _ROUNDING_TOLERANCE * norms
        mask = (queries.ids[:, None] != tile.ids) | (not self.skip_own)
        for left, right in zip(queries.statistics, tile.statistics, strict=True):
            if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
                mask &= left @ right.T >= min_products
            else:
                pairs = np.nonzero(mask)
                mask[pairs] = (
                    _paired_inner_products(left, right, *pairs) >= min_products[pairs]
                )
        return mask

    def _improve(
        self, scores: np.ndarray, ids: np.ndarray, queries: _Vectors, tile: _Vectors
    ):
        thresholds = scores[:, -1]
        rows, columns = np.nonzero(self.survivors(queries, tile, thresholds))
        exact_scores = _paired_inner_products(
            queries.values, tile.values, rows, columns
        )
        if self.euclidean:
            exact_scores = (
                2 * exact_scores
                - queries.squared_norms[rows]
                - tile.squared_norms[columns]
            )
        is_better = exact_scores > thresholds[rows]
        query_indices = np.concatenate(
            [np.repeat(np.arange(len(scores)), self.k), rows[is_better]]
        )
        all_scores = np.concatenate([scores.ravel(), exact_scores[is_better]])
        all_ids = np.concatenate([ids.ravel(), tile.ids[columns[is_better]]])
        top_k = np.lexsort((all_ids, -all_scores, query_indices))[
            segment_positions(np.bincount(query_indices)) < self.k
        ]
        scores.flat, ids.flat = all_scores[top_k], all_ids[top_k]


def _paired_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        pairs = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products


def _assign_blocks(
    df: DataFrame, key: str, vector: str, block_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid rows and hash them into blocks of about ``block_size`` rows.

    Returns a DataFrame of ``id, v, block`` and the number of blocks.
    """
    typed_df = df.select(
        F.col(key).cast("long"), F.col(vector).cast("array<long>")
    ).toDF("id", "v")
    squared_norm = F.expr("aggregate(v, 0D, (total, x) -> total + double(x) * x)")
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    )
    deduped_df = materialize(valid_df.groupBy("id").agg(F.min("v").alias("v")))
    n_blocks = max(math.ceil(deduped_df.count() / block_size), 1)
    return (
        deduped_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )
