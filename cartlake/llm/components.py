"""Distributed connected components, computed in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.blocks import rebatch_by_key
from cartlake.runtime import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges_df: DataFrame, edges_per_batch: int = 1 << 20
) -> DataFrame:
    """Return each non-root node with its ``root``, the smallest node in its component.

    Edges must satisfy ``node > parent``. Each iteration partitions the edges by node, contracts
    batches of ``edges_per_batch`` edges into star graphs, then points every node at its grandparent
    (pointer jumping). A star lists each node once regardless of its degree, so the hub of a large
    component does not cause task skew.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, ["node"], edges_per_batch):
            endpoints = np.concatenate(
                [table["node"].to_numpy(), table["parent"].to_numpy()]
            )
            nodes, codes = np.unique(endpoints, return_inverse=True)
            yield build_star_edges(
                nodes, union_sets(np.arange(len(nodes)), *codes.reshape(2, -1))
            )

    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            partitioned_df.mapInArrow(contract_to_stars, EDGE_SCHEMA)
        )
        unconverged_df = materialize(_find_unconverged_nodes(stars_df))
        if unconverged_df.isEmpty():
            return stars_df.withColumnRenamed("parent", "root")
        # Both sides are materialized, so adaptive query execution can split skewed parent keys.
        edges_df = stars_df.join(unconverged_df, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on element pairs; ``roots`` maps each element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (end, above)"
    )
    return (
        endpoints_df.groupBy(F.col("end").alias("parent"))
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("degree"))
        .filter("grandparent IS NOT NULL AND degree > 1")
        .drop("degree")
    )
