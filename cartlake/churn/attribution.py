"""Exact SHAP values of a gradient-boosted model's log-odds, for any number of customers.

Given a subset of known features, the probability of reaching a leaf is a product of one factor
per feature on its path: 1 or 0 for a known feature, and the branch's cover fraction (its share of
the training rows) for an unknown one. The Shapley values of this product are integrals of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly. The result is a
vectorised equivalent of TreeSHAP (Lundberg et al., 2020).
"""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.registry import ModelRun
from cartlake.features.customer import FEATURES
from cartlake.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark's GBTClassifier converts a raw score F to the probability 1 / (1 + exp(-2 F)).
_LOG_ODDS_PER_SCORE = 2


class Leaf(NamedTuple):
    """A leaf's log-odds, with the interval bounds and cover fraction per feature on its path."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


def compute_shap_values(
    model: PipelineModel, run: ModelRun, df: DataFrame
) -> DataFrame:
    """Compute SHAP values, returning one row per customer and feature.

    ``base_value`` plus a customer's contributions equals ``margin``. The trees are read from the
    run's saved copy of ``model``.
    """
    leaves = read_leaves(model, run)
    base_value = math.fsum(leaf.value * leaf.shares.prod() for leaf in leaves)

    @F.arrow_udf("array<double>")
    def shap_udf(vectors: pa.Array) -> pa.Array:
        return _compute_contributions(leaves, vectors)

    shap_df = model.transform(df).select(
        "customer_id",
        shap_udf(vector_to_array(F.col("features"))).alias("contributions"),
        (vector_to_array(F.col("rawPrediction"))[1] * _LOG_ODDS_PER_SCORE).alias(
            "margin"
        ),
    )
    contribution_map = F.map_from_arrays(F.lit(list(FEATURES)), "contributions")
    return shap_df.select(
        "customer_id",
        F.explode_outer(contribution_map).alias("feature", "contribution"),
        F.lit(base_value).alias("base_value"),
        "margin",
    )


def compute_feature_importances(attributions: DataFrame) -> DataFrame:
    """Return the mean absolute SHAP value of each feature."""
    return attributions.groupBy("feature").agg(
        F.expr("avg(abs(contribution)) AS importance")
    )


def read_leaves(model: PipelineModel, run: ModelRun) -> list[Leaf]:
    """Read the leaves of all trees, summing the values of leaves with identical paths.

    The number of leaves is bounded by the model's hyperparameters, not by the data size.
    """
    nodes_df = run.spark.read.parquet(f"{run.model_path}/stages/*GBT*/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.impurityStats[0] AS weight",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    nodes = {(node.tree, node.id): node for node in nodes_df.collect()}
    tree_weights = model.stages[-1].treeWeights
    log_odds_by_path = defaultdict(float)
    stack = [(nodes[tree, 0], {}) for tree in range(len(tree_weights))]
    while stack:
        node, path = stack.pop()
        if node.left < 0:
            log_odds = _LOG_ODDS_PER_SCORE * tree_weights[node.tree] * node.prediction
            log_odds_by_path[
                tuple((feature, *path[feature]) for feature in sorted(path))
            ] += log_odds
            continue
        lower, upper, cover = path.get(node.feature, (-math.inf, math.inf, 1.0))
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        for child, interval in (
            (left, (lower, min(upper, node.threshold))),
            (right, (max(lower, node.threshold), upper)),
        ):
            child_cover = cover * child.weight / (left.weight + right.weight)
            stack.append((child, path | {node.feature: (*interval, child_cover)}))
    return [_build_leaf(value, path) for path, value in log_odds_by_path.items()]


def _build_leaf(value: float, path: tuple) -> Leaf:
    features, lower_bounds, upper_bounds, cover_fractions = (
        np.array(path).reshape(-1, 4).T
    )
    return Leaf(
        value, features.astype(int), lower_bounds, upper_bounds, cover_fractions
    )


def _compute_contributions(leaves: list[Leaf], vectors: pa.Array) -> pa.Array:
    feature_matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(FEATURES))
    max_path_length = max((len(leaf.features) for leaf in leaves), default=0)
    points, weights = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)
    inclusion_prob = (points[:, None, None] + 1) / 2
    weights = weights / 2
    contributions = np.zeros_like(feature_matrix)
    for leaf in leaves:
        x = feature_matrix[:, leaf.features]
        delta = ((x > leaf.above) & (x <= leaf.up_to)) - leaf.shares
        factors = leaf.shares + inclusion_prob * delta
        leave_one_out = factors.prod(axis=2, keepdims=True) / factors
        contributions[:, leaf.features] += (
            leaf.value * delta * np.tensordot(weights, leave_one_out, 1)
        )
    offsets = np.arange(0, feature_matrix.size + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, contributions.ravel())
