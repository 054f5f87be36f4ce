"""Tests for churn modelling, using brute-force references and held-out customers."""

import itertools
import math
from dataclasses import asdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.churn import queries, search
from cartlake.churn.boosting import BoostingParams
from cartlake.churn.logistic import fit_logistic, compute_odds_ratios
from cartlake.churn.oversampling import balance_classes
from cartlake.churn.scaling import Scaling
from cartlake.churn.scoring import score
from cartlake.churn.search import SearchSpace
from cartlake.defaults import FEATURE_DATE
from cartlake.definitions import with_dependencies
from cartlake.features.customer import FEATURES, LABEL
from cartlake.monitoring.queries import drift_triggered_retraining
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows, run_sql

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
SNAPSHOT_SCHEMA = (
    f"customer_id string, feature_date date, {FEATURES_SCHEMA}, {LABEL} int"
)
SMALL_BOOSTING_PARAMS = BoostingParams(
    n_estimators=4, max_depth=4, subsample=0.8, colsample=0.8
)
FORWARD_LABEL_SQL = f"""
    SELECT customer_id, {", ".join(FEATURES)}, (NOT EXISTS (
        FROM dated_orders o
        WHERE o.customer_id = f.customer_id AND day BETWEEN '2024-12-02' AND '2024-12-31'
    ))::INT
    FROM latest_features f
"""


def make_snapshot_df(spark, num_rows=400, churners=None):
    """Build a customer snapshot with five random features, three of which determine the default label."""
    x = np.random.default_rng(8).normal(size=(num_rows, len(FEATURES))) * (
        [1] * 5 + [0] * 7
    )
    labels = (
        x[:, 0] + x[:, 1] * x[:, 2] > 0.6
        if churners is None
        else np.arange(num_rows) < churners
    )
    rows = [
        (f"c{n}" if n else None, FEATURE_DATE, *x[n], int(labels[n]))
        for n in range(num_rows)
    ]
    return create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA)


def fit_balanced_logistic_regression(x, y):
    """Minimize class-balanced L2 logistic loss by Newton's method. Return the design matrix and coefficients."""
    design = np.c_[
        (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1), np.ones(len(x))
    ]
    sample_weights = len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(design @ beta / 2)
        hessian = (
            design.T @ (design * (sample_weights * p * (1 - p))[:, None]) + penalty
        )
        beta -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - y)) + penalty @ beta
        )
    return design, beta


def compute_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.mark.parametrize(
    ("churners", "added"), [(0, 0), (1, 0), (2, 16), (10, 0), (17, 14)]
)
def test_oversampling_handles_small_classes(spark, churners, added):
    assert (
        balance_classes(make_snapshot_df(spark, 20, churners))
        .filter("is_synthetic")
        .count()
        == added
    )


def test_odds_ratios_match_reference_solver(spark, data_dir):
    training_data = np.array(
        [row[1:] for row in run_sql(data_dir, with_dependencies(FORWARD_LABEL_SQL))[1]]
    )
    _, beta = fit_balanced_logistic_regression(
        training_data[:, :-1], training_data[:, -1]
    )
    expected = dict(zip([*FEATURES, "intercept"], np.exp(beta)))
    odds_ratios = dict(collect_sorted_rows(queries.churn_driver_odds(spark, data_dir)))
    assert odds_ratios == pytest.approx(expected, rel=2e-3)


@pytest.fixture
def with_hot_customer(spark):
    """Return a snapshot where one outlier customer accounts for most of a feature's variance."""
    outlier_expr = F.expr(f"if(customer_id = 'c1', 100, {FEATURES[0]})")
    return make_snapshot_df(spark).withColumn(FEATURES[0], outlier_expr)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_yields_no_odds_ratios_and_constant_predictions(spark, label):
    snapshot_df = make_snapshot_df(spark, 20, churners=20 * label)
    assert collect_sorted_rows(compute_odds_ratios(snapshot_df, LABEL)) == []
    assert set(
        collect_sorted_rows(
            score(fit_logistic(snapshot_df), snapshot_df), "predicted_value"
        )
    ) == {(label,)}


def test_constant_feature_has_unit_scale_across_partitions(spark):
    train_df = spark.range(196, numPartitions=4).withColumns(
        dict.fromkeys(FEATURES, F.lit(1))
    )
    assert Scaling.fit(train_df) == Scaling((1.0,) * 12, (1.0,) * 12)


def test_search_candidates_are_distinct_deterministic_and_in_range():
    space = SearchSpace()
    candidates = space.candidates()
    assert len(set(candidates)) == 30 and candidates == space.candidates()
    for params in candidates:
        for name, value in asdict(params).items():
            assert getattr(space, name)[0] <= value <= getattr(space, name)[1]


def test_resumed_search_reruns_only_unfinished_trials(spark, tmp_path, monkeypatch):
    space, fitted_params = SearchSpace(trials=4), []
    candidates = space.candidates()
    scores = dict(zip(candidates[:3], [0.1, 1 / 3, 0.2], strict=True))
    monkeypatch.setattr(
        search, "fit_boosted_trees", lambda train_df, params, seed: params
    )
    monkeypatch.setattr(
        search, "score", lambda params, val_df: fitted_params.append(params) or params
    )
    monkeypatch.setattr(search, "as_predictions", lambda params: params)
    monkeypatch.setattr(search, "f1_score", scores.__getitem__)

    def run_search(train_df):
        fitted_params.clear()
        return search.search_parameters(
            train_df, spark.range(3), space, progress_folder=str(tmp_path)
        )

    with pytest.raises(KeyError):
        run_search(spark.range(9))
    scores[candidates[3]] = 0.3
    assert run_search(spark.range(9)).scores == [0.1, 1 / 3, 0.2, 0.3]
    assert fitted_params == candidates[3:]
    run_search(spark.range(10))
    assert set(fitted_params) == set(candidates)


def test_drift_in_sample_data_triggers_retraining_with_high_auc(spark, data_dir):
    [decision] = drift_triggered_retraining(spark, data_dir).collect()
    assert decision.retrained and decision.drifted_count >= 4
    assert decision.snapshot_rows == 1000 and decision.test_auc_roc >= 0.95
