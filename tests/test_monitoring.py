"""Tests for drift scores, prediction metrics and the monitoring job."""

import itertools
import math
import random
from datetime import date
from fractions import Fraction

import pytest

from cartlake.defaults import RUN_DATE
from cartlake.features.job import CREATED_TS, backfill
from cartlake.lake import Lake
from cartlake.monitoring import drift, queries
from cartlake.monitoring.job import monitor, retrain_on_drift
from cartlake.monitoring.predictions import classification_metrics
from cartlake.monitoring.windows import DriftWindows
from cartlake.runtime import create_small_dataframe
from cartlake.storage.folders import MissingTableError, matching_paths
from tests.helpers import collect_sorted_rows, make_silver, write_sources

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
PREDICTIONS_SCHEMA = (
    "g string, actual_value int, predicted_value int, confidence_score double"
)


def make_drift_windows(spark, reference_values, current_values):
    rows = [(MAY, float(x)) for x in reference_values] + [
        (JUNE, float(x)) for x in current_values
    ]
    df = create_small_dataframe(spark, rows, "feature_date date, x double")
    return DriftWindows.by_dates(df, (MAY, MAY), (JUNE, JUNE))


@pytest.fixture
def steady_lake(spark):
    lake = Lake.scratch(spark)
    silver = make_silver(spark, customers=[{"customer_id": str(n)} for n in range(40)])
    backfill(silver, lake.feature_store, [MAY, JUNE])
    return lake


@pytest.mark.parametrize(
    ("may", "june"), [(7, 3), (3, 0), (1, 0), (2, 9), (9, 2), (0, 0)]
)
def test_windows_split_at_seventy_percent_with_null_ids_last(spark, may, june):
    rows = [
        (day, None if n == size - 1 else f"c{n}")
        for day, size in ((MAY, may), (JUNE, june))
        for n in range(size)
    ]
    df = create_small_dataframe(
        spark, rows[::-1], "feature_date date, customer_id string"
    )
    windows = DriftWindows.by_share(df)
    split_idx = len(rows) * 7 // 10
    expected = [
        (*row, name, window_rows[0][0], window_rows[-1][0])
        for name, window_rows in (
            ("reference", rows[:split_idx]),
            ("current", rows[split_idx:]),
        )
        for row in window_rows
    ]
    columns = [
        "feature_date",
        "customer_id",
        "window_name",
        "window_start",
        "window_end",
    ]
    assert collect_sorted_rows(windows.assignments(), *columns) == expected


def test_equal_distributions_have_no_drift(spark):
    windows = make_drift_windows(spark, [1, 2, 2] * 8, [1, 2, 2] * 4)
    assert collect_sorted_rows(drift.compute_psi(windows, ["x"])) == [("x", 0.0)]
    assert collect_sorted_rows(
        drift.compute_distribution_distances(windows, ["x"])
    ) == [("x", 0.0, 0.0, 0.0)]


def test_shift_from_constant_reference_scores_high_drift(spark):
    windows = make_drift_windows(spark, [5] * 11, [7] * 11)
    assert collect_sorted_rows(drift.compute_psi(windows, ["x"])) == [
        ("x", round(math.log(1e6), 4))
    ]
    assert collect_sorted_rows(
        drift.compute_distribution_distances(windows, ["x"])
    ) == [("x", 1.0, 2000.0, 0.8326)]


def test_small_or_empty_windows_are_not_scored(spark):
    assert (
        collect_sorted_rows(
            drift.compute_psi(make_drift_windows(spark, range(50), range(10)), ["x"])
        )
        == []
    )
    assert (
        collect_sorted_rows(
            drift.compute_distribution_distances(
                make_drift_windows(spark, range(50), []), ["x"]
            )
        )
        == []
    )


def test_retraining_triggers_at_four_drifted_features(spark):
    scores = [("b", 0.3), ("a", 0.3), ("c", 0.9), ("edge", 0.2)]
    three_drifted = drift.build_drift_alert(
        create_small_dataframe(spark, scores, "feature string, psi double")
    )
    four_drifted = drift.build_drift_alert(
        create_small_dataframe(
            spark, [*scores, ("d", 0.2001)], "feature string, psi double"
        )
    )
    assert collect_sorted_rows(three_drifted) == [(["c", "a", "b"], 3, 0.25, False)]
    assert collect_sorted_rows(four_drifted) == [
        (["c", "a", "b", "d"], 4, 4 / 12, True)
    ]


def test_auc_matches_pairwise_concordance(spark, like_a_cluster):
    rng = random.Random(2)
    mixed_rows = [
        ("mixed", rng.randrange(2), 0, rng.randrange(60) / 60) for _ in range(300)
    ]
    edge_cases = [("one class", 1, 1, 0.9), ("tied", 0, 0, 0.5), ("tied", 1, 0, 0.5)]
    scores = [[row[3] for row in mixed_rows if row[1] == label] for label in (1, 0)]
    concordance = [
        Fraction((pos > neg) + (pos >= neg), 2)
        for pos, neg in itertools.product(*scores)
    ]
    metrics = classification_metrics(
        create_small_dataframe(spark, mixed_rows + edge_cases, PREDICTIONS_SCHEMA),
        ["g"],
    )
    assert collect_sorted_rows(metrics, "g", "auc_roc", "precision") == [
        ("mixed", float(round(sum(concordance) / len(concordance), 4)), 0.0),
        ("one class", None, 1.0),
        ("tied", 0.5, 0.0),
    ]


def test_monitor_raises_when_feature_store_is_missing(spark):
    with pytest.raises(MissingTableError, match="feature_store"):
        monitor(Lake.scratch(spark), RUN_DATE)


def test_monitor_runs_without_predictions_and_is_idempotent(steady_lake):
    for day in (JUNE, RUN_DATE, RUN_DATE):
        alert = monitor(steady_lake, day)
    history = steady_lake.metric_store.history()
    assert not alert.should_retrain
    assert CREATED_TS in history.columns
    expected = [(JUNE, None, 0.0)] * 12 + [(RUN_DATE, None, 0.0)] * 12
    assert (
        collect_sorted_rows(
            history, "evaluation_date", "metric_value", "feature_drift_score"
        )
        == expected
    )


def test_no_model_is_written_without_drift(spark, steady_lake):
    assert collect_sorted_rows(retrain_on_drift(steady_lake, RUN_DATE)) == [
        (RUN_DATE, 0, False, None, None)
    ]
    assert matching_paths(spark, steady_lake.models.folder) == []


def test_snapshot_drift_is_zero_for_unchanged_feature(spark, tiny_dir):
    scores = dict(
        collect_sorted_rows(queries.drift_since_previous_snapshot(spark, tiny_dir))
    )
    assert len(scores) == 12
    assert scores["customer_segment_encoded"] == 0 < scores["days_since_signup"]


def test_snapshot_drift_compares_latest_two_snapshots(spark, tmp_path):
    customers = [{"customer_id": str(n)} for n in range(20)]
    orders = [
        {**customer, "order_id": "o", "order_date": day, "total_amount": "6000"}
        for day, buyers in (
            ("2024-08-01", customers[:5]),
            ("2024-11-01", customers[5:10]),
        )
        for customer in buyers
    ]
    source_dir = write_sources(tmp_path, shop_customers=customers, shop_orders=orders)
    scores = dict(
        collect_sorted_rows(queries.drift_since_previous_snapshot(spark, source_dir))
    )
    # The share of high-value customers is 0% through June, 25% in September and 50% in December.
    assert scores["is_high_value"] == round(
        0.25 * math.log(2) + 0.25 * math.log(1.5), 4
    )


def test_identical_windows_have_zero_js_distance(steady_lake):
    assert not monitor(steady_lake, RUN_DATE, method="distance").should_retrain
    metric_rows = collect_sorted_rows(
        steady_lake.metric_store.read(), "drift_method", "feature_drift_score"
    )
    assert metric_rows == [("js_distance", 0.0)] * 12
