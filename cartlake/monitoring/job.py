"""Monitoring job that records drift and model quality metrics and retrains on drift."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartlake.churn.boosting import BoostingParams
from cartlake.churn.dataset import Fitting, prepare
from cartlake.churn.training import train_boosted_trees
from cartlake.defaults import MODEL_VERSION
from cartlake.features.job import CREATED_TS
from cartlake.lake import Lake
from cartlake.monitoring import drift
from cartlake.monitoring.predictions import classification_metrics
from cartlake.monitoring.windows import DateRange, DriftWindows
from cartlake.operators.histogram import unpivot_measures
from cartlake.runtime import (
    materialize,
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from cartlake.schemas import SOURCE_SCHEMAS

log = logging.getLogger(__name__)

MODEL_METRICS = ("accuracy", "f1", "auc_roc", "prediction_count")

_DECISION_SCHEMA = (
    "drifted_count int, retrained boolean, snapshot_rows bigint, test_auc_roc double"
)


def monitor(
    lake: Lake,
    evaluation_date: date,
    historical_predictions: DataFrame | None = None,
    model_version: str = MODEL_VERSION,
    method: str = "psi",
) -> Row:
    """Write the day's drift scores and model metrics to the metric store, and return the alert.

    ``method`` is passed to ``drift.drift_scores``. Features are required. Predictions, whether
    stored in the lake or passed as ``historical_predictions``, are optional.
    """
    history = lake.feature_store.history()

    def compute_drift() -> tuple[DriftWindows, DataFrame]:
        windows = DriftWindows.by_share(history)
        return windows, materialize(drift.drift_scores(windows, method))

    def evaluate_model() -> DataFrame:
        return classification_metrics(_load_predictions(lake, historical_predictions))

    (windows, scores), model_metrics = run_concurrently(
        lake.spark, compute_drift, evaluate_model
    )
    model_rows = unpivot_measures(model_metrics, MODEL_METRICS).selectExpr(
        "measure AS metric_name",
        "value AS metric_value",
        "double(NULL) AS feature_drift_score",
    )
    drift_rows = scores.selectExpr(
        "'drift_' || feature AS metric_name",
        "score AS feature_drift_score",
        "drift_method",
    )
    metrics = union_all(
        [
            model_rows.withColumns(_window_columns(windows.current)),
            drift_rows.withColumns(_window_columns(windows.reference)),
        ]
    )
    metadata_cols = {
        "model_version": F.lit(model_version),
        CREATED_TS: F.current_timestamp(),
    }
    lake.metric_store.write(metrics.withColumns(metadata_cols), evaluation_date)

    alert = drift.build_drift_alert(scores, "score").first()
    level = logging.WARNING if alert.should_retrain else logging.INFO
    log.log(
        level, "Drifted: %s; retrain: %s", alert.drifted_features, alert.should_retrain
    )
    return alert


def retrain_on_drift(
    lake: Lake,
    evaluation_date: date,
    alert: Row | None = None,
    method: str = "psi",
    fitting: Fitting = Fitting(),
) -> DataFrame:
    """Retrain on the latest features if ``alert.should_retrain`` is set, and record the decision.

    If no ``alert`` is provided, drift is computed first. Existing models are kept.
    """
    if alert is None:
        windows = DriftWindows.by_share(lake.feature_store.history())
        alert = drift.build_drift_alert(
            drift.drift_scores(windows, method), "score"
        ).first()
    snapshot_rows = test_auc = None
    if alert.should_retrain:
        snapshot = lake.feature_store.read()
        dataset = prepare(snapshot)
        run_id = f"{evaluation_date}-drift"
        run = train_boosted_trees(
            dataset, lake.models, run_id, BoostingParams(), fitting
        ).run
        test_metrics = run.read("metrics").filter("split = 'test'").first()
        snapshot_rows = snapshot.count()
        test_auc = test_metrics and test_metrics.auc_roc
    decision = (alert.drifted_count, alert.should_retrain, snapshot_rows, test_auc)
    lake.retraining_decisions.write(
        create_small_dataframe(lake.spark, [decision], _DECISION_SCHEMA),
        evaluation_date,
    )
    decision_df = lake.retraining_decisions.read(evaluation_date)
    return decision_df.selectExpr("evaluation_date", "* EXCEPT (evaluation_date)")


def _load_predictions(lake: Lake, historical_df: DataFrame | None) -> DataFrame:
    empty_df = create_small_dataframe(lake.spark, [], SOURCE_SCHEMAS["prediction_log"])
    stored_df = lake.predictions.history() if lake.predictions.days() else empty_df
    return union_all([stored_df, empty_df if historical_df is None else historical_df])


def _window_columns(window: DateRange) -> dict[str, Column]:
    start, end = (F.lit(day).cast("date") for day in window)
    return {"data_window_start": start, "data_window_end": end}
