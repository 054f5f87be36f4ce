"""Named queries for feature drift and prediction quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import BACKFILL_DATES, RUN_DATE
from cartlake.features.customer import build_customer_features
from cartlake.features.job import backfill
from cartlake.lake import Lake
from cartlake.monitoring import drift, predictions
from cartlake.monitoring.job import monitor, retrain_on_drift
from cartlake.monitoring.windows import DriftWindows
from cartlake.runtime import materialize
from cartlake.silver.tables import Silver
from cartlake.sources.tables import ParquetSources


def drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to the reference window (oldest 70 percent) or the current window."""
    return _build_drift_windows(spark, data_dir).assignments()


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the two windows."""
    return drift.compute_psi(_build_drift_windows(spark, data_dir))


def drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's KS, Wasserstein and Jensen-Shannon distances between the windows."""
    return drift.compute_distribution_distances(_build_drift_windows(spark, data_dir))


def drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drifted features and whether enough have drifted to trigger retraining."""
    return drift.build_drift_alert(drift_psi(spark, data_dir))


def drift_since_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI between the last two snapshots to detect recent drift."""
    previous, latest = BACKFILL_DATES[-2:]
    features = build_customer_features(
        Silver.from_extracts(spark, data_dir), [previous, latest]
    )
    windows = DriftWindows.by_dates(
        materialize(features), (previous, previous), (latest, latest)
    )
    return drift.compute_psi(windows)


def drift_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a backfilled feature store and the prediction log, and return the stored metrics."""
    lake = _build_backfilled_lake(spark, data_dir)
    monitor(lake, RUN_DATE, _read_prediction_log(spark, data_dir))
    return lake.metric_store.read(RUN_DATE).select(
        "metric_name",
        "model_version",
        "evaluation_date",
        "metric_value",
        "feature_drift_score",
        "data_window_start",
        "data_window_end",
    )


def drift_distance_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monitoring with distance-based drift scores and return the metrics with alert flags."""
    lake = _build_backfilled_lake(spark, data_dir)
    alert = monitor(
        lake, RUN_DATE, _read_prediction_log(spark, data_dir), method="distance"
    )
    return lake.metric_store.read(RUN_DATE).select(
        "metric_name",
        "model_version",
        "evaluation_date",
        "metric_value",
        "feature_drift_score",
        "drift_method",
        "data_window_start",
        "data_window_end",
        (F.col("feature_drift_score") > drift.DRIFT_THRESHOLD).alias("is_drifted"),
        F.lit(alert.should_retrain).alias("should_retrain"),
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the churn model if the features have drifted, and return the recorded decision."""
    return retrain_on_drift(_build_backfilled_lake(spark, data_dir), RUN_DATE)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC per model version and date."""
    prediction_log = _read_prediction_log(spark, data_dir)
    return predictions.classification_metrics(
        prediction_log, ["model_version", "prediction_date"]
    )


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn confusion matrix for each model version."""
    return predictions.confusion_matrix(
        _read_prediction_log(spark, data_dir), ["model_version"]
    )


def prediction_bias_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates by customer segment to detect over-prediction."""
    customers = Silver.from_extracts(spark, data_dir)["customers"]
    return predictions.bias_by_segment(_read_prediction_log(spark, data_dir), customers)


def _build_drift_windows(spark: SparkSession, data_dir: str) -> DriftWindows:
    history = build_customer_features(
        Silver.from_extracts(spark, data_dir), BACKFILL_DATES
    )
    return DriftWindows.by_share(materialize(history))


def _build_backfilled_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    backfill(Silver.from_extracts(spark, data_dir), lake.feature_store, BACKFILL_DATES)
    return lake


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSources(spark, data_dir).table("prediction_log")
