"""Named queries for each step of churn modelling."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.churn import training
from cartlake.churn.attribution import compute_feature_importances, compute_shap_values
from cartlake.churn.boosting import BoostingParams, build_balanced_training_set
from cartlake.churn.forward import (
    FORWARD_LABEL,
    build_forward_labelled_features,
    train_forward_model,
)
from cartlake.churn.job import train_churn_models
from cartlake.churn.logistic import compute_odds_ratios
from cartlake.churn.oversampling import balance_classes
from cartlake.churn.scaling import Scaling
from cartlake.churn.scoring import score, score_with_saved_model
from cartlake.churn.search import SearchSpace
from cartlake.defaults import BACKFILL_DATES, FEATURE_DATE, RUN_DATE
from cartlake.features.customer import KEY_COLUMNS, LABEL, build_customer_features
from cartlake.features.job import backfill, build_snapshot
from cartlake.lake import Lake
from cartlake.runtime import materialize
from cartlake.silver.tables import Silver

_RUN_ID = RUN_DATE.isoformat()


def churn_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and publish both models from a stored snapshot, and compare their metrics."""
    lake = Lake.scratch(spark)
    build_snapshot(
        Silver.from_extracts(spark, data_dir), lake.feature_store, FEATURE_DATE
    )
    return train_churn_models(lake, RUN_DATE).comparison()


def churn_training_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on four stored snapshots, split by customer, and score every row."""
    lake = Lake.scratch(spark)
    backfill(Silver.from_extracts(spark, data_dir), lake.feature_store, BACKFILL_DATES)
    scored_df = train_churn_models(lake, RUN_DATE, all_snapshots=True).scores()
    return scored_df.select(
        *KEY_COLUMNS,
        "split",
        LABEL,
        "baseline_probability",
        "churn_probability",
        "predicted_value"
    )


def churn_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's odds ratio for placing no order in the next 30 days."""
    labelled_df = build_forward_labelled_features(
        Silver.from_extracts(spark, data_dir), FEATURE_DATE
    )
    return compute_odds_ratios(materialize(labelled_df), FORWARD_LABEL)


def _train_boosted_model(dataset: DataFrame, lake: Lake) -> training.TrainedModel:
    return training.train_boosted_trees(dataset, lake.models, _RUN_ID, BoostingParams())


def _select_scores(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    columns = ["customer_id", "split", LABEL, "churn_probability", "predicted_value"]
    return score(model, dataset).select(columns)
