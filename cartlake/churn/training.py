"""Training runs: fit a model, save it, and log its parameters and held-out metrics."""

from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.boosting import (
    BoostingParams,
    build_balanced_training_set,
    fit_boosted_trees,
)
from cartlake.churn.dataset import IS_TRAIN, IS_VAL, Fitting
from cartlake.churn.logistic import LOGISTIC_PARAMS, fit_logistic
from cartlake.churn.registry import ModelRegistry, ModelRun
from cartlake.churn.scoring import as_predictions, score
from cartlake.churn.search import SearchSpace, search_parameters
from cartlake.features.customer import LABEL
from cartlake.monitoring.predictions import METRICS, classification_metrics
from cartlake.runtime import run_concurrently

BASELINE = "logistic_regression"
BOOSTED = "boosted_trees"


class TrainedModel(NamedTuple):
    """A fitted model and the run under which it is saved."""

    model: PipelineModel
    run: ModelRun


def train_baseline(
    dataset: DataFrame,
    registry: ModelRegistry,
    run_id: str,
    fitting: Fitting = Fitting(),
) -> TrainedModel:
    """Train logistic regression on the training split, using class weights, not oversampling."""
    model = fit_logistic(dataset.filter(IS_TRAIN), fitting=fitting)
    return log_model_run(
        model,
        registry.run(BASELINE, run_id),
        LOGISTIC_PARAMS | asdict(fitting),
        dataset,
    )


def train_boosted_trees(
    dataset: DataFrame,
    registry: ModelRegistry,
    run_id: str,
    params: BoostingParams | SearchSpace,
    fitting: Fitting = Fitting(),
) -> TrainedModel:
    """Train gradient-boosted trees on the oversampled training split.

    If ``params`` is a ``SearchSpace``, the hyperparameters are tuned first.
    """
    run = registry.run(BOOSTED, run_id)
    train_df = build_balanced_training_set(dataset, fitting)
    if isinstance(params, SearchSpace):
        params = tune_hyperparameters(train_df, dataset.filter(IS_VAL), run, params)
    return log_model_run(
        fit_boosted_trees(train_df, params),
        run,
        asdict(params) | asdict(fitting),
        dataset,
    )


def tune_hyperparameters(
    train_df: DataFrame, val_df: DataFrame, run: ModelRun, space: SearchSpace
) -> BoostingParams:
    """Run the search, save ``trials`` and ``best_parameters``, and return the best parameters.

    An interrupted search for the same run resumes with its unfinished trials.
    """
    result = search_parameters(
        train_df, val_df, space, progress_folder=f"{run.folder}/progress"
    )
    trials_df = result.as_table(run.spark)
    run.write("trials", trials_df)
    run.write("best_parameters", trials_df.filter("is_best").drop("is_best"))
    return result.best


def log_model_run(
    model: PipelineModel,
    run: ModelRun,
    params: Mapping,
    dataset: DataFrame,
    label_col: str = LABEL,
) -> TrainedModel:
    """Save the model and log its parameters along with its validation and test ``metrics``."""

    def write_metrics() -> None:
        holdout_df = as_predictions(
            score(model, dataset.filter(f"NOT {IS_TRAIN}")), label_col
        )
        param_literals = [F.lit(str(item)) for pair in params.items() for item in pair]
        metrics_df = classification_metrics(holdout_df, ["split"]).select(
            F.lit(run.model_name).alias("model_name"),
            F.lit(run.run_id).alias("run_id"),
            F.create_map(*param_literals).alias("parameters"),
            "split",
            F.col("prediction_count").alias("row_count"),
            *METRICS,
        )
        run.write("metrics", metrics_df)

    run_concurrently(run.spark, lambda: run.save_model(model), write_metrics)
    return TrainedModel(model, run)
