"""Training job: fit, tune and compare both churn models, then publish the predictions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.attribution import compute_feature_importances, compute_shap_values
from cartlake.churn.dataset import (
    IS_TEST,
    Fitting,
    prepare,
    prepare_history,
    split_sizes,
)
from cartlake.churn.registry import ModelRun
from cartlake.churn.scoring import as_predictions, publish_predictions, score
from cartlake.churn.search import SearchSpace
from cartlake.churn.training import (
    BOOSTED,
    TrainedModel,
    train_baseline,
    train_boosted_trees,
)
from cartlake.features.customer import KEY_COLUMNS
from cartlake.lake import Lake
from cartlake.monitoring.predictions import METRICS, confusion_matrix
from cartlake.runtime import run_concurrently


class TrainedModels(NamedTuple):
    """Both models from a training job, and its input dataset with the ``split`` column."""

    rows: DataFrame
    baseline: TrainedModel
    boosted: TrainedModel

    def comparison(self) -> DataFrame:
        """Return the table comparing the logged metrics of both models."""
        return self.boosted.run.read("comparison")

    def scores(self) -> DataFrame:
        """Score every row with the boosted model and include the ``baseline_probability``."""
        baseline_df = score(self.baseline.model, self.rows).drop("predicted_value")
        renamed_df = baseline_df.withColumnRenamed(
            "churn_probability", "baseline_probability"
        )
        return score(self.boosted.model, renamed_df)


def train_churn_models(
    lake: Lake,
    run_date: date,
    space: SearchSpace = SearchSpace(),
    feature_date: date | None = None,
    all_snapshots: bool = False,
    fitting: Fitting = Fitting(),
) -> TrainedModels:
    """Train and compare both models on one feature snapshot (the latest by default) or on all.

    The test split does not affect training or tuning. It is used for the run date's predictions,
    the confusion matrix and the feature importances. The latter two are saved with the boosted
    model's run, along with the split sizes.
    """
    store = lake.feature_store
    run_id = run_date.isoformat()
    dataset = (
        prepare_history(store.history())
        if all_snapshots
        else prepare(store.read(feature_date))
    )
    baseline, boosted = run_concurrently(
        lake.spark,
        lambda: train_baseline(dataset, lake.models, run_id, fitting),
        lambda: train_boosted_trees(dataset, lake.models, run_id, space, fitting),
    )

    (model, run), test_df = boosted, dataset.filter(IS_TEST)
    scored_df = score(model, test_df)
    keys = KEY_COLUMNS if all_snapshots else ["customer_id"]
    run_concurrently(
        lake.spark,
        lambda: run.write("splits", split_sizes(dataset)),
        lambda: run.write("comparison", compare_models(baseline.run, run)),
        lambda: run.write(
            "confusion_matrix", confusion_matrix(as_predictions(scored_df))
        ),
        lambda: run.write(
            "importances",
            compute_feature_importances(compute_shap_values(model, run, test_df)),
        ),
        lambda: publish_predictions(scored_df, lake.predictions, run_date, keys=keys),
    )
    return TrainedModels(dataset, baseline, boosted)


def compare_models(baseline: ModelRun, boosted: ModelRun) -> DataFrame:
    """Return both runs' metrics, flagging whether the boosted model has the higher test AUC."""
    metrics_df = baseline.read("metrics").unionByName(boosted.read("metrics"))
    test_auc = dict(
        metrics_df.filter(IS_TEST).select("model_name", "auc_roc").dropna().collect()
    )
    boosted_is_better = (
        len(test_auc) == 2 and test_auc[BOOSTED] > test_auc[baseline.model_name]
    )
    beats_baseline = (F.col("model_name") == BOOSTED) & F.lit(boosted_is_better)
    return metrics_df.select(
        "model_name",
        "split",
        "row_count",
        *METRICS,
        beats_baseline.alias("beats_baseline")
    )
