"""Forward-looking churn model that predicts who will place no order in the next 30 days.

The stored ``churned`` label is derived from the recency feature. Because of this target leakage,
models trained on it score almost perfectly but have no predictive value. Use the forward-looking
model for outreach.
"""

from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cartlake.churn.dataset import IS_TRAIN, Fitting, for_fitting
from cartlake.churn.registry import ModelRegistry
from cartlake.churn.training import TrainedModel, log_model_run
from cartlake.defaults import SEED
from cartlake.features.customer import (
    FEATURES,
    build_customer_features,
    with_forward_label,
)
from cartlake.silver.tables import Silver

FORWARD = "forward_forest"
FORWARD_LABEL = "will_churn"
# The label is noisy, so keep leaves large. A forest's trees share the same passes over the data.
FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "maxBins": 64,
}


def build_forward_labelled_features(silver: Silver, feature_date: date) -> DataFrame:
    """Build the features as of ``feature_date``, labelled from the next 30 days of orders."""
    features = build_customer_features(silver, [feature_date])
    return with_forward_label(features, silver["orders"], feature_date)


def train_forward_model(
    dataset: DataFrame,
    registry: ModelRegistry,
    run_id: str,
    fitting: Fitting = Fitting(),
) -> TrainedModel:
    """Train a random forest on the training split of a dataset prepared for ``will_churn``."""
    train_df = for_fitting(
        dataset.filter(IS_TRAIN), [*FEATURES, FORWARD_LABEL], fitting
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Declare both classes so the model outputs a churn probability even with no positive examples.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    assembled_df = assembler.transform(train_df).withMetadata(
        FORWARD_LABEL, label_metadata
    )
    classifier = RandomForestClassifier(
        labelCol=FORWARD_LABEL, seed=SEED, **FOREST_PARAMS
    )
    model = PipelineModel([assembler, classifier.fit(assembled_df)])
    params = FOREST_PARAMS | asdict(fitting)
    return log_model_run(
        model, registry.run(FORWARD, run_id), params, dataset, FORWARD_LABEL
    )
