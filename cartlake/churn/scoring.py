"""Batch scoring with a churn model and publishing of its predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.registry import ModelRun
from cartlake.defaults import MODEL_VERSION
from cartlake.features.customer import LABEL
from cartlake.storage.snapshots import DatedTable


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``predicted_value`` (1 if the probability exceeds 0.5)."""
    probability = vector_to_array(F.col("probability"))[1].alias("churn_probability")
    scored_df = model.transform(df).select(*df.columns, probability)
    return scored_df.selectExpr("*", "int(churn_probability > 0.5) AS predicted_value")


def as_predictions(scored_df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rename the score and label columns to match the prediction store schema."""
    return scored_df.withColumnsRenamed(
        {"churn_probability": "confidence_score", label_col: "actual_value"}
    )


def publish_predictions(
    scored_df: DataFrame,
    store: DatedTable,
    prediction_date: date,
    model_version: str = MODEL_VERSION,
    keys: Sequence[str] = ("customer_id",),
) -> None:
    """Write the scored rows as the predictions for ``prediction_date``.

    ``confidence_score`` is always the churn probability, regardless of the predicted class.
    """
    predictions = as_predictions(scored_df).select(
        *keys,
        "predicted_value",
        F.bround("confidence_score", 4).alias("confidence_score"),
        F.lit(model_version).alias("model_version"),
        "actual_value",
    )
    store.write(predictions, prediction_date)


def score_with_saved_model(
    run: ModelRun, df: DataFrame, store: DatedTable, prediction_date: date
) -> None:
    """Load a run's model, score the feature rows and publish the predictions for the given date."""
    publish_predictions(score(run.load_model(), df), store, prediction_date)
