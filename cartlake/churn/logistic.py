"""Class-balanced logistic regression on standardised features."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.dataset import Fitting, for_fitting
from cartlake.churn.scaling import SCALED, Scaling
from cartlake.features.customer import FEATURES, LABEL
from cartlake.runtime import create_small_dataframe

LOGISTIC_PARAMS = {
    "class_weight": "balanced",
    "l2_penalty": 1.0,
    "max_iterations": 1000,
}


def fit_logistic(
    train_df: DataFrame, label_col: str = LABEL, fitting: Fitting = Fitting()
) -> PipelineModel:
    """Fit an L2-regularised logistic regression with balanced class weights.

    The objective is the total weighted log loss plus half the sum of squared coefficients. The
    returned pipeline includes the scaling stage. Scaling statistics, class weights and the penalty
    are computed from all of ``train_df``, regardless of which rows ``fitting`` selects.
    """
    return _fit(
        train_df, for_fitting(train_df, [*FEATURES, label_col], fitting), label_col
    )


def _fit(train_df: DataFrame, fit_df: DataFrame, label_col: str) -> PipelineModel:
    """Fit on ``fit_df``, using scaling, class weights and a penalty computed from ``train_df``."""
    row_count, positive_count = train_df.selectExpr(
        "count(*)", f"sum({label_col})"
    ).first()
    class_count = F.when(F.col(label_col) == 1, positive_count).otherwise(
        row_count - positive_count
    )
    stages = [
        Scaling.fit(train_df).stage(),
        VectorAssembler(inputCols=SCALED, outputCol="features"),
    ]
    weighted_df = (
        PipelineModel(stages)
        .transform(fit_df)
        .withColumn("weight", row_count / 2 / class_count)
    )
    # Spark averages the loss, so divide the penalty by the total weight, which is the row count.
    classifier = LogisticRegression(
        labelCol=label_col,
        weightCol="weight",
        regParam=LOGISTIC_PARAMS["l2_penalty"] / row_count,
        standardization=False,
        maxIter=LOGISTIC_PARAMS["max_iterations"],
        tol=1e-8,
    )
    return PipelineModel([*stages, classifier.fit(weighted_df)])


def compute_odds_ratios(df: DataFrame, label_col: str) -> DataFrame:
    """Compute each feature's odds ratio for an increase of one standard deviation.

    The model is fitted on all rows, without sampling or repartitioning. The ``intercept`` term
    holds the odds for an average customer. The result is empty if only one class is present.
    """
    odds_ratios = []
    if df.select(label_col).distinct().count() == 2:
        model = _fit(df, df, label_col).stages[-1]
        coefficients = [*model.coefficients.toArray(), model.intercept]
        odds_ratios = zip(
            [*FEATURES, "intercept"], map(math.exp, coefficients), strict=True
        )
    return create_small_dataframe(
        df.sparkSession, odds_ratios, "term string, odds_ratio double"
    )
