"""Gradient-boosted trees with log loss."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.churn.dataset import IS_TRAIN, Fitting, for_fitting
from cartlake.churn.oversampling import balance_classes
from cartlake.defaults import SEED
from cartlake.features.customer import FEATURES, LABEL
from cartlake.runtime import materialize

# Enough candidate split thresholds to resolve recency to a single day.
_BINS = 512
# Thresholds are quantiles, so a value that spans several bins is always followed by a threshold.
_FREQUENT_VALUE_FRACTION = 4 / _BINS
# Smaller gains are floating-point noise, and splitting on them would cost another pass.
_MIN_INFO_GAIN = 1e-12
# At this size, a pass over the rows takes several times the task startup overhead.
_ROWS_PER_TASK = 125_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees.

    ``subsample`` and ``colsample`` are the row and feature sampling fractions.
    ``min_child_weight`` is the minimum number of rows per leaf.
    """

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    min_child_weight: int = 1


def build_balanced_training_set(
    dataset: DataFrame, fitting: Fitting = Fitting(), seed: int = SEED
) -> DataFrame:
    """Oversample the training split of a prepared dataset and lay it out for repeated fits."""
    balanced_df = balance_classes(dataset.filter(IS_TRAIN), seed=seed)
    return for_fitting(balanced_df, [*FEATURES, LABEL], fitting)


def fit_boosted_trees(
    train_df: DataFrame, params: BoostingParams, seed: int = SEED
) -> PipelineModel:
    """Fit a gradient-boosted tree classifier on the unscaled features."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=params.n_estimators,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample)),
        minInstancesPerNode=params.min_child_weight,
        maxBins=_BINS,
        minInfoGain=_MIN_INFO_GAIN,
        seed=seed,
    )
    partitioned_df = _repartition_for_training(train_df, params)
    return PipelineModel(
        [assembler, classifier.fit(assembler.transform(partitioned_df))]
    )


def _repartition_for_training(df: DataFrame, params: BoostingParams) -> DataFrame:
    """Repartition to limit the rows per task, but only if the rows' scores will not change.

    Training makes hundreds of passes, each of which waits for its slowest task. However, Spark ML
    samples rows and candidate thresholds per partition, so repartitioning can change the model.
    It is safe if every tree sees all rows and features, and any partitioning yields a split that
    separates the classes: the residuals then stay proportional to the labels, so every tree
    splits the rows the same way.
    """
    if params.subsample < 1 or params.colsample < 1:
        return df
    row_count = df.count()
    num_partitions = df.rdd.getNumPartitions()
    if row_count <= num_partitions * _ROWS_PER_TASK or not _has_separating_feature(
        df, row_count
    ):
        return df
    target_partitions = num_partitions * math.ceil(
        row_count / num_partitions / _ROWS_PER_TASK
    )
    return materialize(
        df.repartition(target_partitions).sortWithinPartitions(df.columns)
    )


def _has_separating_feature(df: DataFrame, row_count: int) -> bool:
    """Check whether any feature perfectly separates the classes between two frequent values."""
    range_exprs = [F.array(F.min(name), F.max(name)).alias(name) for name in FEATURES]
    class_ranges = df.groupBy(LABEL).agg(*range_exprs).collect()
    boundary_counts = []
    if len(class_ranges) != 2:
        return False
    for name in FEATURES:
        (_, lower_max), (upper_min, _) = sorted(row[name] for row in class_ranges)
        if lower_max < upper_min:
            boundary_counts.append(
                F.least(*[F.count_if(df[name] == x) for x in (lower_max, upper_min)])
            )
    return (
        bool(boundary_counts)
        and max(df.agg(*boundary_counts).first()) > _FREQUENT_VALUE_FRACTION * row_count
    )
