"""Classification metrics for training runs and logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.ranking import with_running_totals

METRICS = ("accuracy", "precision", "recall", "f1", "auc_roc")

# Maps each confusion matrix cell to its (actual, predicted) values.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and ``METRICS`` for each group with valid predictions, to four decimals.

    ROC AUC is exact: it is the fraction of positive-negative pairs in which the positive scores
    higher, with ties counting as half. It is null if either class is absent.
    """
    counts_by_score = _confusion_counts(
        predictions, [*group_cols, "confidence_score"]
    ).selectExpr("*", "tn + fp AS negatives")
    cumulative_counts = with_running_totals(
        counts_by_score, group_cols, ["confidence_score"], ["negatives"]
    )
    totals = cumulative_counts.groupBy(*group_cols).agg(
        *[F.expr(f"sum({cell}) AS {cell}") for cell in _CONFUSION_CELLS],
        F.expr(
            "sum(cast(tp + fn AS decimal(18)) * (2 * negatives_before + negatives)) half_wins"
        ),
    )
    return totals.filter("tp IS NOT NULL").selectExpr(
        *group_cols,
        "tn + fp + fn + tp AS prediction_count",
        "bround((tn + tp) / (tn + fp + fn + tp), 4) AS accuracy",
        "bround(coalesce(try_divide(tp, tp + fp), 0), 4) AS precision",
        "bround(coalesce(try_divide(tp, tp + fn), 0), 4) AS recall",
        "bround(coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0), 4) AS f1",
        "bround(try_divide(double(half_wins), 2d * (tp + fn) * (tn + fp)), 4) AS auc_roc",
    )


def f1_score(predictions: DataFrame) -> float:
    """Return the unrounded F1 score for class 1, or 0 if it is undefined."""
    counts = _confusion_counts(predictions, []).first()
    return 2 * counts.tp / (2 * counts.tp + counts.fp + counts.fn) if counts.tp else 0.0


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero-count cells."""
    cells = ", ".join(
        f"struct({actual} AS actual_value, {predicted} AS predicted_value, {cell} prediction_count)"
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return _confusion_counts(predictions, group_cols).selectExpr(
        *group_cols, f"inline(array({cells}))"
    )


def bias_by_segment(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare predicted and actual churn by model version and segment (null if unmatched)."""
    counts_by_segment = (
        _confusion_counts(predictions, ["model_version", "customer_id"])
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("model_version", "segment")
        .agg(*[F.expr(f"sum({cell}) AS {cell}") for cell in _CONFUSION_CELLS])
        .withColumn("prediction_count", F.expr("tn + fp + fn + tp"))
    )
    return counts_by_segment.selectExpr(
        "model_version",
        "segment",
        "prediction_count",
        "(fp + tp) / prediction_count AS predicted_rate",
        "(fn + tp) / prediction_count AS actual_rate",
        "try_divide(fp, tn + fp) AS false_positive_rate",
    )


def _confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts over rows with a valid label, prediction and score."""
    valid_df = predictions.filter(
        "actual_value IN (0, 1) AND predicted_value IN (0, 1)"
        " AND confidence_score IS NOT NULL AND NOT isnan(confidence_score)"
    )
    return valid_df.groupBy(*group_cols).agg(
        *[
            F.expr(
                f"count_if(actual_value = {actual} AND predicted_value = {predicted}) AS {cell}"
            )
            for cell, (actual, predicted) in _CONFUSION_CELLS.items()
        ]
    )
