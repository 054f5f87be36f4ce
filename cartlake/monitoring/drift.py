"""Feature drift metrics between reference and current windows. Larger scores mean more drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.features.customer import FEATURES
from cartlake.monitoring.windows import DriftWindows
from cartlake.operators.histogram import histogram, unpivot_measures
from cartlake.operators.ranking import with_running_totals

DRIFT_THRESHOLD = 0.2
RETRAIN_FRACTION = 0.3
METHODS = ("psi", "distance")

_SAMPLE_SIZE_THRESHOLD = 10
_EMPTY_BIN_EPSILON = 1e-6
_MIN_STDDEV = 0.001
_LOW_CARDINALITY_THRESHOLD = 5


def compute_psi(
    windows: DriftWindows, features: Sequence[str] = FEATURES, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) using equal-width bins of the reference range.

    Features with too few values in either window are omitted.
    """
    values = unpivot_measures(windows.rows, features, keep=["is_reference"])
    window_filters = {
        "older": F.col("is_reference"),
        "newer": F.expr("NOT is_reference"),
    }
    binned = histogram(
        values,
        dict.fromkeys(features, bins),
        window_filters,
        values.filter("is_reference"),
    )
    proportions = binned.filter(
        f"least(older_total, newer_total) > {_SAMPLE_SIZE_THRESHOLD}"
    ).select(
        F.col("measure").alias("feature"),
        (F.expr("older / older_total") + _EMPTY_BIN_EPSILON).alias("r"),
        (F.expr("newer / newer_total") + _EMPTY_BIN_EPSILON).alias("c"),
    )
    return proportions.groupBy("feature").agg(
        F.expr("bround(sum((c - r) * ln(c / r)), 4) AS psi")
    )


def compute_distribution_distances(
    windows: DriftWindows, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact distances between the windows' empirical distributions, without binning.

    Returns Kolmogorov-Smirnov, Wasserstein-1 scaled by the reference standard deviation, and,
    for low-cardinality features, Jensen-Shannon distances.
    """
    values = unpivot_measures(windows.rows, features, keep=["is_reference"]).filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy("measure", "value").agg(
        F.expr("count_if(is_reference) AS older"),
        F.expr("count_if(NOT is_reference) AS newer"),
    )
    cdf_steps = (
        with_running_totals(counts, ["measure"], ["value"], ["older", "newer"])
        .filter("older_total > 0 AND newer_total > 0")
        .selectExpr(
            "measure",
            "value",
            "older / older_total AS p",
            "newer / newer_total AS q",
            "abs(older_before / older_total - newer_before / newer_total) AS gap_below",
            "abs((older_before + older) / older_total - (newer_before + newer) / newer_total) gap",
        )
    )
    relative_entropy = "if({0} > 0, {0} * ln(2 * {0} / (p + q)), 0)"
    distances = cdf_steps.groupBy("measure").agg(
        F.expr("max(gap) AS ks"),
        # Summation by parts gives the area between the CDFs without needing lead().
        F.expr("abs(sum(value * (gap_below - gap))) AS area"),
        F.expr(
            f"sum({relative_entropy.format('p')} + {relative_entropy.format('q')}) / 2 AS js"
        ),
        F.expr("count(*) AS levels"),
    )
    reference_stddev = (
        values.filter("is_reference")
        .groupBy("measure")
        .agg(F.expr("stddev_pop(value) sigma"))
    )
    return distances.join(reference_stddev, "measure").selectExpr(
        "measure AS feature",
        "bround(ks, 4) AS ks_distance",
        f"bround(area / greatest(sigma, {_MIN_STDDEV}), 4) AS wasserstein_scaled",
        f"if(levels <= {_LOW_CARDINALITY_THRESHOLD}, bround(sqrt(abs(js)), 4), NULL) AS js_distance",
    )


def drift_scores(windows: DriftWindows, method: str = "psi") -> DataFrame:
    """Return each feature's ``score`` and ``drift_method``, using one of ``METHODS``.

    The ``distance`` method uses Jensen-Shannon for low-cardinality features, else Wasserstein.
    """
    if method not in METHODS:
        raise ValueError(f"Expected a drift method among {METHODS}")
    if method == "psi":
        scores = compute_psi(windows)
        return scores.selectExpr("feature", "psi AS score", "'psi' AS drift_method")
    return compute_distribution_distances(windows).selectExpr(
        "feature",
        "coalesce(js_distance, wasserstein_scaled) AS score",
        "nvl2(js_distance, 'js_distance', 'wasserstein_scaled') AS drift_method",
    )


def build_drift_alert(
    scores: DataFrame,
    score_col: str = "psi",
    feature_count: int = len(FEATURES),
    threshold: float = DRIFT_THRESHOLD,
    retrain_fraction: float = RETRAIN_FRACTION,
) -> DataFrame:
    """Return one row with the drifted features, highest score first, and a retraining flag."""
    sorted_features_expr = (
        f"sort_array(collect_list(struct(-{score_col}, feature))).feature"
    )
    summary = scores.filter(F.col(score_col) > threshold).selectExpr(
        f"{sorted_features_expr} AS drifted_features",
        "int(count(*)) AS drifted_count",
        f"count(*) / {feature_count} AS drift_share",
    )
    return summary.withColumn("should_retrain", F.col("drift_share") > retrain_fraction)
