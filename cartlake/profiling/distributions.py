"""Exact univariate distribution statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import is_finite
from cartlake.operators.histogram import histogram, unpivot_measures
from cartlake.operators.ranking import quantiles, ranked_values
from cartlake.profiling.tables import column_statistics
from cartlake.runtime import materialize, union_all


def stack_columns(
    columns: Mapping[str, DataFrame], data_type: str = "double"
) -> DataFrame:
    """Stack the non-null values of each table's named column into ``measure`` and ``value``.

    Filters are not pushed down through ``unpivot``, so a lazily parsed column is parsed only once.
    """
    return union_all(
        df.select(F.col(name).cast(data_type)).unpivot([], name, "measure", "value")
        for name, df in columns.items()
    ).filter("value IS NOT NULL")


def histograms(columns: Mapping[str, DataFrame], bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of the finite values in columns from different tables."""
    values = stack_columns(columns).filter(is_finite(F.col("value")))
    return histogram(values, bins, {"value_count": F.lit(True)}).drop(
        "value_count_total"
    )


def value_counts(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each value's frequency and its share of the column's non-null rows."""
    counts = stack_columns(columns, "string").groupBy("measure", "value").count()
    # Safe to broadcast: one row per profiled column.
    totals = F.broadcast(counts.groupBy("measure").agg(F.expr("sum(count) AS total")))
    return counts.join(totals, "measure").selectExpr(
        "measure AS column_name",
        "value",
        "count AS row_count",
        "count / total AS share",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``DataFrame.summary``, but with null counts and exact, interpolated quartiles."""
    moments = column_statistics(
        {"described": df.select(*columns)},
        value_count="count({0})",
        mean="avg({0})",
        stddev="stddev_samp({0})",
    ).selectExpr(
        "column_name AS measure", "value_count", "null_count", "mean", "stddev"
    )
    order_statistics = (
        ranked_values(unpivot_measures(df, columns), ["measure"])
        .groupBy("measure")
        .agg(
            *quantiles(
                {"minimum": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "maximum": 1.0}
            )
        )
    )
    return moments.join(order_statistics, "measure", "left")


def box_statistics(df: DataFrame, column: str) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers and outlier count."""
    return _with_fences(df, column).selectExpr(
        "coalesce(sum(n), 0) AS value_count",
        "max(q1) AS q1",
        "max(median) AS median",
        "max(q3) AS q3",
        "min(if(value >= lower_fence, least(value, q1), q1)) AS lower_whisker",
        "max(if(value <= upper_fence, greatest(value, q3), q3)) AS upper_whisker",
        "coalesce(sum(n) FILTER (WHERE is_outlier), 0) AS outlier_count",
    )


def box_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the outlier values beyond the box plot whiskers, with their row counts."""
    outliers = _with_fences(df, column).filter("is_outlier")
    return outliers.selectExpr(f"value AS `{column}`", "n AS row_count")


def _with_fences(df: DataFrame, column: str) -> DataFrame:
    """Return value counts with quartiles, Tukey fences (1.5 * IQR) and an outlier flag."""
    ranked = materialize(ranked_values(df.selectExpr(f"`{column}` AS value"), []))
    quartiles = ranked.agg(*quantiles({"q1": 0.25, "median": 0.5, "q3": 0.75})).first()
    return (
        ranked.withColumns(
            {name: F.lit(q).cast("double") for name, q in quartiles.asDict().items()}
        )
        .selectExpr(
            "*",
            "q1 - 1.5 * (q3 - q1) AS lower_fence",
            "q3 + 1.5 * (q3 - q1) upper_fence",
        )
        .selectExpr("*", "value NOT BETWEEN lower_fence AND upper_fence AS is_outlier")
    )
