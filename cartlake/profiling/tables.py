"""Table profiling: row counts, null rates, distinct counts and duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import percent
from cartlake.operators.ranking import top_k
from cartlake.runtime import union_all


def column_statistics(tables: Mapping[str, DataFrame], **aggregates: str) -> DataFrame:
    """Return one row of statistics per table and column, scanning each table once.

    Each row contains ``data_type``, ``row_count``, ``null_count`` and the given SQL aggregates,
    where ``{0}`` is a placeholder for the column name.
    """
    aggregates = {
        "row_count": "count(*)",
        "null_count": "count_if({0} IS NULL)",
        **aggregates,
    }

    def build_stats_expr(column: str, data_type: str) -> str:
        agg_exprs = [
            f"{sql.format(f'`{column}`')} AS {name}" for name, sql in aggregates.items()
        ]
        return f"struct({column!r} AS column_name, {data_type!r} AS data_type, {', '.join(agg_exprs)})"

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(build_stats_expr(*column) for column in df.dtypes)
        return df.selectExpr(f"array({stats_sql}) AS entries").select(
            F.lit(name).alias("table_name"), F.inline("entries")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts for each table."""
    return union_all(
        df.selectExpr(
            f"{name!r} AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} column_count",
        )
        for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, null percentage and exact distinct count of each column."""
    return column_statistics(tables, distinct_count="count(DISTINCT {0})").select(
        "table_name",
        "column_name",
        "data_type",
        _rounded_null_percent(),
        "distinct_count",
    )


def null_rates(
    tables: Mapping[str, DataFrame], threshold_percent: float = 5
) -> DataFrame:
    """Return null percentages for columns with nulls, flagging those above the threshold."""
    return (
        column_statistics(tables)
        .filter("null_count > 0")
        .select("table_name", "column_name", _rounded_null_percent())
        .withColumn("above_threshold", F.col("null_pct") > threshold_percent)
    )


def stacked_null_rates(tables: Mapping[str, DataFrame], k: int = 15) -> DataFrame:
    """Union the tables and return the top ``k`` columns by null rate; missing columns are null."""
    null_stats = column_statistics({"stacked": union_all(tables.values())}).filter(
        "null_count > 0"
    )
    null_pct = percent(F.col("null_count"), "row_count").alias("null_pct")
    return top_k(
        null_stats.select("column_name", null_pct), k, "null_pct", "column_name"
    )


def duplicate_keys(
    tables: Mapping[str, DataFrame], key_columns: Mapping[str, str]
) -> DataFrame:
    """Count duplicates per table, excluding the first row per key. Null keys form one group."""
    return union_all(
        df.groupBy(key_columns[name])
        .agg(F.expr("count(*) - 1 AS surplus"))
        .selectExpr(
            f"{name!r} AS table_name",
            f"{key_columns[name]!r} AS key_column",
            "coalesce(sum(surplus), 0) AS duplicate_rows",
        )
        for name, df in tables.items()
    )


def _rounded_null_percent() -> Column:
    return F.bround(percent(F.col("null_count"), "row_count"), 1).alias("null_pct")
