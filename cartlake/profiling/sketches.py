"""Approximate statistics from fixed-size sketches, in one pass without shuffling raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cartlake.functions.times import parse_iso_month
from cartlake.profiling.distributions import stack_columns
from cartlake.profiling.tables import column_statistics
from cartlake.silver.cleaners import active_orders
from cartlake.storage.batches import BatchTable

# HyperLogLog with 2^14 registers has a relative error of about 0.8%. Values are hashed first
# because the sketch supports few input types and ignores empty strings.
_HLL_SKETCH_SQL = "hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), 14)"
_SUMMARY_SCHEMA = (
    "month string, order_rows bigint, orders binary, customers binary, batch_id string"
)


def column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    estimate_sql = f"hll_sketch_estimate({_HLL_SKETCH_SQL})"
    return column_statistics(tables, approx_distinct=estimate_sql).drop("data_type")


def percentiles(
    columns: Mapping[str, DataFrame],
    ranks: Sequence[int] = (25, 50, 75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate percentiles with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("value", [rank / 100 for rank in ranks], accuracy)
    estimates_by_rank = F.map_from_arrays(F.lit(list(ranks)), "estimates")
    return (
        stack_columns(columns)
        .groupBy("measure")
        .agg(F.expr("count(*) AS value_count"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_rank).alias("percentile", "approx_value"))
        .select("measure", "percentile", "value_count", "approx_value")
    )


def write_monthly_sketches(orders: DataFrame, sketch_table: BatchTable) -> None:
    """Write HLL sketches of the order and customer IDs of active orders per batch and month.

    Late-arriving batches add to existing months; reprocessing a batch overwrites its own sketches.
    """
    sketches = (
        active_orders(orders)
        .groupBy(parse_iso_month(F.col("order_date")).alias("month"), "batch_id")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr(_HLL_SKETCH_SQL.format("order_id")).alias("orders"),
            F.expr(_HLL_SKETCH_SQL.format("customer_id")).alias("customers"),
        )
    )
    sketch_table.write_batches(sketches.dropna(subset=["month"]))


def monthly_activity(sketch_table: BatchTable) -> DataFrame:
    """Estimate distinct orders and active customers per month from the stored sketches."""
    return _estimate_activity(
        sketch_table.read(_SUMMARY_SCHEMA).groupBy(F.col("month").alias("period"))
    )


def activity_between(
    sketch_table: BatchTable,
    period: str,
    first_month: str = "0001-01",
    last_month: str = "9999-12",
) -> DataFrame:
    """Estimate distinct orders and customers over an inclusive month range by merging sketches."""
    sketches = sketch_table.read(_SUMMARY_SCHEMA).filter(
        F.col("month").between(first_month, last_month)
    )
    return _estimate_activity(sketches.groupBy()).select(
        F.lit(period).alias("period"), "*"
    )


def _estimate_activity(grouped_sketches: GroupedData) -> DataFrame:
    return grouped_sketches.agg(
        F.expr("coalesce(sum(order_rows), 0) AS order_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )
