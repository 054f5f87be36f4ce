"""Exploratory analysis of orders and returns. All metrics include cancelled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_mean, money_share, money_sum
from cartlake.gold.kpis import order_categories, order_rows_per_customer
from cartlake.operators.ranking import top_k


def mean_amount_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the unrounded mean order amount per customer segment."""
    mean = money_share(money_sum(F.col("spend")), F.sum("amounts"))
    return (
        _spend_per_customer(orders)
        .join(customers.filter("segment IS NOT NULL"), "customer_id")
        .groupBy("segment")
        .agg(mean.alias("avg_order_value"))
    )


def most_returned_categories(
    returns: DataFrame, items: DataFrame, products: DataFrame, k: int = 8
) -> DataFrame:
    """Find the top ``k`` categories by number of return rows on their orders."""
    returns_per_order = returns.groupBy("order_id").agg(F.expr("count(*) AS returned"))
    returns_per_category = (
        returns_per_order.join(order_categories(items, products), "order_id")
        .groupBy("category_name")
        .agg(F.expr("sum(returned) AS return_count"))
    )
    return top_k(returns_per_category, k, "return_count", "category_name")


def order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count order rows per customer. The count is null for customers with no orders."""
    customer_ids = customers.select("customer_id")
    return customer_ids.join(order_rows_per_customer(orders), "customer_id", "left")


def amount_and_repeat_correlation(orders: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between order amount and a repeat-customer flag.

    For a binary flag this is the point-biserial correlation, which works from the two group
    means and so avoids joining the flag back to the orders.
    """
    customer_spend = _spend_per_customer(orders).withColumn(
        "repeats", F.expr("customer_id IS NOT NULL AND order_count > 1")
    )
    repeat_share = F.expr("try_divide(sum(if(repeats, amounts, 0)), sum(amounts))")
    repeat_mean, single_mean = (
        F.expr(
            f"try_divide(sum(spend) FILTER (WHERE {cond}), sum(amounts) FILTER (WHERE {cond}))"
        )
        for cond in ("repeats", "NOT repeats")
    )
    totals = customer_spend.agg(
        F.expr("coalesce(sum(amounts), 0) AS pair_count"),
        ((repeat_mean - single_mean) * F.sqrt(repeat_share * (1 - repeat_share))).alias(
            "spread"
        ),
    )
    # Floating-point error leaves the standard deviation of a constant column slightly above 0.
    has_variance = F.min("total_amount") < F.max("total_amount")
    stddev = orders.agg(F.when(has_variance, F.stddev_pop("total_amount"))).scalar()
    return totals.select(
        "pair_count", F.try_divide("spread", stddev).alias("correlation")
    )


def promotion_effect(orders: DataFrame) -> DataFrame:
    """Compute the mean and total amount of orders with and without a promotion."""
    amount = F.col("total_amount")
    promo_group = F.expr(
        "if(promo_id IS NULL, 'No promo', 'With promo') AS promo_group"
    )
    return orders.groupBy(promo_group).agg(
        money_mean(amount).alias("avg_amount"),
        F.coalesce(money_sum(amount), F.lit(0.0)).alias("total_amount"),
    )


def _spend_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        money_sum(F.col("total_amount")).alias("spend"),
        F.expr("count(total_amount) AS amounts"),
        F.expr("count(order_id) AS order_count"),
    )
