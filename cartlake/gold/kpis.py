"""The five business KPIs, computed from silver tables.

Silver retains duplicate rows, and the KPIs include them. Where duplicates would cause join
fan-out, each side is pre-aggregated and the counts are multiplied. Where distinct ids are needed
after a join, its hot keys are salted instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_mean, money_sum
from cartlake.operators.skew import HotKeys
from cartlake.runtime import materialize
from cartlake.silver.cleaners import active_orders

HIGH_RETURN_RATE = 0.15


def daily_gmv(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute daily gross merchandise value (GMV) from the line revenue of non-cancelled orders."""
    order_row_counts = (
        active_orders(orders)
        .filter("order_date IS NOT NULL")
        .groupBy("order_id", "order_date")
        .agg(F.expr("count(*) AS copies"))
    )
    return (
        order_row_counts.join(line_revenue(order_items), "order_id")
        .groupBy("order_date")
        .agg(money_sum(F.col("revenue"), F.col("copies")).alias("gmv"))
    )


def line_revenue(order_items: DataFrame) -> DataFrame:
    """Sum line item ``revenue`` per order."""
    revenue = money_sum(F.col("unit_price"), F.col("quantity"))
    return (
        order_items.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(revenue.alias("revenue"))
    )


def aov_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute average value and distinct count of non-cancelled orders per customer segment."""
    # An order id can appear under multiple customers, so count distinct ids after the join.
    sales = active_orders(orders).select("customer_id", "order_id", "total_amount")
    segments = customers.filter("segment IS NOT NULL").select("customer_id", "segment")
    aov = F.bround(money_mean(F.col("total_amount")), 2)
    return (
        HotKeys.of(orders, "customer_id")
        .join(sales, segments, spread_by="order_id")
        .groupBy("segment")
        .agg(aov.alias("aov"), F.expr("count(DISTINCT order_id) AS order_count"))
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Compute the share of ordering customers with 2+ order rows, including cancelled orders."""
    return order_rows_per_customer(orders).selectExpr(
        "'repeat_purchase_rate' AS metric",
        "bround(try_divide(count_if(order_count >= 2), count(*)), 4) AS value",
    )


def order_rows_per_customer(orders: DataFrame) -> DataFrame:
    """Count the rows with a non-null order id for each customer."""
    customer_orders = orders.filter("customer_id IS NOT NULL")
    return customer_orders.groupBy("customer_id").agg(
        F.expr("count(order_id) AS order_count")
    )


def return_rate_by_category(
    order_items: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    threshold: float = HIGH_RETURN_RATE,
) -> DataFrame:
    """Compute distinct returns per distinct order for each category.

    A return is attributed to every category in its order.
    """
    categories = materialize(order_categories(order_items, products))
    category_returns = HotKeys.of(returns, "order_id").join(
        returns.select("order_id", "return_id").distinct(),
        categories,
        spread_by="return_id",
    )
    order_counts = categories.groupBy("category_name").agg(
        F.expr("count(order_id) total_orders")
    )
    return_counts = category_returns.groupBy("category_name").agg(
        F.expr("count(DISTINCT return_id) AS return_count")
    )
    counts = order_counts.join(return_counts, "category_name", "left").fillna(
        0, ["return_count"]
    )
    return_rate = F.bround(F.try_divide("return_count", "total_orders"), 4)
    return counts.withColumns(
        {
            "return_rate": return_rate,
            "high_risk": F.coalesce(return_rate > threshold, F.lit(False)),
        }
    )


def order_categories(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct (``order_id``, ``category_name``) pairs, salting hot product keys."""
    order_products = order_items.select("order_id", "product_id")
    categories = products.select("product_id", "category_name").dropna().distinct()
    pairs = HotKeys.of(order_items, "product_id").join(
        order_products, categories, spread_by="order_id"
    )
    return pairs.select("order_id", "category_name").distinct()


def inventory_turnover(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the average inventory value per product.

    Naming follows the business's terminology: "turnover" ignores sales, and "dead stock" is any
    inventory with a positive value.
    """
    valid_inventory = inventory.filter("product_id IS NOT NULL")
    avg_stock = valid_inventory.groupBy("product_id").agg(
        F.expr("avg(stock_qty) AS stock")
    )
    avg_prices = products.groupBy("product_id").agg(
        money_mean(F.col("price")).alias("price")
    )
    return avg_stock.join(avg_prices, "product_id", "left").selectExpr(
        "product_id",
        "stock * price AS avg_inventory_value",
        "coalesce(stock * price > 0, false) AS is_dead_stock",
    )
