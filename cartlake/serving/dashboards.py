"""Dashboard tables. Unlike the KPIs, these keep null grouping keys, following SQL semantics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_mean, money_sum
from cartlake.functions.times import parse_iso_month
from cartlake.gold.kpis import HIGH_RETURN_RATE
from cartlake.operators.ranking import top_k
from cartlake.runtime import union_all
from cartlake.silver.cleaners import active_orders


def executive(orders: DataFrame) -> DataFrame:
    """Return monthly GMV (from order totals), order count, AOV and active customers."""
    amount = F.col("total_amount")
    return (
        active_orders(orders)
        .withColumn("month", parse_iso_month(F.col("order_date")))
        .groupBy("month")
        .agg(
            money_sum(amount).alias("gmv"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            money_mean(amount).alias("aov"),
            F.expr("count(DISTINCT customer_id) AS active_customers"),
        )
    )


def customer_ltv(
    customers: DataFrame,
    orders: DataFrame,
    high_threshold: float = 5000,
    mid_threshold: float = 1000,
) -> DataFrame:
    """Return each customer's lifetime value (LTV) and tier, including cancelled orders."""
    amount = F.col("total_amount")
    ltv = F.col("lifetime_value")
    customer_spend = orders.groupBy("customer_id").agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        money_sum(amount).alias("lifetime_value"),
        money_mean(amount).alias("avg_order_value"),
    )
    tier = (
        F.when(ltv > high_threshold, "High")
        .when(ltv > mid_threshold, "Mid")
        .otherwise("Low")
    )
    return (
        customers.select("customer_id", "segment", "city")
        .join(customer_spend, "customer_id", "left")
        .fillna(0, ["order_count"])
        .withColumn("ltv_tier", tier)
    )


def inventory_health(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return average stock, write-off count and inventory record count per category.

    Each inventory record is counted once per matching product row.
    """
    stock_by_product = inventory.groupBy("product_id").agg(
        F.expr("double(sum(stock_qty)) AS stock"),
        F.expr("count_if(is_writeoff) AS writeoffs"),
        F.expr("count(*) AS records"),
    )
    product_counts = products.groupBy("product_id", "category_name").agg(
        F.expr("count(*) AS copies")
    )
    return (
        stock_by_product.join(product_counts, "product_id")
        .groupBy("category_name")
        .agg(
            F.expr("sum(stock * copies) / sum(records * copies) AS avg_stock"),
            F.expr("sum(writeoffs * copies) AS writeoff_count"),
            F.expr("sum(records * copies) AS total_skus"),
        )
    )


def tier_summary(ltv: DataFrame) -> DataFrame:
    """Return the customer count and average lifetime value per tier."""
    avg_ltv = money_mean(F.col("lifetime_value"))
    return ltv.groupBy("ltv_tier").agg(
        F.expr("count(*) AS cnt"), avg_ltv.alias("avg_ltv")
    )


def top_categories_by_stock(stock_metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` categories with the highest average stock."""
    return top_k(stock_metrics, k, "avg_stock", "category_name")


def return_rate_percentages(return_rates: DataFrame) -> DataFrame:
    """Convert category return rates to percentages and add the high-risk threshold."""
    return return_rates.select(
        "category_name",
        F.expr("return_rate * 100 AS return_pct"),
        F.lit(round(HIGH_RETURN_RATE * 100, 2)).alias("threshold"),
        "high_risk",
    )


def build_dashboard_panels(
    monthly_sales: DataFrame,
    ltv: DataFrame,
    stock_metrics: DataFrame,
    return_rates: DataFrame,
) -> DataFrame:
    """Build the four panels' data: one row per month, tier or category, with its plot position."""

    def build_panel(
        df: DataFrame, panel: str, label_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{panel}' AS panel",
            f"{label_col} AS label",
            f"double({value_col}) AS value",
            *extra_cols,
        )

    percentages = return_rate_percentages(return_rates)
    panels = union_all(
        [
            build_panel(monthly_sales, "gmv_trend", "month", "gmv"),
            build_panel(tier_summary(ltv), "ltv_tiers", "ltv_tier", "cnt"),
            build_panel(
                top_categories_by_stock(stock_metrics),
                "top_stock",
                "category_name",
                "avg_stock",
            ),
            build_panel(
                percentages, "return_rates", "category_name", "return_pct", "threshold"
            ),
        ]
    )
    sort_key = F.expr("if(panel IN ('top_stock', 'return_rates'), value, NULL)")
    window = Window.partitionBy("panel").orderBy(
        sort_key.desc(), F.asc_nulls_last("label")
    )
    return panels.select(
        "panel",
        F.row_number().over(window).alias("position"),
        "label",
        "value",
        "threshold",
    )
