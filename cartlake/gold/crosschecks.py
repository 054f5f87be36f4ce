"""Cross-source reconciliation reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import (
    DECIMAL_NUMBER_PATTERN,
    money_sum,
    parse_amount,
    parse_decimal,
)
from cartlake.functions.times import parse_iso_date, parse_iso_month
from cartlake.gold.kpis import line_revenue
from cartlake.operators.dedup import deduplicate_keep_first
from cartlake.runtime import union_all
from cartlake.silver.cleaners import active_orders


def reconcile_gmv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare monthly GMV from order totals with GMV from line items.

    Discounts and shipping cause expected differences; a jump in the ratio suggests missing items.
    """
    order_totals = (
        active_orders(orders)
        .groupBy("order_id", parse_iso_month(F.col("order_date")).alias("month"))
        .agg(
            F.expr("count(*) AS copies"),
            money_sum(F.col("total_amount")).alias("total"),
        )
    )
    row_count = F.col("copies")
    monthly_gmv = (
        order_totals.join(line_revenue(items), "order_id", "left")
        .groupBy("month")
        .agg(
            money_sum(F.col("total")).alias("order_gmv"),
            money_sum(F.expr("coalesce(revenue, 0)"), row_count).alias("item_gmv"),
            F.expr("sum(if(revenue IS NULL, copies, 0)) AS orders_without_items"),
        )
    )
    return monthly_gmv.selectExpr(
        "month",
        "order_gmv",
        "item_gmv",
        "try_divide(order_gmv, item_gmv) AS gmv_ratio",
        "orders_without_items",
    )


def promotion_usage(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each promotion's order count, revenue and count of orders outside its date range."""
    terms = promotions.select("promo_id", "start_date", "end_date", "discount_pct")
    unique_promos = deduplicate_keep_first(
        terms.filter("promo_id IS NOT NULL"), ["promo_id"]
    ).withColumn("discount_pct", parse_amount(F.col("discount_pct"), "%"))
    daily_usage = (
        active_orders(orders)
        .groupBy("promo_id", parse_iso_date(F.col("order_date")).alias("day"))
        .agg(
            F.expr("count(*) AS uses"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
    )
    day = F.col("day")
    outside_period = (day < parse_iso_date(F.col("start_date"))) | (
        day > parse_iso_date(F.col("end_date"))
    )
    return (
        unique_promos.join(daily_usage, "promo_id", "left")
        .groupBy("promo_id", "discount_pct")
        .agg(
            F.sum("uses").alias("order_rows"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.sum(F.when(outside_period, F.col("uses"))).alias("outside_period_rows"),
        )
        .fillna(0, ["order_rows", "revenue", "outside_period_rows"])
    )


def source_coverage(
    products: DataFrame,
    offers: DataFrame,
    weekly_sales: DataFrame,
    reviews: DataFrame,
    images: DataFrame,
) -> DataFrame:
    """Summarise the four file feeds per product, using one shuffle instead of four joins."""
    price = F.when(
        F.col("price").rlike(DECIMAL_NUMBER_PATTERN), parse_decimal(F.col("price"))
    )
    units = F.when(
        F.col("units_sold").rlike(r"^\d{1,9}\z"), F.col("units_sold").cast("bigint")
    )
    product_records = union_all(
        [
            products.selectExpr("product_id", "true AS listed"),
            offers.select(
                "product_id", F.lit(True).alias("offered"), price.alias("price")
            ),
            weekly_sales.select("product_id", units.alias("units")),
            reviews.selectExpr("product_id", "true AS reviewed"),
            images.selectExpr(
                "product_id", "NOT (is_corrupt OR is_truncated) AS intact"
            ),
        ]
    )
    return (
        product_records.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("bool_or(listed) AS listed"),
            F.expr("count(offered) AS catalogue_offers"),
            F.expr("min(price) AS lowest_offer"),
            F.expr("coalesce(sum(units), 0) AS reported_units"),
            F.expr("count(reviewed) AS review_count"),
            F.expr("count_if(intact) > 0 AS has_intact_image"),
        )
        .filter("listed")
        .drop("listed")
    )
