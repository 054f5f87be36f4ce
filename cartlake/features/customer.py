"""Twelve point-in-time churn features and the label, as of the start of each feature date.

Each fact table is read once regardless of the number of dates, and is aggregated per customer and
date before joining, so a hot key such as a high-traffic guest account does not skew the join.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_mean, money_sum, ratio_or_zero
from cartlake.functions.times import parse_iso_date, utc_midnight
from cartlake.silver.tables import Silver

FEATURES = (
    "days_since_last_order",
    "order_count_30d",
    "order_count_90d",
    "avg_order_value_90d",
    "total_spend_lifetime",
    "return_rate",
    "promo_usage_rate",
    "session_count_7d",
    "cart_abandonment_rate",
    "customer_segment_encoded",
    "days_since_signup",
    "is_high_value",
)
LABEL = "churned"
KEY_COLUMNS = ["customer_id", "feature_date"]
FEATURE_INPUTS = ("customers", "orders", "returns", "clickstream_events")

CHURN_DAYS = 30
MAX_RECENCY_DAYS = 365
HIGH_VALUE_SPEND = 5000
IS_CART_EVENT = "event_type IN ('add_to_cart', 'purchase')"


def build_customer_features(silver: Silver, dates: Sequence[date]) -> DataFrame:
    """Build one feature row per customer and date, including dates before signup."""
    df = build_customer_profile(silver["customers"], dates)
    df = with_order_history(df, silver["orders"], dates)
    df = with_return_rate(df, silver["returns"], silver["orders"], dates)
    df = with_engagement(df, silver["clickstream_events"], dates)
    return df.selectExpr(*KEY_COLUMNS, *FEATURES, LABEL)


def build_customer_profile(customers: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return segment and account age per customer and date. Unknown segments default to regular."""
    return _explode_feature_dates(customers, dates).selectExpr(
        *KEY_COLUMNS,
        "CASE segment WHEN 'premium' THEN 2 WHEN 'occasional' THEN 0 ELSE 1 END"
        " AS customer_segment_encoded",
        "coalesce(datediff(feature_date, signup_date), 0) AS days_since_signup",
    )


def with_order_history(
    df: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add recency, frequency, spend, promotion usage and the label. Includes cancelled orders."""
    order_stats = (
        _expand_as_of_dates(orders, "order_date", dates)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("min(age) AS recency"),
            F.expr("count(order_id) AS total_orders"),
            F.expr("count(order_id) FILTER (WHERE age <= 30) AS order_count_30d"),
            F.expr("count(order_id) FILTER (WHERE age <= 90) AS order_count_90d"),
            F.expr("count(order_id, promo_id) AS promo_orders"),
            money_mean(F.expr("if(age <= 90, total_amount, NULL)")).alias(
                "avg_order_value_90d"
            ),
            money_sum(F.col("total_amount")).alias("total_spend_lifetime"),
        )
    )
    joined = _join_and_fill_defaults(df, order_stats, recency=MAX_RECENCY_DAYS)
    return joined.withColumns(
        {
            "days_since_last_order": F.expr(f"least(recency, {MAX_RECENCY_DAYS})"),
            "is_high_value": F.expr(f"int(total_spend_lifetime > {HIGH_VALUE_SPEND})"),
            "promo_usage_rate": ratio_or_zero("promo_orders", "total_orders"),
            LABEL: F.expr(f"int(recency > {CHURN_DAYS})"),
        }
    ).drop("recency", "promo_orders")


def with_return_rate(
    df: DataFrame, returns: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add the ratio of returns to orders, capped at 1. ``df`` must contain ``total_orders``.

    A return with a null customer id is attributed to the lowest customer id on its order.
    """
    valid_returns = _expand_as_of_dates(
        returns.dropna(subset=["return_id", "order_id"]), "return_date", dates
    )
    identified = valid_returns.filter("customer_id IS NOT NULL").selectExpr(
        *KEY_COLUMNS, "1L AS returned"
    )
    anonymous = (
        valid_returns.filter("customer_id IS NULL")
        .groupBy("order_id", "feature_date")
        .agg(F.expr("count(*) AS returned"))
    )
    # Use a date-to-customer map to keep one row per order instead of one per order and date.
    buyer_map_entries = ", ".join(
        f"DATE '{day}', min(customer_id) FILTER (WHERE day <= DATE '{day}')"
        for day in set(dates)
    )
    order_buyers = (
        _filter_to_last_feature_date(orders, "order_date", dates)
        .groupBy("order_id")
        .agg(F.expr(f"map({buyer_map_entries}) AS buyer_on"))
    )
    attributed = anonymous.join(order_buyers, "order_id").selectExpr(
        "buyer_on[feature_date] AS customer_id", "feature_date", "returned"
    )
    return_counts = (
        identified.unionByName(attributed)
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr("sum(returned) AS return_count"))
    )
    return_rate = F.least(ratio_or_zero("return_count", "total_orders"), F.lit(1.0))
    return _join_and_fill_defaults(df, return_counts).withColumn(
        "return_rate", return_rate
    )


def with_engagement(
    df: DataFrame, events: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add the 7-day session count and lifetime cart abandonment rate, as of midnight UTC."""
    past_events = events.filter(
        F.col("event_timestamp") <= utc_midnight(F.lit(max(dates)))
    )
    feature_date = F.col("feature_date")
    event_time = F.col("event_timestamp")
    session_count = F.expr(
        "count(DISTINCT if(recent, session_id, NULL)) AS session_count_7d"
    )
    activity = (
        _explode_feature_dates(past_events, dates)
        .withColumn("recent", event_time >= utc_midnight(F.date_sub(feature_date, 7)))
        .filter(
            (event_time <= utc_midnight(feature_date))
            & F.expr(f"recent OR {IS_CART_EVENT}")
        )
        .groupBy(*KEY_COLUMNS)
        .agg(session_count, *cart_counts())
    )
    return with_abandonment_rate(_join_and_fill_defaults(df, activity))


def cart_counts() -> list[Column]:
    """Return aggregate expressions for the ``cart_adds`` and ``purchases`` event counts."""
    return [
        F.expr("count_if(event_type = 'add_to_cart') AS cart_adds"),
        F.expr("count_if(event_type = 'purchase') AS purchases"),
    ]


def with_abandonment_rate(counts: DataFrame) -> DataFrame:
    """Add the cart abandonment rate: the fraction of cart adds in excess of purchases."""
    abandoned = F.expr("greatest(cart_adds - purchases, 0)")
    return counts.withColumn(
        "cart_abandonment_rate", ratio_or_zero(abandoned, "cart_adds")
    )


def with_forward_label(
    features: DataFrame,
    orders: DataFrame,
    feature_date: date,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Add ``will_churn``: 1 if there is no order within ``horizon_days`` after the feature date.

    Unlike the backward-looking ``churned``, this label is not leaked by the features.
    """
    horizon = (feature_date + timedelta(1), feature_date + timedelta(horizon_days))
    future_orders = orders.filter(parse_iso_date(F.col("order_date")).between(*horizon))
    retained_customers = future_orders.selectExpr(
        "customer_id", "0 AS will_churn"
    ).distinct()
    return features.join(retained_customers, "customer_id", "left").fillna(
        1, ["will_churn"]
    )


def _explode_feature_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return df.withColumn("feature_date", F.explode(F.lit(sorted(set(dates)))))


def _filter_to_last_feature_date(
    facts: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Keep facts up to the last feature date and add the parsed ``day``, null if invalid."""
    # ISO dates sort lexicographically, and comparing the raw strings allows predicate pushdown.
    filtered = facts.filter(F.col(date_column) <= max(dates).isoformat())
    return filtered.withColumn("day", parse_iso_date(F.col(date_column)))


def _expand_as_of_dates(
    facts: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Repeat each fact for every feature date on or after it, adding its ``age`` in days."""
    exploded = _explode_feature_dates(
        _filter_to_last_feature_date(facts, date_column, dates), dates
    )
    return exploded.selectExpr(
        "*", "coalesce(datediff(feature_date, day), -1) age"
    ).filter("age >= 0")


def _join_and_fill_defaults(
    df: DataFrame, aggregates: DataFrame, **overrides: int
) -> DataFrame:
    defaults = {name: 0 for name in aggregates.columns if name not in KEY_COLUMNS}
    return df.join(aggregates, KEY_COLUMNS, "left").fillna(defaults | overrides)
