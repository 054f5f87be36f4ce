"""Named queries for the churn features."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.defaults import BACKFILL_DATES, FEATURE_DATE
from cartlake.features import customer
from cartlake.features.customer import FEATURES, KEY_COLUMNS, LABEL
from cartlake.features.job import backfill, build_snapshot
from cartlake.lake import Lake
from cartlake.profiling.distributions import describe
from cartlake.runtime import materialize
from cartlake.silver.tables import Silver

_DATES = [FEATURE_DATE]


def features_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, spend, promotion usage and the churn label per customer."""
    return _build_order_history(Silver.from_extracts(spark, data_dir)).select(
        "customer_id",
        "days_since_last_order",
        "order_count_30d",
        "order_count_90d",
        "avg_order_value_90d",
        "total_spend_lifetime",
        "is_high_value",
        "promo_usage_rate",
        LABEL,
    )


def features_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return count, order count and return rate per customer."""
    silver = Silver.from_extracts(spark, data_dir)
    features = customer.with_return_rate(
        _build_order_history(silver), silver["returns"], silver["orders"], _DATES
    )
    return features.select("customer_id", "return_count", "total_orders", "return_rate")


def features_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day session count and cart abandonment metrics per customer."""
    silver = Silver.from_extracts(spark, data_dir)
    profile = customer.build_customer_profile(silver["customers"], _DATES)
    return customer.with_engagement(
        profile, silver["clickstream_events"], _DATES
    ).select(
        "customer_id",
        "session_count_7d",
        "cart_adds",
        "purchases",
        "cart_abandonment_rate",
    )


def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve features and the label for every customer, and return the snapshot."""
    store = Lake.scratch(spark).feature_store
    build_snapshot(Silver.from_extracts(spark, data_dir), store, FEATURE_DATE)
    return store.read(FEATURE_DATE).select(*KEY_COLUMNS, *FEATURES, LABEL)


def feature_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store for four dates and return all snapshots."""
    store = Lake.scratch(spark).feature_store
    backfill(Silver.from_extracts(spark, data_dir), store, BACKFILL_DATES)
    return store.history().select(*KEY_COLUMNS, *FEATURES, LABEL)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every feature and the label."""
    features = customer.build_customer_features(
        Silver.from_extracts(spark, data_dir), _DATES
    )
    summary = describe(materialize(features), [*FEATURES, LABEL])
    return summary.withColumnRenamed("measure", "feature")


def _build_order_history(silver: Silver) -> DataFrame:
    profile = customer.build_customer_profile(silver["customers"], _DATES)
    return customer.with_order_history(profile, silver["orders"], _DATES)
