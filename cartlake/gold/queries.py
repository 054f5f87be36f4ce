"""Named queries for the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.bronze import feeds
from cartlake.defaults import RUN_DATE
from cartlake.gold import crosschecks, kpis
from cartlake.gold.funnel import conversion_funnel
from cartlake.gold.incremental import DailyGmvLedger, build_gmv_facts
from cartlake.gold.job import KPI_INPUTS, publish_kpis, read_published_kpis
from cartlake.lake import Lake
from cartlake.operators.dedup import deduplicate_keep_first
from cartlake.runtime import new_scratch_path
from cartlake.silver.cleaners import clean_order_items, clean_orders
from cartlake.silver.tables import Silver
from cartlake.sources.tables import ParquetSources


def kpi_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross merchandise value from the line items of non-cancelled orders."""
    silver = Silver.from_extracts(spark, data_dir)
    return kpis.daily_gmv(silver["orders"], silver["order_items"])


def kpi_aov_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value and order count per customer segment."""
    silver = Silver.from_extracts(spark, data_dir)
    return kpis.aov_by_segment(silver["orders"], silver["customers"])


def kpi_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ordering customers who ordered at least twice."""
    return kpis.repeat_purchase_rate(Silver.from_extracts(spark, data_dir)["orders"])


def kpi_return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per product category and flag rates above 15 percent."""
    silver = Silver.from_extracts(spark, data_dir)
    return kpis.return_rate_by_category(
        silver["order_items"], silver["products"], silver["returns"]
    )


def kpi_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average inventory value per product and flag dead stock."""
    silver = Silver.from_extracts(spark, data_dir)
    return kpis.inventory_turnover(silver["inventory"], silver["products"])


def gold_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPIs from a stored silver snapshot and return all published values."""
    lake = Lake.scratch(spark)
    silver = Silver.from_extracts(spark, data_dir).publish(
        lake.silver, RUN_DATE, *KPI_INPUTS
    )
    publish_kpis(silver, lake.gold, RUN_DATE)
    return read_published_kpis(lake.gold, RUN_DATE)


def gmv_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV from the first record per key, so replayed extracts cannot inflate it."""
    sources = ParquetSources(spark, data_dir)
    return kpis.daily_gmv(
        clean_orders(
            deduplicate_keep_first(sources.table("shop_orders"), ["order_id"])
        ),
        clean_order_items(
            deduplicate_keep_first(sources.table("order_items"), ["order_item_id"])
        ),
    )


def gmv_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored daily GMV for each extract and return the change log."""
    silver = Silver.from_extracts(spark, data_dir)
    ledger = DailyGmvLedger(spark, new_scratch_path(spark, "gmv"))
    ledger.apply(build_gmv_facts(silver["orders"], silver["order_items"]))
    return ledger.change_log()


def gmv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly GMV from order totals against GMV from line items."""
    silver = Silver.from_extracts(spark, data_dir)
    return crosschecks.reconcile_gmv(silver["orders"], silver["order_items"])


def session_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage: view, click, cart, checkout and purchase."""
    return conversion_funnel(
        Silver.from_extracts(spark, data_dir)["clickstream_events"]
    )


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's orders, revenue and usage outside its validity period."""
    promotions = ParquetSources(spark, data_dir).table("promotions")
    return crosschecks.promotion_usage(
        promotions, Silver.from_extracts(spark, data_dir)["orders"]
    )


def product_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise offers, reported sales, reviews and images per product to find coverage gaps."""
    sources = ParquetSources(spark, data_dir)
    parsed_feeds = [
        feed.parse(sources.table(feed.source)).rows
        for feed in (feeds.CATALOGUE, feeds.WEEKLY_SALES, feeds.REVIEWS, feeds.IMAGES)
    ]
    return crosschecks.source_coverage(sources.table("products"), *parsed_feeds)
