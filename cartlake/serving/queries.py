"""Named queries for the serving layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import RUN_DATE
from cartlake.gold.job import KPI_INPUTS, publish_kpis
from cartlake.gold.queries import kpi_return_rate_by_category
from cartlake.lake import Lake
from cartlake.schemas import ENTITIES
from cartlake.serving import dashboards
from cartlake.serving.views import refresh_dashboard, register_views, count_view_rows
from cartlake.silver.tables import Silver


def dashboard_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV, order count, average order value and active customers."""
    return dashboards.executive(Silver.from_extracts(spark, data_dir)["orders"])


def dashboard_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value (LTV) and tier."""
    silver = Silver.from_extracts(spark, data_dir)
    return dashboards.customer_ltv(silver["customers"], silver["orders"])


def dashboard_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average stock, write-off count and inventory record count per category."""
    silver = Silver.from_extracts(spark, data_dir)
    return dashboards.inventory_health(silver["inventory"], silver["products"])


def ltv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average lifetime value per tier."""
    return dashboards.tier_summary(dashboard_customer_ltv(spark, data_dir))


def top_stock_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by average stock, with their write-off counts."""
    return dashboards.top_categories_by_stock(
        dashboard_inventory_health(spark, data_dir)
    )


def ranked_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category return rates as percentages, highest first, with the high-risk threshold."""
    percentages = dashboards.return_rate_percentages(
        kpi_return_rate_by_category(spark, data_dir)
    )
    return percentages.orderBy(F.desc("return_pct"), "category_name")


def serving_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, register the fifteen SQL views and return their row counts."""
    return count_view_rows(
        spark, register_views(_build_published_lake(spark, data_dir, ENTITIES))
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the four dashboard panels, read through the SQL views."""
    return refresh_dashboard(_build_published_lake(spark, data_dir, KPI_INPUTS))


def _build_published_lake(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> Lake:
    lake = Lake.scratch(spark)
    silver = Silver.from_extracts(spark, data_dir).publish(
        lake.silver, RUN_DATE, *tables
    )
    publish_kpis(silver, lake.gold, RUN_DATE)
    return lake
