"""Serving job: register the silver, gold and dashboard tables as temporary SQL views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.lake import Lake
from cartlake.runtime import map_concurrently
from cartlake.serving import dashboards
from cartlake.silver.tables import Silver
from cartlake.storage.folders import MissingTableError

log = logging.getLogger(__name__)

SILVER_VIEWS = {
    "silver_customers": "customers",
    "silver_orders": "orders",
    "silver_order_items": "order_items",
    "silver_products": "products",
    "silver_inventory": "inventory",
    "silver_returns": "returns",
    "silver_clickstream": "clickstream_events",
}
KPI_VIEWS = {
    "kpi_gmv": "kpi_01_gmv",
    "kpi_return_rate_by_cat": "kpi_06_return_rate_by_category",
    "kpi_inventory_turnover": "kpi_07_inventory_turnover",
    "kpi_aov": "kpi_08_aov",
    "kpi_repeat_purchase_rate": "kpi_09_repeat_purchase_rate",
}
# Maps each dashboard view to its builder function and the silver views it depends on.
DASHBOARD_VIEWS = {
    "dashboard_executive": (
        lambda orders: dashboards.executive(orders).orderBy(F.asc_nulls_last("month")),
        ["silver_orders"],
    ),
    "dashboard_customer_ltv": (
        dashboards.customer_ltv,
        ["silver_customers", "silver_orders"],
    ),
    "dashboard_inventory_health": (
        lambda *tables: dashboards.inventory_health(*tables).orderBy(
            F.desc("avg_stock")
        ),
        ["silver_inventory", "silver_products"],
    ),
}

_SERVED_LAKE_SETTING = "spark.cartlake.serving.lake"


def register_views(lake: Lake) -> list[str]:
    """Create or replace temporary views over the latest snapshots and return their names.

    All views in a layer use the same snapshot date. Tables with no data files are skipped with a
    warning, as are the dashboard views that depend on them.
    """
    spark = lake.spark
    silver = Silver.from_store(lake.silver)
    kpi_snapshot_date = lake.gold.latest_common_day(KPI_VIEWS.values())

    def load_table(view: str) -> DataFrame | None:
        try:
            if view in KPI_VIEWS:
                return lake.gold.read(KPI_VIEWS[view], kpi_snapshot_date)
            return silver[SILVER_VIEWS[view]]
        except MissingTableError:
            return None

    def register_view(view: str, df: DataFrame | None) -> None:
        if df is None:
            log.warning(
                "Skipping the view %s, because a table behind it has no files", view
            )
            spark.catalog.dropTempView(view)
        else:
            df.createOrReplaceTempView(view)
            registered_views.append(view)

    registered_views: list[str] = []
    base_views = [*SILVER_VIEWS, *KPI_VIEWS]
    for view, df in zip(
        base_views, map_concurrently(spark, load_table, base_views), strict=True
    ):
        register_view(view, df)
    for view, (build_view, input_views) in DASHBOARD_VIEWS.items():
        has_inputs = set(input_views) <= set(registered_views)
        register_view(
            view, build_view(*map(spark.table, input_views)) if has_inputs else None
        )
    spark.conf.set(_SERVED_LAKE_SETTING, lake.root)
    return registered_views


def dashboard_views_exist(lake: Lake) -> bool:
    """Return whether all three dashboard views are registered in the session for this lake."""
    is_same_lake = lake.spark.conf.get(_SERVED_LAKE_SETTING, None) == lake.root
    return is_same_lake and all(map(lake.spark.catalog.tableExists, DASHBOARD_VIEWS))


def refresh_dashboard(lake: Lake) -> DataFrame:
    """Build the four panels, registering views only if a dashboard view is missing for the lake."""
    if not dashboard_views_exist(lake):
        register_views(lake)
    return dashboards.build_dashboard_panels(
        *map(lake.spark.table, [*DASHBOARD_VIEWS, "kpi_return_rate_by_cat"])
    )


def count_view_rows(spark: SparkSession, views: list[str]) -> DataFrame:
    """Return the row count of each SQL view."""
    queries = [
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in views
    ]
    return spark.sql(" UNION ALL ".join(queries))
