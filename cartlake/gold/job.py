"""The KPI job: publish the five KPIs from a silver snapshot as dated gold tables."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake.gold import kpis
from cartlake.operators.histogram import unpivot_measures
from cartlake.runtime import map_concurrently, union_all
from cartlake.silver.tables import Silver
from cartlake.storage.snapshots import SnapshotStore


class Kpi(NamedTuple):
    """A KPI's compute function and its silver input tables."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]


KPI_TABLES = {
    "kpi_01_gmv": Kpi(kpis.daily_gmv, ("orders", "order_items")),
    "kpi_06_return_rate_by_category": Kpi(
        kpis.return_rate_by_category, ("order_items", "products", "returns")
    ),
    "kpi_07_inventory_turnover": Kpi(
        kpis.inventory_turnover, ("inventory", "products")
    ),
    "kpi_08_aov": Kpi(kpis.aov_by_segment, ("orders", "customers")),
    "kpi_09_repeat_purchase_rate": Kpi(kpis.repeat_purchase_rate, ("orders",)),
}
KPI_INPUTS = tuple(
    dict.fromkeys(name for kpi in KPI_TABLES.values() for name in kpi.inputs)
)


def publish_kpis(silver: Silver, gold: SnapshotStore, run_date: date) -> None:
    """Write every KPI table for ``run_date``, overwriting only that date's snapshot."""
    silver.require(*KPI_INPUTS)

    def publish_table(table: str) -> None:
        kpi = KPI_TABLES[table]
        gold.table(table).write(
            kpi.compute(*[silver[name] for name in kpi.inputs]), run_date
        )

    map_concurrently(gold.spark, publish_table, KPI_TABLES)


def read_published_kpis(gold: SnapshotStore, run_date: date | None = None) -> DataFrame:
    """Return all KPIs for one run date in long format: ``kpi, row_key, measure, value``."""
    run_date = run_date or gold.latest_common_day(KPI_TABLES)

    def read_unpivoted(table: str) -> DataFrame:
        snapshot = gold.read(table, run_date)
        key_column, *measures = snapshot.columns
        labelled = snapshot.selectExpr(
            f"'{table}' AS kpi", f"{key_column} AS row_key", *measures
        )
        return unpivot_measures(labelled, measures, keep=["kpi", "row_key"])

    return union_all(map_concurrently(gold.spark, read_unpivoted, KPI_TABLES))
