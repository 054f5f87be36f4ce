"""Incremental daily GMV, restated per batch for arbitrarily late orders and line items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_sum, running_money_sum
from cartlake.runtime import materialize, union_all
from cartlake.silver.cleaners import active_orders
from cartlake.storage.batches import BatchTable, staged_by_batch
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.log import SortedLog

_LEDGER_SCHEMA = "order_id string, order_date string, copies bigint, revenue double"


def build_gmv_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union silver orders and line items (batch or streaming). Only order rows have a date."""
    dated_orders = active_orders(orders).filter("order_date IS NOT NULL")
    facts = [
        dated_orders.select("order_id", "order_date", "batch_id"),
        items.select("order_id", "quantity", "unit_price", "batch_id"),
    ]
    return union_all(facts).filter("order_id IS NOT NULL")


class DailyGmvLedger:
    """A persisted daily GMV table, with per-order entries for matching late-arriving records."""

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = SortedLog(
            spark, f"{folder}/entries", _LEDGER_SCHEMA, ["order_id"]
        )
        self._days = KeyedTable(
            spark,
            f"{folder}/daily_gmv",
            "order_date string, gmv_added double, gmv double",
            ["order_date"],
        )

    def apply(self, facts: DataFrame) -> None:
        """Apply pending batches from ``build_gmv_facts`` in ascending order.

        Each batch updates its daily totals in one commit, so a restart never double-counts it.
        Only existing entries near the new order ids are read.
        """
        applied_ids = [
            _batch_id_for_commit(commit_id) for commit_id in self._days.merged_batches()
        ]
        entries = (
            facts.filter(~F.col("batch_id").isin(applied_ids))
            .groupBy("order_id", "order_date", "batch_id")
            .agg(
                F.expr("count(*) AS copies"),
                money_sum(F.col("unit_price"), F.col("quantity")).alias("revenue"),
            )
        )
        # A batch interrupted between the log append and the merge must be completed first.
        interrupted = self._entries.batch_ids()[len(applied_ids) :]
        with staged_by_batch(entries) as backlog:
            pending = backlog.batch_ids()
            if interrupted and interrupted[0] not in pending:
                raise ValueError(
                    f"The stopped batch {interrupted[0]} must be applied first"
                )
            for batch_ids in (
                interrupted,
                [batch for batch in pending if batch not in interrupted],
            ):
                if batch_ids:
                    self._apply_batches(backlog, batch_ids)

    def _apply_batches(self, backlog: BatchTable, batch_ids: list[str]) -> None:
        applied_count = len(self._days.merged_batches())
        entries = backlog.read_batches(batch_ids, f"{_LEDGER_SCHEMA}, batch_id string")
        if applied_count:
            existing_entries = self._entries.read_near(
                entries, first_batches=applied_count
            )
            entries = union_all(
                [entries, existing_entries.join(entries, "order_id", "semi")]
            )
        changes = materialize(self._restated(_compute_revenue_deltas(entries)))
        for seq, batch_id in enumerate(batch_ids, start=applied_count):
            self._entries.append(
                backlog.read_batch(batch_id, _LEDGER_SCHEMA).drop("batch_id"), batch_id
            )
            self._days.merge(
                changes.filter(F.col("batch_id") == batch_id), f"{seq:09d}_{batch_id}"
            )

    def daily_gmv(self) -> DataFrame:
        """Return the current GMV for each day."""
        return self._days.read().drop("gmv_added")

    def change_log(self) -> DataFrame:
        """Return the GMV delta and resulting total for each batch and day."""
        return self._days.changes().selectExpr(
            "split(_batch, '_', 2)[1] AS batch_id", "order_date", "gmv_added", "gmv"
        )

    def _restated(self, deltas: DataFrame) -> DataFrame:
        """Add each day's running GMV, starting from its stored value."""
        stored_gmv = self.daily_gmv().withColumnRenamed("gmv", "gmv_added")
        running_window = Window.partitionBy("order_date").orderBy(
            F.asc_nulls_first("batch_id")
        )
        return (
            union_all([deltas, stored_gmv])
            .withColumn("gmv", running_money_sum(F.col("gmv_added"), running_window))
            .filter("batch_id IS NOT NULL")
        )


def _compute_revenue_deltas(entries: DataFrame) -> DataFrame:
    """Sum new revenue per batch and day, attributing each order/item pair to its later batch.

    Entries that were already applied have a null batch id.
    """
    orders = entries.filter("order_date IS NOT NULL").drop("revenue")
    items = entries.filter("order_date IS NULL").selectExpr(
        "order_id", "revenue", "batch_id AS line_batch"
    )
    return (
        orders.join(items, "order_id")
        .withColumn("batch_id", F.greatest("batch_id", "line_batch"))
        .filter("batch_id IS NOT NULL")
        .groupBy("batch_id", "order_date")
        .agg(money_sum(F.col("revenue"), F.col("copies")).alias("gmv_added"))
    )


def _batch_id_for_commit(commit_id: str) -> str:
    """Extract the batch id from a ``<sequence>_<batch_id>`` commit id.

    The sequence number ensures that a batch with an older id still updates the latest totals.
    """
    return commit_id.split("_", 1)[1]
