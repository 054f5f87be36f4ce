"""Silver tables that are updated incrementally, one batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.dedup import deduplicate_keep_first
from cartlake.silver.cleaners import clean_orders, tidy_customers
from cartlake.storage.batches import BatchTable, staged_by_batch
from cartlake.storage.keyed import KeyedTable

CUSTOMER_COLUMNS = (
    "customer_id string, full_name string, city string, signup_date date, segment string, "
    "email_hashed string, batch_id string"
)
ORDER_COLUMNS = (
    "order_id string, customer_id string, order_date string, status string, total_amount double, "
    "ship_date string, promo_id string, has_missing_ship_date boolean, batch_id string"
)


def customer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the customer table, which keeps the earliest record for each customer."""
    path = f"{folder}/customers"
    return KeyedTable(spark, path, CUSTOMER_COLUMNS, ["customer_id"], latest_wins=False)


def order_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the order table, which keeps the latest record for each order."""
    return KeyedTable(spark, f"{folder}/orders", ORDER_COLUMNS, ["order_id"])


def orders_without_id(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of orders that cannot be upserted because ``order_id`` is null."""
    return BatchTable(spark, f"{folder}/orders_without_id")


def merge_customers(extracts_df: DataFrame, folder: str) -> KeyedTable:
    """Merge unprocessed batches into the customer table. Raw emails are never written."""
    table = customer_table(extracts_df.sparkSession, folder)
    pending_df = _filter_unmerged_batches(extracts_df, table)
    _merge_each_batch(
        tidy_customers(deduplicate_keep_first(pending_df, ["customer_id", "batch_id"])),
        table,
    )
    return table


def upsert_orders(extracts_df: DataFrame, folder: str) -> KeyedTable:
    """Upsert unprocessed batches into the order table. Later batches take precedence."""
    table = order_table(extracts_df.sparkSession, folder)
    pending_df = _filter_unmerged_batches(extracts_df, table)
    orders_without_id(table.spark, folder).write_batches(
        pending_df.filter("order_id IS NULL")
    )
    deduped_df = deduplicate_keep_first(
        pending_df.filter("order_id IS NOT NULL"), ["order_id", "batch_id"]
    )
    _merge_each_batch(clean_orders(deduped_df), table)
    return table


def _filter_unmerged_batches(extracts_df: DataFrame, table: KeyedTable) -> DataFrame:
    return extracts_df.filter(~F.col("batch_id").isin(table.merged_batches()))


def _merge_each_batch(df: DataFrame, table: KeyedTable) -> None:
    """Merge batches in turn, partitioning the input once so each merge reads only its own batch."""
    with staged_by_batch(df) as staging_table:
        for batch_id in staging_table.batch_ids():
            table.merge(staging_table.read_batch(batch_id, df.schema), batch_id)
