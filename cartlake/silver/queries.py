"""Named queries for the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.bronze.feeds import FEEDS
from cartlake.bronze.store import DELIVERIES, format_batch_id
from cartlake.defaults import RUN_DATE, RUN_TIME
from cartlake.lake import Lake
from cartlake.operators.dedup import deduplicate_keep_first
from cartlake.runtime import map_concurrently, new_scratch_path, union_all
from cartlake.schemas import ENTITIES, Entity
from cartlake.silver.audit import count_known_issues
from cartlake.silver.feeds import TEXT_FEEDS, cleaned_values, transform_feeds
from cartlake.silver.gate import gate_batches
from cartlake.silver.incremental import merge_customers, upsert_orders
from cartlake.silver.integrity import audit_references
from cartlake.silver.job import transform
from cartlake.silver.tables import Silver
from cartlake.sources.tables import ParquetSources
from cartlake.storage.snapshots import SnapshotStore


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with cleaned names, parsed signup dates and hashed emails."""
    return Silver.from_extracts(spark, data_dir)["customers"]


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with standardized statuses and numeric amounts."""
    return Silver.from_extracts(spark, data_dir)["orders"]


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line items with missing quantities and prices filled in."""
    return Silver.from_extracts(spark, data_dir)["order_items"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with plain-text descriptions and trimmed names."""
    return Silver.from_extracts(spark, data_dir)["products"]


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory records with write-offs flagged and clipped to zero."""
    return Silver.from_extracts(spark, data_dir)["inventory"]


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order returns with numeric refund amounts."""
    return Silver.from_extracts(spark, data_dir)["returns"]


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream events with corrected event types and parsed timestamps."""
    return Silver.from_extracts(spark, data_dir)["clickstream_events"]


def quality_gate_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each source batch and return the gate results."""
    sources = ParquetSources(spark, data_dir)
    raw_tables = {
        name: sources.table(entity.source) for name, entity in ENTITIES.items()
    }
    return gate_batches(raw_tables, new_scratch_path(spark, "gated"), RUN_TIME).drop(
        "issues"
    )


def dedup_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw table's earliest record per key and return the delivery count per key."""
    sources = ParquetSources(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "first-deliveries"))

    def deduplicate(entity: Entity) -> DataFrame:
        deduped_df = deduplicate_keep_first(
            sources.table(entity.source), [entity.key], count_as="deliveries"
        )
        store.table(entity.source).write(deduped_df, RUN_DATE)
        return store.read(entity.source).selectExpr(
            f"'{entity.source}' AS table_name",
            f"{entity.key} AS row_key",
            "batch_id",
            "deliveries",
        )

    return union_all(map_concurrently(spark, deduplicate, ENTITIES.values()))


def customers_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer extracts batch by batch and return the resulting table."""
    extracts_df = ParquetSources(spark, data_dir).table("shop_customers")
    return merge_customers(extracts_df, new_scratch_path(spark, "current")).read()


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order extracts batch by batch and return the current state of each order."""
    extracts_df = ParquetSources(spark, data_dir).table("shop_orders")
    return upsert_orders(extracts_df, new_scratch_path(spark, "current")).read()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows affected by each of the ten known data quality issues."""
    return count_known_issues(ParquetSources(spark, data_dir))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and count the rows that reference an unknown customer, order, product or promotion."""
    orphan_table = Lake.scratch(spark).reports.table("orphans")
    return audit_references(ParquetSources(spark, data_dir), orphan_table, RUN_DATE)
