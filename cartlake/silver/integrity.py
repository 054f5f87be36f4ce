"""Referential integrity audit: find orphan rows that inner joins would silently drop."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.skew import HotKeys
from cartlake.runtime import (
    BROADCAST_ROWS,
    map_concurrently,
    materialize,
    create_small_dataframe,
    union_all,
)
from cartlake.sources.tables import Sources
from cartlake.storage.snapshots import DatedTable

PARENT_TABLES = {
    "customer_id": "shop_customers",
    "order_id": "shop_orders",
    "product_id": "products",
    "promo_id": "promotions",
}
FOREIGN_KEYS = {
    "shop_orders": ("customer_id", "promo_id"),
    "order_items": ("order_id", "product_id"),
    "inventory": ("product_id",),
    "order_returns": ("order_id", "customer_id"),
    "clickstream_events": ("customer_id", "product_id"),
}

_SUMMARY_SCHEMA = (
    "table_name string, column_name string, parent_table string, total_rows bigint, "
    "null_rows bigint, orphan_rows bigint, orphan_keys bigint"
)


class _AuditResult(NamedTuple):
    summary: tuple
    orphans: DataFrame


def audit_references(
    sources: Sources, orphan_table: DatedTable, day: date
) -> DataFrame:
    """Count nulls and orphans for each column in ``FOREIGN_KEYS`` and write out all orphan rows.

    A parent key in any batch counts as a match, and duplicate parents do not affect the counts.
    """
    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    results = map_concurrently(
        sources.spark, lambda fk: _audit_foreign_key(sources, *fk), foreign_keys
    )
    orphan_table.write(union_all(result.orphans for result in results), day)
    return create_small_dataframe(
        sources.spark, [result.summary for result in results], _SUMMARY_SCHEMA
    )


def _audit_foreign_key(sources: Sources, table: str, column: str) -> _AuditResult:
    """Audit one foreign key, aggregating before the anti join to avoid skew from hot keys."""
    child_df = sources.table(table)
    parent_keys_df = sources.table(PARENT_TABLES[column]).select(column).distinct()
    unmatched_df = materialize(
        child_df.groupBy(column).count().join(parent_keys_df, column, "anti")
    )
    null_count, orphan_row_count, orphan_key_count = unmatched_df.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE {column} IS NULL), 0)",
        f"coalesce(sum(count) FILTER (WHERE {column} IS NOT NULL), 0)",
        f"count({column})",
    ).first()
    primary_key = child_df.columns[0]
    unmatched_keys_df = unmatched_df.select(column)
    if orphan_key_count <= BROADCAST_ROWS:
        orphans_df = child_df.join(F.broadcast(unmatched_keys_df), column)
    else:
        orphans_df = HotKeys.of(child_df, column).join(
            child_df, unmatched_keys_df, spread_by=primary_key
        )
    return _AuditResult(
        (
            table,
            column,
            PARENT_TABLES[column],
            child_df.count(),
            null_count,
            orphan_row_count,
            orphan_key_count,
        ),
        orphans_df.selectExpr(
            f"'{table}' AS table_name",
            f"{primary_key} AS row_key",
            "batch_id",
            f"'{column}' AS column_name",
            f"{column} AS unmatched_value",
        ),
    )
