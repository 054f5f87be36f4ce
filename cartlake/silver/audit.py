"""Audit the raw tables for known data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import strip_whitespace, strip_tags
from cartlake.runtime import union_all
from cartlake.silver.cleaners import EVENT_TYPOS, STATUS_SPELLINGS
from cartlake.sources.tables import Sources


def count_known_issues(sources: Sources) -> DataFrame:
    """Return one row per issue with the affected and total row counts of its table."""
    issue_counts = [
        _count_row_issues(sources.table(table), table, conditions)
        for table, conditions in _row_issue_conditions().items()
    ]
    return union_all(
        [*issue_counts, _count_shared_emails(sources.table("shop_customers"))]
    )


def _row_issue_conditions() -> dict[str, dict[str, Column]]:
    status = F.col("status")
    name = F.col("product_name")
    description = F.col("description")
    typos = [typo for variants in EVENT_TYPOS.values() for typo in variants]
    return {
        "shop_customers": {
            "null_city": F.isnull("city"),
            "non_iso_signup_date": ~F.col("signup_date").rlike(r"^\d{4}-\d\d-\d\d\z"),
        },
        "shop_orders": {
            "noncanonical_status": status.isNull() | ~status.isin(*STATUS_SPELLINGS),
            "null_ship_date": F.isnull("ship_date"),
        },
        "products": {
            "html_description": strip_tags(description) != description,
            "padded_name": strip_whitespace(name) != name,
        },
        "inventory": {"negative_stock": F.expr("stock_qty < 0")},
        "order_returns": {"prefixed_refund": F.col("refund_amount").contains("Rs.")},
        "clickstream_events": {"misspelt_event": F.col("event_type").isin(typos)},
    }


def _count_row_issues(
    df: DataFrame, table: str, conditions: dict[str, Column]
) -> DataFrame:
    issue_structs = [
        F.struct(
            F.lit(issue).alias("issue"),
            F.lit(table).alias("table_name"),
            F.count_if(condition).alias("affected_rows"),
            F.expr("count(*) AS total_rows"),
        )
        for issue, condition in conditions.items()
    ]
    return df.agg(F.array(*issue_structs).alias("issues")).selectExpr("inline(issues)")


def _count_shared_emails(customers: DataFrame) -> DataFrame:
    """Count rows whose email is shared by multiple customers (its min and max IDs differ)."""
    email_stats = customers.groupBy("email").agg(
        F.expr("count(*) AS uses"),
        F.expr("min(customer_id) < max(customer_id) AS shared"),
    )
    return email_stats.selectExpr(
        "'shared_email' AS issue",
        "'shop_customers' AS table_name",
        "coalesce(sum(uses) FILTER (WHERE shared AND email IS NOT NULL), 0) AS affected_rows",
        "coalesce(sum(uses), 0) AS total_rows",
    )
