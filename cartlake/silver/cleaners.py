"""One cleaner per business table.

Only customers lose rows. The other cleaners are single projections that flag doubtful rows
instead of dropping them, and so work on streams as well. Unknown columns pass through.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import (
    nan_to_null,
    parse_amount,
    parse_exact,
    parse_float,
)
from cartlake.functions.text import (
    canonicalize,
    mask,
    strip_whitespace,
    strip_tags,
    title_case,
)
from cartlake.functions.times import parse_epoch_or_iso_timestamp, parse_mixed_date
from cartlake.operators.dedup import deduplicate_keep_first

CANCELLED = "CANCELLED"
# How the order systems spell each status.
STATUS_SPELLINGS = {
    "PLACED": ("placed", "Placed", "order_placed", "new", "PLACED", "pending"),
    "SHIPPED": (
        "shipped",
        "Shipped",
        "dispatched",
        "in_transit",
        "SHIPPED",
        "out_for_delivery",
    ),
    CANCELLED: ("cancelled", "Canceled", "CANCELLED", "cancel", "void", "VOID"),
}
# The known misspellings of event types.
EVENT_TYPOS = {"view": ("veiw",), "click": ("clck",)}


def clean_customers(raw: DataFrame) -> DataFrame:
    """Each customer's first delivery, tidied."""
    return tidy_customers(deduplicate_keep_first(raw, ["customer_id"]))


def tidy_customers(raw: DataFrame) -> DataFrame:
    """Title-case names, fill cities, parse signup dates and replace the email by its hash."""
    tidy = raw.withColumns(
        {
            "full_name": title_case(F.col("full_name")),
            "city": F.coalesce("city", F.lit("Unknown")),
            "signup_date": parse_mixed_date(strip_whitespace(F.col("signup_date"))),
            "email_hashed": mask(F.col("email")),
        }
    )
    return _move_lineage_columns_last(tidy.drop("email"))


def clean_orders(
    raw: DataFrame, statuses: Mapping[str, Sequence[str]] = STATUS_SPELLINGS
) -> DataFrame:
    """Standardise statuses, parse amounts like ``1,234.50`` and flag missing ship dates."""
    cleaned = {
        "status": canonicalize(F.col("status"), statuses, F.lit("UNKNOWN")),
        "total_amount": parse_amount(F.col("total_amount"), ","),
        "has_missing_ship_date": F.isnull("ship_date"),
    }
    return _move_lineage_columns_last(raw.withColumns(cleaned))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Fill missing quantities and prices with 0, and flag quantities below 1."""
    filled = raw.withColumns(
        {
            "quantity": F.coalesce(
                _parse_numeric_column(raw, "quantity", "int"), F.lit(0)
            ),
            "unit_price": F.coalesce(
                _parse_numeric_column(raw, "unit_price", "double"), F.lit(0.0)
            ),
        }
    )
    return _move_lineage_columns_last(
        filled.withColumn("has_invalid_quantity", F.expr("quantity <= 0"))
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Strip HTML from descriptions, trim names and mark unknown category ids with -1."""
    cleaned = {
        "product_name": strip_whitespace(F.col("product_name")),
        "description": strip_whitespace(strip_tags(F.col("description"))),
        "category_id": F.coalesce(
            _parse_numeric_column(raw, "category_id", "bigint"), F.lit(-1)
        ),
        "price": _parse_numeric_column(raw, "price", "double"),
    }
    return _move_lineage_columns_last(raw.withColumns(cleaned))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Trim warehouse ids, and turn negative stock into a write-off with no stock."""
    stock = F.coalesce(_parse_numeric_column(raw, "stock_qty", "int"), F.lit(0))
    cleaned = {
        "warehouse_id": strip_whitespace(F.col("warehouse_id")),
        "stock_qty": F.greatest(stock, F.lit(0)),
        "is_writeoff": stock < 0,
    }
    return _move_lineage_columns_last(raw.withColumns(cleaned))


def clean_returns(raw: DataFrame) -> DataFrame:
    """Parse refunds like ``Rs.320`` and flag returns that name no order."""
    cleaned = {
        "refund_amount": parse_amount(F.col("refund_amount"), "Rs."),
        "has_missing_order_id": F.isnull("order_id"),
    }
    return _move_lineage_columns_last(raw.withColumns(cleaned))


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Fix misspelt event types, unify epoch and ISO times and flag events without a session."""
    time = F.col("event_timestamp")
    stripped = raw.withColumnRenamed("raw_timestamp", "event_timestamp").withColumn(
        "event_timestamp", strip_whitespace(time)
    )
    cleaned = {
        "event_type": canonicalize(
            F.col("event_type"), EVENT_TYPOS, F.col("event_type")
        ),
        "event_timestamp": parse_epoch_or_iso_timestamp(time),
        "cart_value": _parse_numeric_column(raw, "cart_value", "double"),
        "has_null_session": F.isnull("session_id"),
    }
    return _move_lineage_columns_last(
        _with_pushdown_barrier(stripped.withColumns(cleaned), "event_timestamp")
    )


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "products": clean_products,
    "inventory": clean_inventory,
    "returns": clean_returns,
    "clickstream_events": clean_clickstream,
}
# The gate relies on this list: a cleaner that comes to filter, join or group must leave it.
_PROJECTIONS = (
    clean_orders,
    clean_order_items,
    clean_products,
    clean_inventory,
    clean_returns,
    clean_clickstream,
)


def preserves_row_count(
    cleaner: Callable[[DataFrame], DataFrame], unique_keys: bool
) -> bool:
    """Whether a cleaner is known to make exactly one row of each row, whatever its values."""
    return cleaner in _PROJECTIONS or (unique_keys and cleaner is clean_customers)


def active_orders(orders: DataFrame) -> DataFrame:
    """The cleaned orders that count as sales: all but the cancelled, unknown statuses included."""
    return orders.filter(F.col("status") != CANCELLED)


def _parse_numeric_column(raw: DataFrame, name: str, data_type: str) -> Column:
    """A numeric column that may have been delivered as text. Junk and NaN become null."""
    delivered_as = dict(raw.dtypes)[name]
    value = F.col(name)
    if delivered_as == "string":
        value = parse_float(value) if data_type == "double" else parse_exact(value)
    elif delivered_as in ("double", "float"):
        value = nan_to_null(value)
    return value.try_cast(data_type)


def _with_pushdown_barrier(rows: DataFrame, costly: str) -> DataFrame:
    """The same rows, but later filters use the costly column instead of repeating its formula.

    Filters on an unpivoted column stay above it, while it is still pruned if nothing reads it.
    """
    others = [f"`{name}`" for name in rows.columns if name != costly]
    return rows.unpivot(others, costly, "_name", costly).select(
        [f"`{n}`" for n in rows.columns]
    )


def _move_lineage_columns_last(rows: DataFrame) -> DataFrame:
    ordered = sorted(
        rows.columns, key=lambda name: (name.startswith("_"), name == "batch_id")
    )
    return rows.selectExpr(*[f"`{name}`" for name in ordered])
