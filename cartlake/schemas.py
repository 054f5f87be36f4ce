"""Source table schemas. Fields that need cleaning remain strings until the silver layer."""

from typing import NamedTuple

SOURCE_SCHEMAS = {
    "shop_customers": (
        "customer_id string, full_name string, email string, city string, signup_date string, "
        "segment string, batch_id string"
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_date string, status string, "
        "total_amount string, ship_date string, promo_id string, batch_id string"
    ),
    "order_items": (
        "order_item_id string, order_id string, product_id string, quantity int, "
        "unit_price double, batch_id string"
    ),
    "products": (
        "product_id string, product_name string, description string, category_id bigint, "
        "category_name string, price double, batch_id string"
    ),
    "inventory": (
        "inventory_id string, product_id string, warehouse_id string, stock_qty int, "
        "last_updated string, batch_id string"
    ),
    "clickstream_events": (
        "event_id string, customer_id string, product_id string, event_type string, "
        "session_id string, raw_timestamp string, cart_value double, batch_id string"
    ),
    "order_returns": (
        "return_id string, order_id string, customer_id string, return_date string, "
        "refund_amount string, reason string, batch_id string"
    ),
    "promotions": (
        "promo_id string, promo_name string, start_date string, end_date string, "
        "discount_pct string, promo_code string"
    ),
    "feed_files": "file_path string, file_bytes binary",
    "review_files": "file_path string, file_text string",
    "image_files": "file_path string, file_bytes binary",
    "prediction_log": (
        "customer_id string, prediction_date date, predicted_value int, confidence_score double, "
        "model_version string, actual_value int"
    ),
}


class Entity(NamedTuple):
    """A business table that is ingested in batches and cleaned into the silver layer."""

    name: str
    source: str
    key: str
    source_system: str


ENTITIES = {
    entity.name: entity
    for entity in (
        Entity("customers", "shop_customers", "customer_id", "mysql_customers"),
        Entity("orders", "shop_orders", "order_id", "mysql_orders"),
        Entity("order_items", "order_items", "order_item_id", "mysql_order_items"),
        Entity("products", "products", "product_id", "postgres_products"),
        Entity("inventory", "inventory", "inventory_id", "postgres_inventory"),
        Entity("returns", "order_returns", "return_id", "file_returns"),
        Entity(
            "clickstream_events", "clickstream_events", "event_id", "file_clickstream"
        ),
    )
}
