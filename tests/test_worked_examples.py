"""Tests comparing reports with hand-computed results on synthetic rows with nulls, duplicates and ties."""

import math
from datetime import date

import pytest

from cartlake.gold import queries as gold
from cartlake.monitoring import queries as monitoring
from cartlake.profiling import queries as profiling
from cartlake.serving import queries as serving
from cartlake.silver import queries as silver
from tests.helpers import assert_same_rows, collect_sorted_rows, write_sources


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_sources(tmp_path, **tables))
    )


STOCK = table(
    "product_id stock_qty",
    ("a", 10),
    ("a", -4),
    ("b", None),
    ("c", 5),
    ("x", 7),
    (None, 9),
)
PRODUCTS = table(
    "product_id price category_name",
    ("a", 2.0, "toys"),
    ("a", 4.0, "toys"),
    ("a", None, "Toys"),
    ("b", 3.0, None),
    ("c", math.nan, None),
    (None, 1.0, "toys"),
)


def test_repeat_purchase_rate(run):
    orders = table(
        "customer_id order_id status",
        *[("same order twice", "1", "new")] * 2,
        *[("cancels", "2", "void"), ("cancels", "3", "void")],
        *[("one id", "4", "new"), ("one id", None, "new")],
        *[(None, "5", "new"), (None, "6", "new")],
    )
    assert run(gold.kpi_repeat_purchase_rate, shop_orders=orders) == [
        ("repeat_purchase_rate", 0.6667)
    ]


def test_inventory_turnover(run):
    assert run(gold.kpi_inventory_turnover, inventory=STOCK, products=PRODUCTS) == [
        ("a", (20 + 40 + 0 + 0) / 4, True),
        ("b", 0.0, False),
        ("c", None, False),
        ("x", None, False),
    ]


def test_inventory_health(run):
    assert run(
        serving.dashboard_inventory_health, inventory=STOCK, products=PRODUCTS
    ) == [
        ("Toys", 5.0, 1, 2),
        ("toys", 5.0, 2, 4),
        (None, 2.5, 0, 2),
    ]


def make_reviews_table(*texts):
    files = [(f"reviews/{n}.txt", text) for n, text in enumerate(texts)]
    return table("file_path file_text", *files, ("reviews/old.bak", "ignoré ignoré"))


def test_review_script_mix(run):
    files = make_reviews_table(
        "très अच्छा", "très", "très", "très", "&eacute;", "好 😊", ""
    )
    assert run(profiling.review_script_mix, review_files=files) == [
        ("English", 4),
        ("French/Latin", 2),
        ("Hindi", 1),
    ]


def test_review_top_terms(run):
    files = make_reviews_table(
        "Good, GOOD😊good", "Don't &amp; the 42 x", "été 4k", "été 4k"
    )
    assert run(profiling.review_top_terms, review_files=files) == [
        ("4k", 2, 2),
        ("amp", 1, 4),
        ("don", 1, 5),
        ("good", 3, 1),
        ("été", 2, 3),
    ]


def test_promotion_performance(run):
    promotions = table(
        "promo_id start_date end_date discount_pct",
        ("may", "2024-05-01", "2024-05-31", " 15% "),
        ("may", "2024-05-01", None, "10"),
        ("unused", None, None, "junk"),
        (None, None, None, "5"),
    )
    orders = table(
        "promo_id order_date total_amount status",
        *[("may", "2024-05-31", "1,000", "new")] * 2,
        ("may", "2024-06-01", None, None),
        ("may", "2024-02-30", "0.5", "new"),
        ("may", "2024-01-01", "70", "void"),
        ("MAY", "2024-01-01", "70", "new"),
    )
    assert run(
        gold.promotion_performance, promotions=promotions, shop_orders=orders
    ) == [
        ("may", 15.0, 4, 2000.5, 1),
        ("unused", None, 0, 0.0, 0),
    ]


def test_gmv_reconciliation(run):
    orders = table(
        "order_id order_date total_amount status",
        *[("a", "2024-05-01", "9", "new")] * 2,
        (None, "2024-05-02", "6", "new"),
        ("b", "2024-05-03", "50", "void"),
        ("c", "soon", None, "new"),
    )
    items = table(
        "order_id quantity unit_price",
        *[("a", 2, 3.0), ("a", None, 8.0), ("b", 1, 1.0), (None, 1, 1.0)],
    )
    assert run(gold.gmv_reconciliation, shop_orders=orders, order_items=items) == [
        ("2024-05", 24.0, 12.0, 2.0, 1),
        (None, None, 0.0, None, 1),
    ]


def test_cleaning_audit(run):
    audit_rows = run(
        silver.cleaning_audit,
        shop_customers=table(
            "customer_id email city signup_date",
            ("a", "shared@shop.example", None, "2024-99-99"),
            ("b", "shared@shop.example", "", "2024-1-1"),
            ("c", "own@shop.example", "Goa", None),
            (None, "own@shop.example", "Goa", "01/02/2024"),
        ),
        shop_orders=table(
            "status ship_date", ("PLACED", None), ("placed", ""), (None, "")
        ),
        products=table(
            "product_name description", (" Pen", "1 < 2"), ("A pen", "<b>x")
        ),
        inventory=table("stock_qty", (-1,), (-1,), (0,), (None,)),
        order_returns=table("refund_amount", ("5 Rs.",), ("rs.5",), (None,)),
    )
    assert audit_rows == [
        ("html_description", "products", 1, 2),
        ("misspelt_event", "clickstream_events", 0, 0),
        ("negative_stock", "inventory", 2, 4),
        ("non_iso_signup_date", "shop_customers", 2, 4),
        ("noncanonical_status", "shop_orders", 2, 3),
        ("null_city", "shop_customers", 1, 4),
        ("null_ship_date", "shop_orders", 1, 3),
        ("padded_name", "products", 1, 2),
        ("prefixed_refund", "order_returns", 1, 3),
        ("shared_email", "shop_customers", 2, 4),
    ]


def test_prediction_bias_by_segment(run):
    customers = table(
        "customer_id segment batch_id",
        *[
            ("a", "premium", "1"),
            ("a", "regular", "2"),
            ("b", None, "1"),
            (None, "premium", "1"),
        ],
    )
    predictions = table(
        "customer_id predicted_value actual_value confidence_score",
        *[("a", 1, 0, 0.9)] * 2,
        *[("a", 0, 0, 0.1), ("a", 1, 1, 0.8)],
        *[("a", 1, None, 0.8), ("a", 2, 0, 0.8), ("a", 1, 0, math.nan)],
        *[("b", 0, 1, 0.2), ("unknown", 1, 1, 0.7), (None, 0, 1, 0.3)],
    )
    log_rows = [
        {**row, "model_version": "v", "prediction_date": date(2024, 5, 15)}
        for row in predictions
    ]
    assert_same_rows(
        run(
            monitoring.prediction_bias_by_segment,
            shop_customers=customers,
            prediction_log=log_rows,
        ),
        [("v", "premium", 4, 3 / 4, 1 / 4, 2 / 3), ("v", None, 3, 1 / 3, 1.0, None)],
    )


def test_conversion_funnel(run):
    events = table(
        "session_id event_type raw_timestamp",
        ("over midnight", "veiw", "2024-05-01T23:59:00"),
        *[("over midnight", "click", "2024-05-01T23:59:00")] * 2,
        ("over midnight", "add_to_cart", "2024-05-02T00:01:00"),
        ("out of order", "click", "2024-05-01T10:00:00"),
        ("out of order", "view", "2024-05-01T11:00:00"),
        ("", "purchase", "2024-05-01T12:00:00"),
        ("untimed", "view", "junk"),
        (None, "view", "2024-05-01T12:00:00"),
    )
    assert [
        row[1:]
        for row in run(gold.session_conversion_funnel, clickstream_events=events)
    ] == [
        (1, "view", 2, 2, 2 / 3),
        (2, "click", 2, 1, 0.5),
        (3, "add_to_cart", 1, 1, 1.0),
        (4, "checkout", 0, 0, 0.0),
        (5, "purchase", 1, 0, None),
    ]
