"""Tests for bronze ingestion. All files and addresses are synthetic, and some are deliberately corrupted."""

from datetime import date, datetime, timedelta, timezone

import pytest

from cartlake.bronze import queries
from cartlake.bronze.store import format_batch_id
from cartlake.gold.queries import product_source_coverage
from cartlake.silver.job import transform
from tests.files import build_jpeg, build_inline_text_row, build_xlsx
from tests.helpers import collect_sorted_rows, write_sources

RUN_BATCH_ID = "20250102_020000"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    sheet = (
        build_inline_text_row("ProductID", "UnitsSold")
        + build_inline_text_row("P1", "3")
        + build_inline_text_row("P1", "4.0")
    )
    feeds = {
        "clickstream/a.json": b'[{"event_id": "E2", "timestamp": 0.5, "cart_value": 9}]',
        "clickstream/cut.json": b'[{"event_id": "E3"',
        "returns/a.json": b'[{"return_id": "R1", "refund_amount": "Rs.12000000.5"}]',
        "product_catalogue/a.csv": b"P1,lamp,12.5,1,s\nP1,lamp,9,1,s\nP1,lamp,ask,1,s\n1,2,3,4,5,6",
        "weekly_sales/a.xlsx": build_xlsx({"Week_1": sheet}),
    }
    images = {
        "product_images/P1.jpg": build_jpeg(2, 3),
        "product_images/P2.jpg": build_jpeg(2, 3)[:-2],
    }
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        products=[
            {"product_id": product_id} for product_id in ("P1", "P1", "P2", None)
        ],
        clickstream_events=[
            {"event_id": "E0"},
            {"event_id": "E1", "batch_id": RUN_BATCH_ID},
        ],
        promotions=[{"promo_id": "M1"}],
        feed_files=[
            {"file_path": path, "file_bytes": data} for path, data in feeds.items()
        ],
        image_files=[
            {"file_path": path, "file_bytes": data} for path, data in images.items()
        ],
        review_files=[
            {"file_path": f"reviews/C1_{product_id}_x.txt", "file_text": ""}
            for product_id in "PQ"
        ]
        + [{"file_path": "reviews/C1_P2_x.txt", "file_text": "ok"}],
    )


def test_ingests_workbook_rows_and_image_metadata(spark, shop):
    sales_df = queries.bronze_weekly_workbooks(spark, shop)
    assert collect_sorted_rows(sales_df, "row_number", "units_sold") == [
        (2, "3"),
        (3, "4.0"),
    ]
    images_df = queries.bronze_image_metadata(spark, shop)
    image_rows = collect_sorted_rows(images_df, "product_id", "width", "is_truncated")
    assert image_rows == [("P1", 2, False), ("P2", 2, True)]


def test_source_coverage_aggregates_feeds_per_known_product(spark, shop):
    assert collect_sorted_rows(product_source_coverage(spark, shop)) == [
        ("P1", 3, 9.0, 3, 0, True),
        ("P2", 0, None, 0, 1, False),
    ]


def test_batch_ids_are_in_utc():
    india_tz = timezone(timedelta(hours=5, minutes=30))
    assert format_batch_id(datetime(2025, 1, 2, 7, 30, tzinfo=india_tz)) == RUN_BATCH_ID
