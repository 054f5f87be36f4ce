"""Build typed silver tables from the four feeds that are ingested as text."""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.bronze.store import BronzeLayer
from cartlake.functions.numbers import parse_amount, parse_decimal
from cartlake.functions.times import parse_iso_date
from cartlake.runtime import map_concurrently, union_all
from cartlake.silver.job import log_gate_failures, write_and_gate
from cartlake.storage.snapshots import SnapshotStore

# Decode &amp; last to avoid double-decoding sequences such as &amp;lt;.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}
_VALUE_COLUMNS = {
    "double": "number_value",
    "date": "date_value",
    "string": "text_value",
}


def _parse_percentage(text: Column) -> Column:
    return parse_amount(text, "%")


def _decode_html_entities(text: Column) -> Column:
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


class TextFeed(NamedTuple):
    """A feed's key column, per-column parsers and SQL predicate for selecting data rows."""

    key: str
    readers: Mapping[str, Callable[[Column], Column]]
    is_data: str = "true"

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Filter to data rows and parse the configured columns. Unparseable values become null."""
        parsed_cols = {
            name: parser(F.col(name)) for name, parser in self.readers.items()
        }
        return raw_df.filter(self.is_data).withColumns(parsed_cols)


TEXT_FEEDS = {
    "product_catalogue": TextFeed(
        "product_id", {"price": parse_decimal, "stock": parse_decimal}
    ),
    "promotions": TextFeed(
        "promo_id",
        {
            "start_date": parse_iso_date,
            "end_date": parse_iso_date,
            "discount_pct": _parse_percentage,
        },
    ),
    "weekly_sales_summary": TextFeed(
        "product_id",
        dict.fromkeys(["units_sold", "revenue", "returned_units"], parse_decimal),
        "NOT is_subtotal",
    ),
    "reviews": TextFeed(
        "product_id",
        {"review_date": parse_iso_date, "review_text": _decode_html_entities},
    ),
}


def transform_feeds(
    bronze: BronzeLayer, silver: SnapshotStore, run_time: datetime
) -> DataFrame:
    """Clean, write and validate all batches of each feed, returning a quality gate report per feed.

    Gate failures and missing tables are handled as in the silver job for the business tables.
    """

    def process_feed(name: str) -> DataFrame:
        feed = TEXT_FEEDS[name]
        raw_df = bronze.table(name).read()
        return write_and_gate(
            name, raw_df, feed.clean(raw_df), feed.key, silver, run_time
        )

    return log_gate_failures(
        union_all(map_concurrently(bronze.spark, process_feed, TEXT_FEEDS))
    )


def cleaned_values(silver: SnapshotStore, snapshot_date: date) -> DataFrame:
    """Unpivot each feed's cleaned columns to long format, with one value column per data type."""

    def unpivot_feed(table: str) -> DataFrame:
        feed = TEXT_FEEDS[table]
        snapshot_df = silver.read(table, snapshot_date)
        dtypes = dict(snapshot_df.dtypes)

        def build_value_struct(name: str) -> Column:
            value_cols = [
                (F.col(name) if dtype == dtypes[name] else F.lit(None))
                .cast(dtype)
                .alias(column)
                for dtype, column in _VALUE_COLUMNS.items()
            ]
            return F.struct(F.lit(name).alias("column_name"), *value_cols)

        return snapshot_df.select(
            F.lit(table).alias("table_name"),
            F.col(feed.key).alias("row_key"),
            F.inline(F.array(*map(build_value_struct, feed.readers))),
        )

    return union_all(map(unpivot_feed, TEXT_FEEDS))
