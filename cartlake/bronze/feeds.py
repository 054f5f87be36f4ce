"""Definitions of the six file feeds and their ingestion into the bronze layer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.bronze.store import FILE_NAME, BronzeLayer, with_lineage
from cartlake.functions.times import to_utc_timestamp_ntz
from cartlake.runtime import cached
from cartlake.sources import delimited, images, json_arrays, reviews, workbooks
from cartlake.sources.feed import Feed


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


def _with_file_name(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FILE_NAME, F.col("file_path"))


def _to_event_extract_schema(events: DataFrame) -> DataFrame:
    """Conform events to the table shared with the extracts, which stores timestamps as strings."""
    timestamp_str = to_utc_timestamp_ntz(F.col("event_timestamp")).cast("string")
    return events.withColumn("event_timestamp", timestamp_str).withColumnsRenamed(
        {"event_timestamp": "raw_timestamp", "file_path": FILE_NAME}
    )


def _to_return_extract_schema(returns: DataFrame) -> DataFrame:
    """Conform returns to the table shared with the extracts, which stores amounts as strings."""
    cast_df = returns.withColumn("refund_amount", F.col("refund_amount").cast("string"))
    return cast_df.withColumnRenamed("file_path", FILE_NAME)


@dataclass(frozen=True)
class FileFeed:
    """A feed that loads files matching ``glob`` from the ``source`` table into bronze ``table``."""

    table: str
    source_system: str
    source: str
    glob: str
    parse: Callable[[DataFrame], Feed]
    stored_form: Callable[[DataFrame], DataFrame] = _unchanged

    def land(
        self,
        files: DataFrame,
        bronze: BronzeLayer,
        batch_id: str,
        clock: Column | None = None,
        extra_df: DataFrame | None = None,
    ) -> None:
        """Parse the files once and write the valid and rejected records as one batch.

        ``extra_df`` holds rows from another source to include in the same batch. It must already
        have lineage columns.
        """

        def add_lineage(rows: DataFrame) -> DataFrame:
            return with_lineage(rows, self.source_system, F.lit(batch_id), clock)

        with cached(self.parse(files).records) as records:
            feed = Feed(records)
            batch_df = add_lineage(self.stored_form(feed.rows))
            if extra_df is not None:
                batch_df = extra_df.unionByName(batch_df, allowMissingColumns=True)
            bronze.table(self.table).write_batch(batch_df, batch_id)
            bronze.rejects(self.table).write_batch(add_lineage(feed.rejects), batch_id)


CATALOGUE = FileFeed(
    "product_catalogue",
    "file_product_catalogue",
    "feed_files",
    delimited.CATALOGUE_FILES,
    delimited.parse_catalogues,
    _with_file_name,
)
CLICKSTREAM = FileFeed(
    "clickstream_events",
    "file_clickstream",
    "feed_files",
    json_arrays.CLICKSTREAM_FILES,
    json_arrays.parse_clickstream,
    _to_event_extract_schema,
)
RETURNS = FileFeed(
    "returns",
    "file_returns",
    "feed_files",
    json_arrays.RETURNS_FILES,
    json_arrays.parse_returns,
    _to_return_extract_schema,
)
WEEKLY_SALES = FileFeed(
    "weekly_sales_summary",
    "file_weekly_sales_excel",
    "feed_files",
    workbooks.WORKBOOK_FILES,
    workbooks.parse_workbooks,
    _with_file_name,
)
REVIEWS = FileFeed(
    "reviews",
    "file_reviews_txt",
    "review_files",
    reviews.REVIEW_FILES,
    reviews.parse_reviews,
)
IMAGES = FileFeed(
    "product_images_meta",
    "file_product_images",
    "image_files",
    images.IMAGE_FILES,
    images.parse_images,
)

FEEDS = {
    feed.table: feed
    for feed in (CLICKSTREAM, RETURNS, WEEKLY_SALES, IMAGES, CATALOGUE, REVIEWS)
}
