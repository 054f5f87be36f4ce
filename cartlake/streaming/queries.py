"""Named queries that run a streaming job over all available files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.lake import Lake
from cartlake.runtime import new_scratch_path
from cartlake.sources.tables import ParquetSources
from cartlake.streaming.clickstream import (
    CartAbandonment,
    DailyEventCounts,
    SilverEvents,
)
from cartlake.streaming.feeds import FeedLanding
from cartlake.streaming.gmv import LiveDailyGmv


def stream_clickstream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated click events."""
    events = SilverEvents(spark, new_scratch_path(spark, "stream"))
    events.follow(
        ParquetSources(spark, data_dir).stream("clickstream_events")
    ).awaitTermination()
    return events.read()


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and total cart value by date and event type."""
    counts = DailyEventCounts(spark, new_scratch_path(spark, "stream"))
    counts.follow(
        ParquetSources(spark, data_dir).stream("clickstream_events")
    ).awaitTermination()
    return counts.read()


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart adds, purchases and the abandonment rate for each customer."""
    feature = CartAbandonment(spark, new_scratch_path(spark, "stream"))
    feature.follow(
        ParquetSources(spark, data_dir).stream("clickstream_events")
    ).awaitTermination()
    return feature.read()


def stream_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV computed from the order and order item streams."""
    sources = ParquetSources(spark, data_dir)
    gmv = LiveDailyGmv(spark, new_scratch_path(spark, "stream"))
    gmv.follow(
        sources.stream("shop_orders"), sources.stream("order_items")
    ).awaitTermination()
    return gmv.read()


def stream_feed_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files into bronze and return the log of landed, rejected and ignored files."""
    landing = FeedLanding(Lake.scratch(spark).bronze)
    landing.follow(
        ParquetSources(spark, data_dir).stream("feed_files")
    ).awaitTermination()
    return landing.log()
