"""Named queries that ingest the sources into a scratch bronze layer and return the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.bronze import feeds
from cartlake.bronze.store import FILE_NAME, BronzeLayer, format_batch_id, drop_lineage
from cartlake.defaults import RUN_TIME
from cartlake.functions.times import parse_iso_timestamp
from cartlake.runtime import new_scratch_path, union_all
from cartlake.sources.tables import ParquetSources


def bronze_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier offers ingested from the catalogue files."""
    return drop_lineage(_ingest_and_read_feed(spark, data_dir, feeds.CATALOGUE))


def bronze_clickstream_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream events ingested from JSON files, with parsed timestamps."""
    events = _ingest_and_read_feed(spark, data_dir, feeds.CLICKSTREAM)
    typed_df = events.withColumn(
        "raw_timestamp", parse_iso_timestamp(F.col("raw_timestamp"))
    )
    return drop_lineage(
        typed_df.withColumnsRenamed(
            {FILE_NAME: "file_path", "raw_timestamp": "event_timestamp"}
        )
    )


def bronze_returns_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product returns ingested from JSON files, with refund amounts cast to double."""
    returns = _ingest_and_read_feed(spark, data_dir, feeds.RETURNS)
    typed_df = returns.withColumn(
        "refund_amount", F.col("refund_amount").cast("double")
    )
    return drop_lineage(typed_df.withColumnRenamed(FILE_NAME, "file_path"))


def bronze_weekly_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows ingested from all sheets of the weekly sales workbooks."""
    return drop_lineage(_ingest_and_read_feed(spark, data_dir, feeds.WEEKLY_SALES))


def bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews ingested from text files."""
    return drop_lineage(_ingest_and_read_feed(spark, data_dir, feeds.REVIEWS))


def bronze_image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file size, dimensions and corruption status of each ingested product image."""
    return drop_lineage(_ingest_and_read_feed(spark, data_dir, feeds.IMAGES))


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected file or line with its rejection reason, for reporting to suppliers."""
    sources = ParquetSources(spark, data_dir)
    return union_all(
        feed.parse(sources.table(feed.source)).rejects.select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, feed in feeds.FEEDS.items()
    )


def _ingest_and_read_feed(
    spark: SparkSession, data_dir: str, feed: feeds.FileFeed
) -> DataFrame:
    bronze = BronzeLayer(spark, new_scratch_path(spark, "bronze"))
    feed.land(
        ParquetSources(spark, data_dir).table(feed.source),
        bronze,
        format_batch_id(RUN_TIME),
    )
    return bronze.table(feed.table).read()
