"""Streaming ingestion of feed files into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.bronze.feeds import (
    CATALOGUE,
    CLICKSTREAM,
    RETURNS,
    WEEKLY_SALES,
    FileFeed,
)
from cartlake.bronze.store import FILE_NAME, BronzeLayer
from cartlake.runtime import (
    BROADCAST_ROWS,
    cached,
    map_concurrently,
    materialize,
    union_all,
)
from cartlake.sources.feed import REJECTED_LINE, path_matches
from cartlake.sources.live import empty_feed_files, stream_feed_files
from cartlake.storage.log import SortedLog
from cartlake.streaming import runner

STREAMED_FEEDS = (CATALOGUE, CLICKSTREAM, RETURNS, WEEKLY_SALES)

_LOG_SCHEMA = "file_path string, table_name string, status string, row_count bigint"


class FeedLanding:
    """Ingests each incoming file once and logs it as ``landed``, ``rejected`` or ``ignored``."""

    def __init__(self, bronze: BronzeLayer):
        self._bronze = bronze
        self._folder = f"{bronze.folder}/feed_stream"
        self._log = SortedLog(
            bronze.spark, f"{self._folder}/log", _LOG_SCHEMA, ["file_path"]
        )

    def follow(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream with ``file_path`` and ``file_bytes`` columns."""
        return runner.start(files, self._land, self._folder, interval)

    def follow_folder(
        self, landing_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a directory, including the zero-byte files streams skip."""
        spark = self._bronze.spark

        def ingest(batch_df: DataFrame, batch_id: str) -> None:
            self._land(
                batch_df.unionByName(empty_feed_files(spark, landing_dir)), batch_id
            )

        return runner.start(
            stream_feed_files(spark, landing_dir), ingest, self._folder, interval
        )

    def log(self) -> DataFrame:
        """Return the ingestion log: one row per processed file, with its bronze row count."""
        return self._log.read()

    def _land(self, batch_df: DataFrame, batch_id: str) -> None:
        """Ingest one micro-batch. The log is written last, so files are retried after a failure."""
        if batch_id in self._log.batch_ids():
            return
        with cached(
            batch_df.withColumn("_copy", F.monotonically_increasing_id())
        ) as incoming_df:
            files = self._not_handled(incoming_df).drop("_copy")
            ingest_feed = partial(self._land_feed, files, batch_id)
            results = map_concurrently(files.sparkSession, ingest_feed, STREAMED_FEEDS)
            table = F.coalesce(
                *[F.when(path_matches(f.glob), f.table) for f in STREAMED_FEEDS]
            )
            audit_df = union_all(
                [files.select("file_path", table.alias("table_name")), *results]
            )
            log_entries = audit_df.groupBy("file_path").agg(
                F.expr("max(table_name) AS table_name"),
                F.expr(
                    """CASE WHEN max(table_name) IS NULL THEN 'ignored'
                            WHEN bool_or(refused) THEN 'rejected' ELSE 'landed' END AS status"""
                ),
                F.expr("count(stored) AS row_count"),
            )
            self._log.append(log_entries, batch_id)

    def _land_feed(self, files: DataFrame, batch_id: str, feed: FileFeed) -> DataFrame:
        """Ingest one feed and return a status row for each stored row and each reject."""
        feed.land(files, self._bronze, batch_id, clock=F.current_timestamp())
        stored_df = self._bronze.table(feed.table).read_batch(
            batch_id, f"{FILE_NAME} string"
        )
        rejected_df = self._bronze.rejects(feed.table).read_batch(
            batch_id, f"file_path string, {REJECTED_LINE} string"
        )
        return union_all(
            [
                stored_df.selectExpr(f"{FILE_NAME} AS file_path", "true AS stored"),
                rejected_df.selectExpr(
                    "file_path", f"{REJECTED_LINE} IS NULL AS refused"
                ),
            ]
        )

    def _not_handled(self, incoming_df: DataFrame) -> DataFrame:
        """Return unprocessed files, deduplicated by path without shuffling file contents."""
        paths = incoming_df.select(
            "file_path", F.xxhash64("file_bytes").alias("hash"), "_copy"
        )
        new_paths = paths.groupBy("file_path").agg(
            F.expr(
                "if(count(*) > 1, min(struct(hash, _copy))._copy, NULL) AS _chosen_copy"
            )
        )
        if self._log.batch_ids():
            new_paths = new_paths.join(self._log.read_near(paths), "file_path", "anti")
        new_paths = materialize(new_paths.withColumnRenamed("file_path", "_new_path"))
        if new_paths.count() <= BROADCAST_ROWS:
            new_paths = F.broadcast(new_paths)
        join_condition = F.expr(
            "file_path = _new_path AND nvl(_chosen_copy = _copy, true)"
        )
        return incoming_df.join(new_paths, join_condition, "semi")
