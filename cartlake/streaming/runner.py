"""Shared helpers for starting streaming queries.

Spark replays the last micro-batch after an interruption, so sinks must be idempotent. Each sink
keys its writes by batch ID, so a replay overwrites or skips its earlier output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.runtime import cached
from cartlake.storage.keyed import KeyedTable

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, str], None],
    base_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``sink`` with a batch ID that sorts in arrival order.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. Checkpoints go to ``<base_dir>/checkpoint``.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Set this on the query's cloned session. Otherwise a small cached batch would keep all
        # its shuffle partitions and write a tiny file for each.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED, "true")
        sink(batch_df, f"stream_{epoch_id:010d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{base_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table``."""

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            # count() forces Spark to commit the aggregation state even when the merge is a no-op,
            # as on a replay, and gives the planner the batch's actual size.
            if batch_df.count():
                table.merge(batch_df, batch_id)

    return start(aggregated_df, upsert, base_dir, interval, "update")
