"""Daily GMV from separate streams of orders and order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.gold.incremental import DailyGmvLedger, build_gmv_facts
from cartlake.silver.cleaners import clean_order_items, clean_orders
from cartlake.streaming import runner


class LiveDailyGmv:
    """A gold GMV table updated incrementally from the order and order item streams.

    An item may arrive any time before or after its order, so a stream-stream join could never
    evict its state. The streams are unioned instead and matched in a ``DailyGmvLedger``, which
    stores one aggregated row per order and batch in Parquet.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._ledger = DailyGmvLedger(spark, base_dir)

    def follow(
        self, raw_orders: DataFrame, raw_items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume processing the two raw streams."""
        facts = build_gmv_facts(clean_orders(raw_orders), clean_order_items(raw_items))
        return runner.start(facts, self._apply, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the current GMV for each day."""
        return self._ledger.daily_gmv()

    def _apply(self, facts: DataFrame, batch_id: str) -> None:
        self._ledger.apply(facts.withColumn("batch_id", F.lit(batch_id)))
