"""Streaming clickstream jobs. None uses a watermark, so late events are never dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.features.customer import IS_CART_EVENT, cart_counts, with_abandonment_rate
from cartlake.functions.numbers import money_sum
from cartlake.functions.times import utc_date
from cartlake.runtime import cached, create_small_dataframe
from cartlake.silver.cleaners import clean_clickstream
from cartlake.storage.batches import BatchTable
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.log import SortedLog
from cartlake.streaming import runner

_FINGERPRINT_SCHEMA = "_event_date date, _fingerprint binary"
_STORED_EVENT_SCHEMA = (
    "event_id string, customer_id string, product_id string, event_type string, "
    "session_id string, event_timestamp timestamp, cart_value double, has_null_session boolean, "
    f"{_FINGERPRINT_SCHEMA}, batch_id string"
)


@dataclass(frozen=True)
class SilverEvents:
    """Cleaned click events, deduplicated across micro-batches.

    Deduplicating in the state store would cause unbounded state growth. A duplicate has the same
    timestamp as its original, so new events are instead checked against a fingerprint log sorted
    by date, reading only the dates present in the batch.
    """

    spark: SparkSession
    folder: str

    def follow(
        self, raw_events: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume appending from a stream of raw events."""
        return runner.start(
            raw_events.drop("batch_id"), self._append, self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return the events stored so far."""
        stored_df = self._stored(self._table.batch_ids())
        return stored_df.drop("_fingerprint", "_event_date", "batch_id")

    def _append(self, raw_df: DataFrame, batch_id: str) -> None:
        committed_ids = self._seen.batch_ids()
        if batch_id in committed_ids:
            return
        # Length-prefix each value so that distinct rows never serialize to the same string.
        fields = [
            f"coalesce(octet_length({name}), -1), {name}" for name in raw_df.columns
        ]
        fingerprint = F.expr(f"unhex(sha2(concat_ws('|', {', '.join(fields)}), 256))")
        cleaned_df = clean_clickstream(
            raw_df.distinct().withColumn("_fingerprint", fingerprint)
        )
        events = cleaned_df.withColumn(
            "_event_date", utc_date(F.col("event_timestamp"))
        )
        with cached(events):
            if committed_ids:
                events = events.join(
                    self._seen.read_near(events), "_fingerprint", "anti"
                )
            self._table.write_batch(events, batch_id)
        # Commit the fingerprints last, so a retry after a failure overwrites the batch's events.
        fingerprints = self._table.read_batch(batch_id, _FINGERPRINT_SCHEMA)
        self._seen.append(fingerprints.drop("batch_id"), batch_id)

    def _stored(self, batch_ids: list[str]) -> DataFrame:
        if not batch_ids:
            return create_small_dataframe(self.spark, [], _STORED_EVENT_SCHEMA)
        return self._table.read_batches(batch_ids, _STORED_EVENT_SCHEMA)

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/events")

    @property
    def _seen(self) -> SortedLog:
        keys = ["_event_date", "_fingerprint"]
        return SortedLog(
            self.spark, f"{self.folder}/fingerprints", _FINGERPRINT_SCHEMA, keys
        )


class DailyEventCounts:
    """Event count and cart value by UTC date and event type, with one state entry per group."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "event_date date, event_type string, event_count bigint, cart_value_sum double"
        self._folder = base_dir
        self._table = KeyedTable(
            spark, f"{base_dir}/counts", schema, ["event_date", "event_type"]
        )

    def follow(
        self, raw_events: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of raw events."""
        counts = (
            clean_clickstream(raw_events)
            .groupBy(
                utc_date(F.col("event_timestamp")).alias("event_date"), "event_type"
            )
            .agg(
                F.expr("count(event_timestamp) AS event_count"),
                money_sum(F.col("cart_value")).alias("cart_value_sum"),
            )
            .filter("event_count > 0")
        )
        return runner.start_upsert_stream(counts, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()


class CartAbandonment:
    """Per-customer cart abandonment features. The state store holds two counters per customer."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "customer_id string, cart_adds bigint, purchases bigint, cart_abandonment_rate double"
        self._folder = base_dir
        self._table = KeyedTable(spark, f"{base_dir}/features", schema, ["customer_id"])

    def follow(
        self, raw_events: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume upserting features for customers with new cart events."""
        cart_events = raw_events.filter(f"customer_id IS NOT NULL AND {IS_CART_EVENT}")
        features = with_abandonment_rate(
            cart_events.groupBy("customer_id").agg(*cart_counts())
        )
        return runner.start_upsert_stream(features, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the current features for every customer with a cart event."""
        return self._table.read()
