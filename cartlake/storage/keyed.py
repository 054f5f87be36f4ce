"""Upserts on plain Parquet whose cost scales with batch size rather than table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.storage.log import SortedLog


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    A merge appends to a ``SortedLog`` without looking up existing rows. Superseded rows are
    filtered out on read, and dropped whenever ``compact_every`` log segments are compacted. An
    interrupted write leaves the previous state readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    latest_wins: bool = True
    compact_every: int = 8

    def merged_batches(self) -> list[str]:
        """Return the IDs of the merged batches, in merge order."""
        return self._log().batch_ids()

    def merge(self, df: DataFrame, batch_id: str) -> None:
        """Upsert a batch with at most one row per key. Merging the same batch again is a no-op.

        On a key conflict, the row with the higher batch ID is kept, or the lower one if
        ``latest_wins`` is false, so the result does not depend on merge order.
        """
        self._log().append(
            df.select(*self._columns(), F.lit(batch_id).alias("_batch")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._log().read()).drop("_batch")

    def changes(self) -> DataFrame:
        """Return the change log: every merged row, with its batch ID in ``_batch``."""
        return self._log().read_as_appended().select("_batch", *self._columns())

    def _winners(self, df: DataFrame) -> DataFrame:
        agg_func = F.max_by if self.latest_wins else F.min_by
        current_row = agg_func(F.struct(*df.columns), "_batch").alias("_winner")
        return df.groupBy(*self.keys).agg(current_row).select("_winner.*")

    def _log(self) -> SortedLog:
        schema = f"{self.schema}, _batch string"
        fan_in = self.compact_every
        return SortedLog(
            self.spark, self.path, schema, self.keys, self._winners, fan_in
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
