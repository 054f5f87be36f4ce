"""Access to the seven silver tables, either from stored snapshots or cleaned on read."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.bronze.store import drop_lineage
from cartlake.runtime import map_concurrently
from cartlake.schemas import ENTITIES
from cartlake.silver.cleaners import CLEANERS
from cartlake.sources.tables import ParquetSources
from cartlake.storage.snapshots import SnapshotStore


class Silver:
    """Lazily loaded silver tables, without lineage columns.

    Each table is resolved once, on first access, so all results of a job use the same snapshot.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_store(cls, store: SnapshotStore, day: date | None = None) -> "Silver":
        """Load the snapshots for ``day``, by default the latest date all stored tables share."""
        day = day or store.latest_common_day(ENTITIES)
        return cls(store.spark, lambda name: drop_lineage(store.read(name, day)))

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> "Silver":
        """Load Parquet extracts and clean them on read. Column pruning skips unused columns."""
        sources = ParquetSources(spark, folder)
        return cls(
            spark, lambda name: CLEANERS[name](sources.table(ENTITIES[name].source))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(name, self._load(name))
        return self._tables[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Resolve the given tables eagerly, so a missing table fails the job before any writes."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def publish(self, store: SnapshotStore, day: date, *names: str) -> "Silver":
        """Write the given tables as the ``day`` snapshot and return a ``Silver`` backed by it."""
        map_concurrently(
            self.spark, lambda name: store.table(name).write(self[name], day), names
        )
        return Silver.from_store(store, day)
