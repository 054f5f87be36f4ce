"""Daily snapshot tables. A rerun replaces only its own date partition."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.storage.folders import MissingTableError, matching_paths, partition_folder

SNAPSHOT_DATE = "snapshot_date"
SUCCESS_MARKER = "_SUCCESS"

_VERSION = "_version"


def write_with_success_marker(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet with a ``_SUCCESS`` marker, regardless of the cluster default."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table with one partition per day.

    Each write adds a new version of the partition, and readers use the latest committed version.
    A failed or in-progress rerun therefore leaves the existing snapshot unchanged.
    """

    spark: SparkSession
    path: str
    date_column: str = SNAPSHOT_DATE

    def write(self, df: DataFrame, day: date) -> None:
        """Replace the snapshot for ``day`` with ``df``, even if ``df`` is empty."""
        version = self._versions().get(day, 0) + 1
        write_with_success_marker(df.drop(self.date_column), self._folder(day, version))

    def days(self) -> list[date]:
        """Return the dates that have a committed snapshot, oldest first."""
        return list(self._versions())

    def read(self, day: date | None = None) -> DataFrame:
        """Read the snapshot for ``day``, defaulting to the latest."""
        versions = self._versions()
        if day is not None and day not in versions:
            raise MissingTableError(f"{self.path} has no snapshot of {day}")
        return self._read(
            [(day, versions[day])] if day else list(versions.items())[-1:]
        )

    def history(self) -> DataFrame:
        """Read the snapshots for all dates."""
        return self._read(list(self._versions().items()))

    def _read(self, versions: list[tuple[date, int]]) -> DataFrame:
        if not versions:
            raise MissingTableError(f"{self.path} has no snapshot")
        paths = [self._folder(day, version) for day, version in versions]
        return (
            self.spark.read.option("basePath", self.path).parquet(*paths).drop(_VERSION)
        )

    def _versions(self) -> dict[date, int]:
        """Return the latest committed version for each date, oldest date first."""
        pattern = f"{self.path}/{self.date_column}=*/{_VERSION}=*/{SUCCESS_MARKER}"
        committed_versions = []
        for marker_path in matching_paths(self.spark, pattern):
            day, version = (
                name.partition("=")[2] for name in marker_path.split("/")[-3:-1]
            )
            committed_versions.append((date.fromisoformat(day), int(version)))
        return dict(sorted(committed_versions))

    def _folder(self, day: date, version: int) -> str:
        date_dir = partition_folder(self.path, self.date_column, day.isoformat())
        return partition_folder(date_dir, _VERSION, version)


@dataclass(frozen=True)
class SnapshotStore:
    """A directory of snapshot tables, such as the silver or gold layer."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DatedTable:
        """Return a handle to the named table, which may not exist yet."""
        return DatedTable(self.spark, f"{self.folder}/{name}")

    def read(self, name: str, day: date | None = None) -> DataFrame:
        """Read one snapshot without its date partition column, defaulting to the latest."""
        return self.table(name).read(day).drop(SNAPSHOT_DATE)

    def latest_common_day(self, table_names: Iterable[str]) -> date | None:
        """Return the latest snapshot date shared by the given tables, ignoring unwritten ones."""
        date_sets = [
            set(days) for name in table_names if (days := self.table(name).days())
        ]
        if date_sets and not set.intersection(*date_sets):
            raise MissingTableError(
                f"The tables in {self.folder} have no day in common"
            )
        return max(set.intersection(*date_sets)) if date_sets else None
